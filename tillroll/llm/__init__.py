"""Preparation of text corpora for language-model training.

Each module holds one operator: it takes DataFrames and returns DataFrames. ``queries`` applies
them to the tables of a data folder.
"""
