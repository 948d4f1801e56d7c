"""Structured Streaming jobs over delivered CSV files landing in a folder."""
