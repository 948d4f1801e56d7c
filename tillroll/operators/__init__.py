"""Lazy DataFrame transformations. None of them triggers an action."""
