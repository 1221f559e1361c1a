"""Operators that turn documents, web pages and conversations into training data for language models.

Each operator takes and returns DataFrames. ``queries`` applies them to the tables in a directory.
"""
