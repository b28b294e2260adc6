"""Operators that turn a corpus of documents into training data for language models.

Per-document operators are column functions, so they work on any table without affecting its other
columns. Operators that compare documents across the corpus take and return DataFrames.
"""
