"""Operators that prepare large text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame with
the operator's full output, and a thin query that applies it to the tables
``documents``, ``embeddings``, ``benchmark`` or ``labels`` of a folder.
"""
