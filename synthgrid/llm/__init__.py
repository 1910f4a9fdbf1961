"""Operators that prepare text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames; ``jobs``
runs them over the ``documents``, ``labels`` and ``embeddings`` tables.
"""
