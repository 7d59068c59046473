"""Operators that prepare text corpora and embeddings for model training.

Each module holds one operator as a function of DataFrames, with its own
docstring on method, limits and edge cases, and a ``*_at(spark, folder)`` job
that applies it to the ``documents`` or ``embeddings`` table of a folder.
"""
