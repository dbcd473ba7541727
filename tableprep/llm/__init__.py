"""Operators that prepare document collections for training language models.

Each module holds one operator with a general interface over DataFrames, and
the query that applies it to a folder of stored tables.
"""
