"""Corpus preprocessing for language models: filtering, deduplication, archives and tokenisation.

Each operator is a function from DataFrames to a DataFrame. It reads only the columns listed in its
docstring, so extra columns never affect it, regardless of their names. ``jobs`` applies the
operators to the tables in a data folder. Nothing else in the library depends on this package.
"""
