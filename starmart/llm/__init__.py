"""Operators that prepare text and embedding corpora for model training.

Every operator takes and returns DataFrames.  ``jobs`` applies each of them to
a folder of Parquet tables.  Nothing else in the library imports this package.
"""
