"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions from DataFrames to DataFrames; ``queries``
binds them to a folder of tables.
"""
