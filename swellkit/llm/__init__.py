"""Preparing text and vectors for training language models.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies
them to the stored tables. The rest of the library does not use this package.
"""
