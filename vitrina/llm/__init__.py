"""Operators that prepare text for training language models.

Every operator is a function from DataFrames to a DataFrame: near-duplicate and
repeated-passage removal, quality rules, license, secret and toxicity scans,
tokenizing, packing, sharding and nearest-neighbour search.  ``jobs`` applies each
to the tables of a folder.
"""
