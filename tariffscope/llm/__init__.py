"""Preparing text for training language models.

Language identification, exact and near deduplication, source mixing, piece
encoding, sharding, secret and URL screening, model scoring and vector search,
each an operator on DataFrames. ``queries`` applies them to a data folder.
"""
