"""Operators for preparing language-model training data: deduplication, filtering, tokenising, sharding.

Each module holds one operator as functions from DataFrames to DataFrames;
``jobs`` applies them to a folder of tables.
"""
