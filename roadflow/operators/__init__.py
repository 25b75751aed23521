"""Transformations from DataFrames to DataFrames, which know nothing of where the data is stored."""
