"""Transformations from DataFrame to DataFrame, usable with `DataFrame.transform`."""
