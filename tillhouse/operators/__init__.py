"""Reusable DataFrame transformations, independent of storage locations and retail column names."""
