"""Reusable relational operators over DataFrames."""
