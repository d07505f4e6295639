"""Reusable DataFrame operators that stay distributed regardless of data skew."""
