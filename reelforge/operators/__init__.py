"""Generic DataFrame transformations with no film-specific logic.

Each is designed for skewed input, where one key may account for a large share of all rows.
"""
