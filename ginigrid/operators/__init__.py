"""Generic DataFrame operators for grouped distributions and keyed tables.

The operators take column names as arguments and are designed for skewed data, where a single key
or value may account for a large share of all rows.
"""
