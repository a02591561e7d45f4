"""Operators for preparing text corpora: deduplication, filtering, search and packing.

Each module holds one operator with a DataFrame interface. ``jobs`` applies them to a
folder of tables. Nothing else in the library depends on this package.
"""
