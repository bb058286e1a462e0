"""Text corpus preparation for language model training: filtering, deduplication, mixing, packing and search.

The operators take and return DataFrames. Documents have the columns ``doc_id`` and ``text``; null text is treated
as empty, and other columns are read only when specified. ``jobs`` applies the operators to a folder of tables.
Nothing else in the library depends on this package.
"""
