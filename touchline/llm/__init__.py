"""Text preprocessing for LLM training: extract, filter, deduplicate, redact, mix and format.

The operators take and return DataFrames. ``jobs`` applies each of them to a data directory.
Nothing else in the library depends on this package.
"""
