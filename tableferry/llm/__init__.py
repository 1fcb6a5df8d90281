"""LLM training data preparation: archive, extract, filter, deduplicate and pack.

Nothing else in the library imports this package.
"""
