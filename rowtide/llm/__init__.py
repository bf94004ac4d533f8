"""LLM training data preparation: filtering, deduplication and tokenization.

Nothing else in the library depends on this package.
"""
