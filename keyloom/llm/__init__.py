"""Operators for preparing LLM training data. Nothing else in the library depends on this package."""
