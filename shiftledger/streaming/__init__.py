"""Structured Streaming versions of the batch loads and merges, which can be stopped and resumed."""
