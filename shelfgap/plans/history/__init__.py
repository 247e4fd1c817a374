"""Incremental updates and point-in-time views of stored tables."""
