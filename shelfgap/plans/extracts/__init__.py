"""Ingest the four landed feeds into the raw tables."""
