"""Readers and writers: declared schemas, landed feeds, payload formats and published tables."""
