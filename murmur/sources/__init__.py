"""Stored tables, their schemas, and decoding of the raw feed."""
