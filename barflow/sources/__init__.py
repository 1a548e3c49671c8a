"""Readers of the landed tables."""

from barflow.sources.tables import read_table, read_stream

__all__ = ["read_table", "read_stream"]
