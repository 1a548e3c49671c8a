"""Structured Streaming jobs over landed tables that keep receiving files."""
