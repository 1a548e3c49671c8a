"""Preparation of language-model training text: scoring, deduplication, search, tokenising, packing and sharding."""
