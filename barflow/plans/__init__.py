"""Whole runs composed from the operators: analysis, forecast reports and ingestion."""
