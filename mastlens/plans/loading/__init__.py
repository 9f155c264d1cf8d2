"""Ingestion and validation of the inputs delivered as CSV extracts."""
