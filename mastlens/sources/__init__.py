"""Data sources and sinks: input schemas, CSV files, monthly tables and upsert tables."""
