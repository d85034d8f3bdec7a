"""Validation, schema inference and ingestion for raw CSV files in the inbox."""
