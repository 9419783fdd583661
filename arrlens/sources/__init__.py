"""Readers and writers: parquet tables, CSV exports, catalog views and tables."""
