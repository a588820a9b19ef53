"""Data sources and sinks: schemas, Parquet tables, CSV and JSON files, and shared storage."""
