"""Build the catalog from the raw feeds and run data quality checks."""
