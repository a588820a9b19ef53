"""The descriptive report on the catalog."""
