"""Data quality checks for source files, raw tables and the fact table."""
