"""Data quality reports on the raw tables, and deduplication of reloaded files."""
