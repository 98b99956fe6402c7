"""Column expressions for value parsing, file names, dates and times, geometry and aggregates."""
