"""Data sources and sinks: stages, archives, CSV records, tables and the lake."""
