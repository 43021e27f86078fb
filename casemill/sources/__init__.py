"""Data sources and sinks: JSON files, Parquet tables and databases."""
