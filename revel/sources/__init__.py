"""Readers and writers: JSON Lines, JSON array documents, Parquet,
comma-delimited text tables and catalog registration."""
