"""Readers: Parquet tables and raw JSON-lines dump files."""
