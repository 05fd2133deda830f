"""Readers and writers for Parquet tables, the JSON feed, CSV folders and persisted state."""
