"""Readers and writers for Parquet tables, CSV exports and restart-safe output."""
