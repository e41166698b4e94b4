"""Readers: Parquet tables, CSV datasets, landed files, JSON pages and remote services."""
