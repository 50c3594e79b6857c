"""Readers and flatteners for landed source tables (Parquet, JSON payloads, CSV lines)."""
