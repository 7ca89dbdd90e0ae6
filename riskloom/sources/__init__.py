"""Readers and writers for Parquet tables, CSV files and keyed tables that support upserts."""
