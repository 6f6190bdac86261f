"""Readers and writers for Parquet tables, CSV files, snapshots and scratch storage."""
