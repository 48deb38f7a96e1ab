"""Readers and writers for raw files, Parquet tables, databases and scratch space."""
