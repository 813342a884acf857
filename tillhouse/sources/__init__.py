"""Readers and writers for Parquet folders, CSV files, databases and the warehouse."""
