"""Ingestion of delivered records and change feeds into the trusted layer."""
