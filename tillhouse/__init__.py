"""Retail sales warehouse on Spark: validated ingestion, marts, dimensions and data quality."""

__version__ = "0.1.0"
