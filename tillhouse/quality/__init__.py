"""Data quality checks for the trusted and refined layers, and queries for the rows that fail them."""
