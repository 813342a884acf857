"""Pseudonymization, the data dictionary, change audits and delivery metrics."""
