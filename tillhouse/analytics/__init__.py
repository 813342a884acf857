"""Breakdowns, sketch-based estimates and models over sales data in the trusted layer."""
