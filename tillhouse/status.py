"""Statuses reported by checks and job steps. Only ERROR fails a run."""

SUCCESS = "SUCCESS"
WARNING = "WARNING"
ERROR = "ERROR"
SKIPPED = "SKIPPED"
