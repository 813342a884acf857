"""Default parameters for the built-in queries. Values are fixed so that results are reproducible."""

from datetime import date, datetime

RUN_TIME = datetime(2025, 1, 16)
REPORT_MONTH = date(2024, 1, 1)
SNAPSHOT = date(2024, 12, 31)
QUARTER_ENDS = (
    date(2024, 3, 31),
    date(2024, 6, 30),
    date(2024, 9, 30),
    date(2024, 12, 31),
)

# Models are trained on data before this date and evaluated on the rest.
HOLDOUT_START = date(2024, 10, 1)
