"""Date and time expressions that are independent of the session time zone and the system locale."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

PORTUGUESE = "pt_BR"
ENGLISH = "en_US"

# Names per label language. Weekdays start at Monday, and months at January.
WEEKDAY_NAMES = {
    PORTUGUESE: "Segunda-feira Terça-feira Quarta-feira Quinta-feira Sexta-feira Sábado Domingo",
    ENGLISH: "Monday Tuesday Wednesday Thursday Friday Saturday Sunday",
}
MONTH_NAMES = {
    PORTUGUESE: "Janeiro Fevereiro Março Abril Maio Junho Julho Agosto Setembro Outubro Novembro Dezembro",
    ENGLISH: "January February March April May June July August September October November December",
}
LANGUAGES = tuple(MONTH_NAMES)


def truncate_to_month(day: Column | str) -> Column:
    """Truncate ``day`` to the first day of its month."""
    return F.trunc(day, "month")


def timestamp_ntz_literal(value: datetime | date) -> Column:
    """Create a ``timestamp_ntz`` literal. ``F.lit`` would interpret the value as an instant in the local time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_utc_timestamp_ntz(timestamp: Column | str) -> Column:
    """Convert ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), timestamp_ntz_literal(date(1970, 1, 1))
    )


def ceil_to_date(timestamp: Column) -> Column:
    """Return the first date that starts (00:00:00) at or after ``timestamp``."""
    day = timestamp.cast("date")
    return F.when(timestamp == day.cast("timestamp_ntz"), day).otherwise(
        F.date_add(day, 1)
    )


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end``, truncating fractional seconds."""
    return (end - start).cast("bigint")


def format_long_date(day: Column | str, language: str = PORTUGUESE) -> Column:
    """Format ``day`` as a long date, such as 'Terça-feira, 05 Março 2024'."""
    if language not in LANGUAGES:
        raise ValueError(
            f"unknown label language {language!r}; choose one of {LANGUAGES}"
        )
    weekday = F.lit(WEEKDAY_NAMES[language].split())[F.weekday(day)]
    month = F.lit(MONTH_NAMES[language].split())[F.month(day) - 1]
    return F.format_string(
        "%s, %02d %s %04d", weekday, F.dayofmonth(day), month, F.year(day)
    )
