"""Column expressions shared by the corpus operators. All of them run in the JVM."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def clean_text(column: str = "text") -> Column:
    """Return ``column`` as a string, replacing null with the empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def word_count(text: Column) -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def hash_uniform(*columns: Column) -> Column:
    """Hash ``columns`` to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Catalyst otherwise inlines a named column into the lambdas that use it, re-evaluating it for every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal of any length, passing all values to the JVM in a single call."""
    return F.from_json(
        F.lit(json.dumps(list(values))), f"array<{element_type}>", {"mode": "FAILFAST"}
    )


def literal_dataframe(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Build a small DataFrame with ``rows`` embedded in the query plan as a literal."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(array_literal(rows, f"struct<{schema}>"))
    )


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def content_hash(df: DataFrame) -> Column:
    """Hash all columns of ``df``, regardless of type, for use as a deterministic tie-breaker."""
    columns = [F.col(f"`{name.replace('`', '``')}`") for name in df.columns]
    return F.xxhash64(
        *(
            part
            for column in columns
            for part in (column.isNull(), column.cast("string"))
        )
    )
