"""Exact decimal arithmetic. Monetary values are never converted to floating point."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

AMOUNT_TYPE = DecimalType(38, 2)

# Leaves enough of the 38-digit precision for the intermediate values of `ratio`.
_OPERAND_TYPE = DecimalType(32, 2)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def cast_amount(value: Column | str) -> Column:
    """Cast ``value`` to the decimal type used for all published amounts."""
    return _to_column(value).cast(AMOUNT_TYPE)


def or_zero(value: Column | str) -> Column:
    """Return ``value``, or 0 if it is null."""
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return or_zero(F.sum(value))


def ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide and round to 2 decimal places, half away from zero. Return null if the divisor is 0.

    Spark rounds a high-precision quotient to 6 places, so double rounding would turn 0.0049996 into
    0.01. Truncating the quotient to 3 places first gives the correctly rounded result.
    """
    numerator = _to_column(dividend).cast(_OPERAND_TYPE)
    denominator = _to_column(divisor).cast(_OPERAND_TYPE)
    return cast_amount(F.round(_truncated_divide(numerator, denominator, places=3), 2))


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``100 * part / total``, rounded like `ratio`."""
    return ratio(_to_column(part).cast(_OPERAND_TYPE) * 100, total)


def prorate_to_cents(amount: Column, weight: Column, total_weight: Column) -> Column:
    """Return ``amount * weight / total_weight`` truncated toward zero to cents, or null if ``total_weight`` is 0."""
    return _truncated_divide(amount * weight, total_weight, places=2)


def _truncated_divide(dividend: Column, divisor: Column, places: int) -> Column:
    """Divide and truncate toward zero to ``places`` decimal places.

    The scale must be at most 4 for the dividend and 2 for the divisor. High-precision decimal division is
    about ten times slower than 64-bit integer division, so it is only a fallback for operands that overflow bigint.
    """
    unit = F.lit(Decimal(1).scaleb(-places))
    scaled_dividend = (dividend * 10 ** (places + 2)).try_cast("bigint")
    scaled_divisor = (divisor * 100).try_cast("bigint")
    scaled_quotient = F.when(
        divisor != 0, F.call_function("div", scaled_dividend, scaled_divisor)
    )
    return F.coalesce(
        scaled_quotient * unit,
        F.try_divide(dividend - F.try_mod(dividend, divisor * unit), divisor),
    )
