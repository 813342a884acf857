"""Pseudonymization of customer ids for analytics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_customer_id(customer_id: Column, salt: str = "") -> Column:
    """Return the SHA-256 of ``salt`` followed by the decimal id, as 64 lowercase hex digits.

    Orders use unsalted pseudonyms. These can be reversed by hashing every plausible id, so
    pass a secret salt for data that leaves the company.
    """
    return F.sha2(F.concat(F.lit(salt), customer_id.cast("string")), 256)
