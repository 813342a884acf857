"""The pseudonym mapping table, used to distinguish customers in analytics without exposing PII."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.privacy import hash_customer_id
from tillhouse.model import PSEUDONYMS
from tillhouse.sources.warehouse import Warehouse


def pseudonymize(customers: DataFrame, salt: str = "") -> DataFrame:
    """Return each customer's id and pseudonym. No other column is read."""
    return customers.select(
        "cliente_id",
        hash_customer_id(F.col("cliente_id"), salt).alias("cliente_id_hash"),
    )


def publish_pseudonyms(
    warehouse: Warehouse, customers: DataFrame, salt: str = ""
) -> DataFrame:
    """Write the pseudonyms outside the restricted layer and return them. Raise ``ValueError`` on duplicates."""
    pseudonyms = pseudonymize(customers, salt)
    if (
        not pseudonyms.groupBy("cliente_id_hash")
        .count()
        .where(F.col("count") > 1)
        .isEmpty()
    ):
        raise ValueError(
            "two customer rows have the same pseudonym; nothing was stored"
        )
    return warehouse.table(PSEUDONYMS.layer, PSEUDONYMS.name).replace(pseudonyms).read()
