"""Tests for the data dictionary, pseudonymization and log correctness across reruns. Customer data is synthetic."""

import hashlib
from datetime import datetime

import pytest

from tests.support import collect_as_lines, deliveries, make_dataframe, records, run_sql
from tillhouse.governance import audit, queries
from tillhouse.governance.deliveries import delivery_metrics, upsert_metrics
from tillhouse.governance.pseudonyms import pseudonymize, publish_pseudonyms
from tillhouse.model import BASE_TABLES, MONTHLY_TARGETS

NOW = datetime(2025, 1, 16)


def test_data_dictionary_describes_every_column_without_exposing_pii(
    spark, awkward_folder
):
    entries = {
        (row.tabela, row.coluna): row
        for row in queries.data_dictionary(spark, awkward_folder).collect()
    }
    for spec in BASE_TABLES:
        table = run_sql(awkward_folder, f"SELECT COLUMNS(*)::VARCHAR FROM {spec.name}")
        for column in table.column_names:
            entry = entries.pop((spec.name, column))
            values = table[column].drop_null().to_pylist()
            is_pii = spec.name == "cliente_pii" or column == "cliente_id_hash"
            assert entry.descricao and entry.qtd_preenchidos == len(values)
            assert entry.exemplo in ([None] if is_pii or not values else values)
    assert not entries


def test_pseudonymize_applies_salt(spark):
    customers_df = make_dataframe(
        spark, "cliente_pii", records("cliente_id nome_full", (-7, "Made Up"))
    )
    assert collect_as_lines(pseudonymize(customers_df, salt="salt")) == [
        f"-7,{hashlib.sha256(b'salt-7').hexdigest()}"
    ]


def test_publish_rejects_duplicate_pseudonyms(spark, warehouse):
    with pytest.raises(ValueError, match="same pseudonym"):
        publish_pseudonyms(
            warehouse, make_dataframe(spark, "cliente_pii", [{"cliente_id": 1}] * 2)
        )
    assert not warehouse.trusted("cliente_pseudo").exists()


def test_metrics_are_upserted_by_day_and_table(spark, warehouse):
    def upsert(day, *csv_rows):
        deliveries_df = make_dataframe(
            spark,
            "carga_csv",
            deliveries(("marca", "id,nome", *csv_rows), received=day),
        )
        return collect_as_lines(
            upsert_metrics(warehouse, delivery_metrics(deliveries_df))
        )

    upsert("2025-01-02", "1,é")
    upsert("2025-01-03", "1,a")
    metrics = upsert("2025-01-03", "1,a", "1,a", "x,a")
    assert metrics == [
        "2025-01-02,marca,1,1,4,0,0.00",
        "2025-01-03,marca,1,3,9,1,33.33",
    ]


def test_changes_are_appended_to_change_log_with_run_timestamp(spark, warehouse):
    before_df = make_dataframe(
        spark, "marca", records("id nome", (1, None), (2, "a"), (3, None))
    )
    after_df = make_dataframe(
        spark, "marca", records("id nome", (1, None), (2, "a "), (4, "b"))
    )
    for _ in range(2):
        audit.record_changes(
            warehouse,
            "marca",
            audit.diff_snapshots(before_df, after_df, "id", ["nome"]),
            NOW,
        )
    changes = [
        f"marca,2,nome,UPDATE,a,a ,{NOW}",
        f"marca,3,nome,DELETE,,,{NOW}",
        f"marca,4,nome,INSERT,,b,{NOW}",
    ]
    assert collect_as_lines(warehouse.trusted(audit.CHANGE_LOG).read()) == sorted(
        changes * 2
    )
