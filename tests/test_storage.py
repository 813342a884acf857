"""Test that table writes are atomic and that data is preserved when published to the catalog or a database."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.small_shop import SHOP
from tests.support import collect_as_lines, make_dataframe, records, write_tables
from tillhouse.marts.monthly import brand_performance
from tillhouse.sources.catalog import register_views
from tillhouse.sources.parquet import ParquetFolder
from tillhouse.sources.warehouse import BatchId, MissingTable


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.trusted("numbers")
    with pytest.raises(MissingTable):
        table.read()
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(spark.range(80).where(F.assert_true(F.col("id") < 79).isNull()))
    assert collect_as_lines(table.read()) == ["0", "1", "2"]


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, warehouse):
    table = warehouse.trusted("numbers").replace(spark.range(2))
    snapshot_df, (old_dir,) = table.read(), table.parts.values()
    table.replace(snapshot_df.select((F.col("id") + 5).alias("id")))
    assert (collect_as_lines(snapshot_df), collect_as_lines(table.read())) == (
        ["0", "1"],
        ["5", "6"],
    )
    assert table.unused_folders() == [old_dir]


def test_append_is_idempotent_per_batch_id(spark, warehouse):
    table = warehouse.trusted("numbers")
    for batch_id in [
        BatchId("a", 0),
        BatchId("a", 1),
        BatchId("a", 0),
        BatchId("b", 0),
        BatchId("a", 1),
    ]:
        assert table.append(spark.range(1), batch_id).count() == 1
    assert table.read().count() == 3
    with pytest.raises(ValueError, match="columns"):
        table.append(spark.range(1).toDF("other"))


def test_replace_partitions_can_empty_a_partition_and_preserves_others(
    spark, warehouse
):
    partition_expr = F.nullif(F.col("id") % 3, F.lit(0))
    table = warehouse.trusted("numbers").replace(spark.range(6), partition_expr)
    table.replace_partitions(spark.range(9, 10), partition_expr, ["none", "1"])
    assert collect_as_lines(table.read()) == ["2", "5", "9"]
    assert len(table.read(["2"]).inputFiles()) == 1


def test_register_views_exposes_all_layers_except_restricted(
    spark, warehouse, tmp_path
):
    source = ParquetFolder(spark, write_tables(tmp_path / "source", **SHOP))
    warehouse.create_layers(source).trusted("marca").append(
        make_dataframe(spark, "marca", records("id nome", (4, "Delta")))
    )
    warehouse.refined("numbers").replace(spark.range(6), F.col("id") % 3)
    assert not [view for view in register_views(warehouse) if "pii" in view]
    expected_counts = {
        "trusted.marca": 4,
        "trusted.data": 91,
        "trusted.canal": 0,
        "refined.numbers": 6,
    }
    assert {
        view: spark.table(view).count() for view in expected_counts
    } == expected_counts
    assert source["marca"].count() == 3


def test_missing_columns_are_written_as_nulls(spark, warehouse):
    table = warehouse.refined("numbers").replace(
        spark.range(1).withColumn("added", F.lit("x"))
    )
    table.append(spark.range(1, 2))
    table.put("later", spark.range(2, 3))
    assert all(
        spark.read.parquet(path).columns == ["id", "added"]
        for path in table.parts.values()
    )
    register_views(warehouse, ["refined"])
    assert collect_as_lines(spark.table("refined.numbers")) == ["0,x", "1,", "2,"]
