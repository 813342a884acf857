"""Test that each data quality check detects an injected defect and passes at its threshold."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.small_shop import SHOP
from tests.support import (
    LARGE_SCALE_CONF,
    collect_as_lines,
    make_tables,
    records,
    settings,
)
from tillhouse.dimensions.fact import allocate_order_amounts
from tillhouse.marts.publish import BEST_SELLERS, BRAND_PERFORMANCE, publish_marts
from tillhouse.quality.profiles import flag_anomalies
from tillhouse.quality.queries import validate_star_schema
from tillhouse.quality.refined import (
    check_rank_integrity,
    reconcile,
    refined_checks,
    validate_refined,
)
from tillhouse.quality.report import HISTORY_TABLE, summarize_check_runs
from tillhouse.quality.star import (
    find_invalid_scd2_histories,
    find_mismatched_months,
    find_invalid_version_references,
)
from tillhouse.quality.trusted import validate_trusted
from tillhouse.sales import Sales
from tillhouse.sources.literal import create_literal_df

NOW = datetime(2024, 4, 1)
MARCH = date(2024, 3, 1)

RANKING_SCHEMA = "mes_ano date, sgl_uf_entrega string, nome_produto string, total_qtd bigint, posicao int"
PERFORMANCE_SCHEMA = "id bigint, vlr_total_vendido decimal(38,2), vlr_meta decimal(12,2), perc_atingimento_meta decimal(38,2)"


@pytest.fixture(scope="module")
def sales(spark):
    return Sales(make_tables(spark, **SHOP))


def collect_failed_checks(results_df):
    return collect_as_lines(results_df.where("status != 'SUCCESS'"))


def test_warnings_do_not_fail_validation_and_every_run_is_recorded(warehouse, sales):
    publish_marts(warehouse, sales, [BEST_SELLERS, BRAND_PERFORMANCE])
    trusted = validate_trusted(warehouse, sales.tables, NOW)
    refined = validate_refined(warehouse, sales, NOW)
    assert trusted.passed and refined.passed
    assert collect_failed_checks(refined.rows) == [
        "idle_brands,WARNING,1.00",
        "low_fill,WARNING,",
        "rank_gaps,WARNING,2.00",
        "units,WARNING,30.00",
        "value,WARNING,76.47",
    ]
    history_df = summarize_check_runs(warehouse.trusted(HISTORY_TABLE).read()).drop(
        "dia", "executado_em"
    )
    assert collect_as_lines(history_df) == [
        "refined,10,5,0,WARNING",
        "trusted,27,6,0,WARNING",
    ]


def test_trusted_checks_count_injected_defects(spark, warehouse):
    defects = {
        "marca": records(
            "id nome",
            (1, "Alfa"),
            (1, "Other"),
            (4, None),
            *((i, "Alfa") for i in range(5, 9)),
        ),
        "produto": records(
            "id id_marca nome",
            (10, 1, None),
            (13, None, "x"),
            *((i, 1, "x") for i in range(14, 18)),
        ),
        "calendario": records(
            "data ano mes dia",
            ("2024-01-15", 2024, 1, 16),
            ("2024-05-01", None, None, None),
            ("2024-05-02", 2024, 13, 2),
        ),
        "pedido": SHOP["pedido"][:1] * 2
        + records(
            "id data sgl_uf_entrega vlr_total",
            (1, None, "sp", None),
            (2, "2024-01-15", "SP\n", "-0.01"),
            (3, "2024-01-15", "ZZ", "0.00"),
            (4, "2024-01-15", "S1", "0.02"),
        ),
        "pedido_item": SHOP["pedido_item"][:1]
        + records(
            "id id_pedido id_produto qtd_produto",
            (1, 1, None, None),
            (2, 2, 99, 0),
            (3, None, 10, 1),
            (4, 4, 10, 1),
        ),
    }
    tables = make_tables(
        spark, **{name: SHOP[name] + rows for name, rows in defects.items()}
    )
    report = validate_trusted(warehouse, tables, NOW)
    assert not report.passed and sum(report.tally.values()) == 33
    results = {
        (row.check_name, row.subject): (row.status, row.observed)
        for row in report.rows.collect()
    }
    assert {
        check: result for check, result in results.items() if result != ("ERROR", 1)
    } == {
        ("row_count", "marca"): ("SUCCESS", 10),
        ("row_count", "produto"): ("WARNING", 9),
        ("row_count", "calendario"): ("SUCCESS", 94),
        ("row_count", "pedido"): ("SUCCESS", 11),
        ("row_count", "pedido_item"): ("SUCCESS", 12),
        ("row_count", "meta"): ("ERROR", 0),
        ("foreign_key", "pedido_item.id_produto"): ("ERROR", 2),
        ("foreign_key", "meta.id_marca"): ("SUCCESS", 0),
        ("format", "pedido.sgl_uf_entrega"): ("ERROR", 3),
        ("date_fields", "calendario"): ("ERROR", 2),
        ("no_lines", "pedido"): ("WARNING", 2),
        ("order_total", "pedido"): ("WARNING", 1),
    }


@pytest.mark.parametrize(
    "first_rank, stateless, today, attainment, target, expected",
    [
        (1, 5, MARCH, "94.97", "0.00", []),
        (
            2,
            6,
            date(2024, 2, 29),
            "94.99",
            "-1.00",
            [
                "attainment,ERROR,1.00",
                "future_month,WARNING,",
                "low_fill,WARNING,",
                "negatives,ERROR,1.00",
                "rank_start,ERROR,1.00",
            ],
        ),
    ],
)
def test_refined_checks_at_and_beyond_thresholds(
    spark, warehouse, first_rank, stateless, today, attainment, target, expected
):
    ranks = [
        (MARCH, "SP", "x", 1, first_rank + offset) for offset in range(100 - stateless)
    ]
    ranks += [(MARCH, None, "x", 1, 1 + offset) for offset in range(stateless)]
    brands = [
        (1, Decimal("949.75"), Decimal(1000), Decimal(attainment)),
        (2, None, Decimal(target), None),
    ]
    warehouse.refined(BEST_SELLERS.table).replace(
        create_literal_df(spark, ranks, RANKING_SCHEMA)
    )
    warehouse.refined(BRAND_PERFORMANCE.table).replace(
        create_literal_df(spark, brands, PERFORMANCE_SCHEMA)
    )
    assert (
        collect_failed_checks(
            refined_checks(warehouse, Sales(make_tables(spark)), today)
        )
        == expected
    )


def test_missing_mart_reports_error_and_other_mart_is_still_checked(warehouse, sales):
    publish_marts(warehouse, sales, [BRAND_PERFORMANCE])
    report = validate_refined(warehouse, sales, NOW)
    assert not report.passed
    assert {"exists_a,ERROR,0.00", "rows_a,ERROR,", "rows_b,SUCCESS,3.00"} <= set(
        collect_as_lines(report.rows)
    )


def test_unreadable_mart_reports_error(warehouse, sales):
    publish_marts(warehouse, sales, [BEST_SELLERS, BRAND_PERFORMANCE])
    for path in Path(
        warehouse.refined(BRAND_PERFORMANCE.table).folder.removeprefix("file:")
    ).rglob("*.parquet"):
        path.write_text("made up for the test: this is not Parquet")
    results = collect_as_lines(refined_checks(warehouse, sales, NOW.date()))
    assert {"exists_b,SUCCESS,1.00", "rows_b,ERROR,", "rows_a,SUCCESS,6.00"} <= set(
        results
    )


def test_rank_integrity_distinguishes_ties_from_missing_ranks(spark):
    ranks_by_state = {
        "AA": [1, 2, 3],
        "BB": [1, 1, 3],
        "CC": [1, 3],
        "DD": [2, 3],
        "EE": [1, 1, 2],
    }
    rows = [
        (MARCH, state, "x", 1, rank)
        for state, ranks in ranks_by_state.items()
        for rank in ranks
    ]
    assert collect_as_lines(
        check_rank_integrity(create_literal_df(spark, rows, RANKING_SCHEMA)).drop(
            "mes_ano"
        )
    ) == [
        "AA,3,1,0,0,SUCCESS",
        "BB,3,1,2,0,WARNING",
        "CC,2,1,1,1,WARNING",
        "DD,2,2,0,2,ERROR",
        "EE,3,1,1,1,WARNING",
    ]


def test_reconcile_applies_one_percent_tolerance_before_rounding(spark):
    def make_totals(*values):
        return create_literal_df(spark, enumerate(values), "caso int, total bigint")

    result_df = reconcile(
        make_totals(101, 101_001, 98, 0, 5, None, 5),
        make_totals(100, 100_000, 100, 5, 0, 5, -100),
        "caso",
    )
    assert collect_as_lines(result_df, "caso", "pct_diferenca", "status") == [
        "0,1.00,SUCCESS",
        "1,1.00,WARNING",
        "2,2.00,WARNING",
        "3,,",
        "4,,",
        "5,,",
        "6,0.00,SUCCESS",
    ]


def test_anomaly_detection_requires_full_window_with_nonzero_variance(spark):
    series = {
        "jump": [9, 10, 11, 14],
        "limit": [9, 10, 11, 7],
        "flat": [5, 5, 5, 900],
        "short": [1, 2, 900],
    }
    rows = [
        (name, date(2020 + i, 1, 1), value)
        for name, values in series.items()
        for i, value in enumerate(values)
    ]
    flagged_df = flag_anomalies(
        create_literal_df(spark, rows, "serie string, mes_ano date, valor int"),
        ["serie"],
        "valor",
        3,
    )
    assert collect_as_lines(
        flagged_df.where("z IS NOT NULL OR anomalia"), "serie", "z", "anomalia"
    ) == ["jump,4.0,True", "limit,-3.0,False"]


def test_star_schema_passes_validation_on_edge_case_data(spark, awkward_folder):
    with settings(spark, LARGE_SCALE_CONF):
        assert (
            collect_as_lines(
                validate_star_schema(spark, awkward_folder), "status", "observed"
            )
            == ["SUCCESS,0"] * 20
        )


def test_detects_invalid_scd2_histories(spark):
    histories = {
        "sound": [(1, 2), (2, 5), (5, None)],
        "single": [(1, None)],
        "gap": [(1, 2), (3, None)],
        "overlap": [(1, 3), (2, 3), (3, None)],
        "two current": [(1, None), (2, None)],
        "none current": [(1, 2)],
        "repeated": [(1, None), (1, None)],
        "backwards": [(2, 1), (1, None)],
        "wrong flag": [(1, None)],
    }
    rows = [
        (
            key,
            NOW.replace(day=start),
            end and NOW.replace(day=end),
            end is None and key != "wrong flag",
        )
        for key, intervals in histories.items()
        for start, end in intervals
    ]
    schema = "key string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
    invalid_df = find_invalid_scd2_histories(
        create_literal_df(spark, rows, schema), "key"
    )
    assert collect_as_lines(invalid_df) == sorted(
        histories.keys() - {"sound", "single"}
    )


def test_fact_must_reference_version_valid_on_its_date(spark):
    intervals = [
        (version_id, NOW.replace(day=2), NOW.replace(day=4)) for version_id in range(4)
    ]
    versions_df = create_literal_df(
        spark, intervals, "id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz"
    )
    references = [(0, 1), (1, 2), (1, 3), (2, 1), (2, 2), (3, 4), (9, 2), (None, 2)]
    fact_df = create_literal_df(
        spark,
        [(key, date(2024, 4, day)) for key, day in references],
        "id_canal bigint, data date",
    )
    assert collect_as_lines(
        find_invalid_version_references(fact_df, "id_canal", versions_df)
    ) == ["", "2", "3", "9"]


def test_detects_months_with_missing_line_or_one_cent_mismatch(sales):
    fact_df = allocate_order_amounts(sales)
    assert collect_as_lines(
        find_mismatched_months(fact_df.where("id != 501"), sales)
    ) == ["2024-01-01"]
    overcharged_df = fact_df.withColumn(
        "vlr_frete", F.when(F.col("id") == 505, F.lit(Decimal("0.01")))
    )
    assert collect_as_lines(find_mismatched_months(overcharged_df, sales)) == [
        "2024-03-01"
    ]
