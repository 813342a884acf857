"""End-to-end tests for the daily run and the CLI, from CSV ingestion to validation results."""

import csv
from datetime import datetime

import pytest

from tests.small_shop import SHOP
from tests.support import (
    collect_as_lines,
    deliveries,
    make_dataframe,
    stopping_before_write,
    write_tables,
)
from tillhouse import model
from tillhouse.cli import main
from tillhouse.marts.publish import KPIS, MARTS, REGION_RANKING
from tillhouse.plans.daily import DailyRun, RunFailed
from tillhouse.plans.queries import stage_run_times
from tillhouse.timing import RUN_TIMES_TABLE, Stopwatch, Timing, build_run_time_report

NOW = datetime(2024, 4, 1)


@pytest.fixture
def command(spark, warehouse):
    return lambda *args: main([*map(str, args), "--warehouse", warehouse.root])


@pytest.fixture
def shop(tmp_path):
    return write_tables(tmp_path / "shop", **SHOP)


def make_brand_run(warehouse, **options):
    deliveries_df = make_dataframe(
        warehouse.spark, "carga_csv", deliveries(("marca", "id,nome", "1,Alfa"))
    )
    return DailyRun(warehouse, deliveries_df, NOW, specs=[model.BRANDS], **options)


def test_daily_command_builds_validated_marts_from_csv_and_retries_failed_stage(
    command, warehouse, tmp_path, capsys
):
    for name, rows in SHOP.items():
        with open(
            tmp_path / f"{model.SPECS[name].delivered_as}.csv",
            "w",
            encoding="utf-8",
            newline="",
        ) as file:
            csv.writer(file).writerows(
                [rows[0].keys(), *(row.values() for row in rows)]
            )
    (tmp_path / "feriado.csv").write_text("data,nome\n2024-01-01,Ano Novo\n")
    with stopping_before_write(REGION_RANKING, times=1):
        assert (
            command(
                "daily",
                "--csv",
                tmp_path,
                "--gate",
                "--language",
                "en_US",
                "--retry-delay",
                0,
            )
            == 0
        )

    assert warehouse.table_names(model.REFINED) == sorted(
        [REGION_RANKING, *(mart.table for mart in MARTS)]
    )
    assert collect_as_lines(warehouse.refined(KPIS.table).read(), "receita_bruta") == [
        "1149.75",
        "1480.00",
    ]
    timings_df = build_run_time_report(warehouse.trusted(RUN_TIMES_TABLE).read())
    assert {
        "load,pedido,1,0",
        "mart,kpis_vendas,1,0",
        "stage,refresh_ranking,2,1",
        "check,units,1,0",
    } <= set(
        collect_as_lines(timings_df, "etapa", "passo", "qtd_execucoes", "qtd_falhas")
    )
    assert command("organize") == command("star") == 0
    assert collect_as_lines(
        warehouse.table(model.STAR, "dim_tempo").read().where("eh_feriado"),
        "nome_feriado",
    ) == ["Ano Novo"]
    assert command("sql", "SELECT descricao FROM trusted.data WHERE eh_feriado") == 0
    assert "Monday, 01 January 2024" in capsys.readouterr().out


def test_downstream_stages_are_skipped_when_a_stage_fails_twice(warehouse):
    run = make_brand_run(warehouse.create_layers())
    with stopping_before_write("marca"), pytest.raises(RunFailed):
        run.run()
    assert list(run.statuses.values()) == ["ERROR", "SKIPPED", "SKIPPED", "SKIPPED"]
    stages_df = warehouse.trusted(RUN_TIMES_TABLE).read().where("etapa = 'stage'")
    assert collect_as_lines(stages_df, "passo", "status") == ["load,ERROR"] * 2


def test_quality_gate_blocks_marts_when_trusted_layer_has_errors(warehouse):
    run = make_brand_run(warehouse, gate=True)
    with pytest.raises(RunFailed):
        run.run()
    assert (
        run.statuses["check_trusted"] == "ERROR"
        and warehouse.table_names(model.REFINED) == []
    )


def test_run_times_are_reported_across_runs(warehouse):
    for day, status, seconds in [(2, "SUCCESS", 1.0), (1, "ERROR", 5.0)]:
        stopwatch = Stopwatch()
        stopwatch.timings.append(Timing("load", "marca", status, seconds))
        stopwatch.save(warehouse, NOW.replace(day=day))
    report_df = build_run_time_report(warehouse.trusted(RUN_TIMES_TABLE).read())
    assert collect_as_lines(report_df) == [
        "load,marca,2,1,3.0,5.0,1.0,2024-04-02 00:00:00"
    ]


def test_stages_are_timed_every_run_and_loads_only_on_delivery_days(spark, tmp_path):
    files = [("marca", "id,nome", "4,Delta"), ("meta", "ano,mes,id_marca", "2024,2,4")]
    delivery_rows = deliveries(*files, received="2025-01-14")
    delivery_rows += deliveries(
        ("marca", "id,nome", "5,"), first_id=9, received="2025-01-15"
    )
    report = stage_run_times(
        spark, write_tables(tmp_path, **SHOP, carga_csv=delivery_rows)
    ).collect()
    runs = {(row.etapa, row.passo): row.qtd_execucoes for row in report}
    assert {
        step: count for (stage, step), count in runs.items() if stage == "load"
    } == {"marca": 2, "meta": 1}
    assert [
        count
        for (stage, _), count in runs.items()
        if stage in ("stage", "mart", "check")
    ] == [2] * (4 + 7 + 6)
    assert all(
        row.qtd_falhas == 0 and 0 < row.segundos_media <= row.segundos_max
        for row in report
    )


def test_retry_succeeds_and_star_validation_fails_on_empty_warehouse(command):
    assert (command("retry"), command("validate", "star")) == (0, 1)


def test_validation_fails_until_marts_are_published(command, shop):
    assert command("validate", "refined", "--start-from", shop) == 1
    assert command("publish") == 0
    assert command("validate", "refined") == 0


def test_strict_load_exits_nonzero_on_invalid_record(command, tmp_path):
    (tmp_path / "marca.csv").write_text("id,nome\nx,Alfa\n")
    assert command("load", "--csv", tmp_path, "--strict") == 1


def test_holidays_and_targets_load_from_csv_with_corrections_applied(
    command, warehouse, shop, tmp_path
):
    (tmp_path / "feriado_1.csv").write_text("data,nome\n2024-01-01,Errado\n")
    (tmp_path / "feriado_2.csv").write_text("data,nome\n2024-01-01,Ano Novo\n")
    header = "id,id_marca,periodo_inicio,periodo_fim,valor"
    (tmp_path / "metas.csv").write_text(f"{header}\n1,2,2024-01-01,2024-12-31,1400\n")
    assert (
        command("holidays", "--csv", tmp_path, "--start-from", shop)
        == command("targets", "--csv", tmp_path)
        == 0
    )
    assert collect_as_lines(
        warehouse["calendario"].where("eh_feriado"), "nome_feriado"
    ) == ["Ano Novo"]
    assert collect_as_lines(warehouse.refined("atingimento_metas").read()) == [
        "1,1400.00,700.00,50.00"
    ]


def test_query_command_persists_tables_and_saves_result(
    spark, command, warehouse, shop, tmp_path
):
    assert (
        command(
            "query", "build_calendar", "--tables", shop, "--save", tmp_path / "result"
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 56
    assert warehouse.refined("calendario_completo").read().count() == 56
