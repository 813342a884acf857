"""The command line. Every command ends with status 0 if all went well, and 1 after an error or a failed check."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.targets import ATTAINMENT, target_attainment
from tillhouse.dimensions.calendar import upsert_holidays
from tillhouse.dimensions.star import publish_star, summarize_star_schema
from tillhouse.functions.dates import LANGUAGES, PORTUGUESE
from tillhouse.ingest.layout import organize_lines, organize_orders
from tillhouse.ingest.loader import LOADABLE_TABLES, Loader, RejectedRecords
from tillhouse.ingest.records import parse_latest_rows
from tillhouse.marts.publish import (
    PUBLISH_RESULT_SCHEMA,
    publish_marts,
    refresh_region_ranking,
    prepare_shared_sales,
)
from tillhouse.model import HOLIDAYS, PERIOD_TARGETS, REFINED, STAR, TRUSTED, TableSpec
from tillhouse.plans.daily import DailyRun, RunFailed
from tillhouse.quality.refined import validate_refined
from tillhouse.quality.star import validate_star
from tillhouse.quality.trusted import compute_post_load_profile, validate_trusted
from tillhouse.sales import Sales
from tillhouse.session import build_session
from tillhouse.sources.catalog import register_views
from tillhouse.sources.csv_files import read_deliveries
from tillhouse.sources.database import Database, DatabaseTables
from tillhouse.sources.literal import create_literal_df
from tillhouse.sources.parquet import ParquetFolder
from tillhouse.sources.warehouse import MissingTable, Warehouse
from tillhouse.status import SUCCESS

_QUERY_PACKAGES = (
    "ingest",
    "marts",
    "quality",
    "dimensions",
    "governance",
    "analytics",
    "streaming",
    "plans",
)

log = logging.getLogger("tillhouse")


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return (
            0
            if arguments.command(
                SparkSession.getActiveSession() or build_session(), arguments
            )
            else 1
        )
    except (MissingTable, RejectedRecords, RunFailed) as error:
        log.error("%s", error, exc_info=error.__cause__)
        return 1


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of every package's ``queries`` module, by name."""
    modules = [
        importlib.import_module(f"tillhouse.{package}.queries")
        for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def daily(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Load new CSV files, rebuild the marts and the ranking, and check them."""
    report = DailyRun(
        _open_warehouse(spark, arguments),
        arguments.csv,
        arguments.run_time,
        arguments.language,
        LOADABLE_TABLES,
        gate=arguments.gate,
        retry_delay=arguments.retry_delay,
    ).run()
    _show(report.rows, arguments)
    return report.passed


def load(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Load new CSV files into the trusted layer."""
    warehouse = _open_warehouse(spark, arguments)
    loader = Loader(
        warehouse,
        arguments.run_time,
        LOADABLE_TABLES,
        arguments.language,
        arguments.strict,
    )
    loader.load_folder(arguments.csv)
    _show(loader.summary().orderBy("tabela"), arguments)
    _show(compute_post_load_profile(warehouse), arguments)
    return True


def retry(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Load the quarantined records whose missing parent has arrived since."""
    loader = Loader(
        _open_warehouse(spark, arguments), arguments.run_time, LOADABLE_TABLES
    )
    loader.retry_orphans()
    _show(loader.summary().orderBy("tabela"), arguments)
    return True


def organize(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Store the orders by month and the lines by order."""
    warehouse = _open_warehouse(spark, arguments)
    organize_orders(warehouse)
    organize_lines(warehouse)
    return True


def publish(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Rebuild the six marts and the region ranking."""
    warehouse = _open_warehouse(spark, arguments)
    sales = prepare_shared_sales(Sales(warehouse))
    outcomes = publish_marts(warehouse, sales)
    _show(create_literal_df(spark, outcomes, PUBLISH_RESULT_SCHEMA), arguments)
    refresh_region_ranking(warehouse, sales)
    return all(outcome.status == SUCCESS for outcome in outcomes)


def validate(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Run a layer's checks."""
    warehouse = _open_warehouse(spark, arguments)
    if arguments.layer == TRUSTED:
        report = validate_trusted(warehouse, warehouse, arguments.run_time)
    else:
        suite = validate_refined if arguments.layer == REFINED else validate_star
        report = suite(warehouse, Sales(warehouse), arguments.run_time)
    _show(report.rows, arguments)
    return report.passed


def star(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Update the star schema's dimensions and rebuild its fact."""
    warehouse = _open_warehouse(spark, arguments)
    publish_star(warehouse, Sales(warehouse), arguments.run_time)
    _show(summarize_star_schema(warehouse), arguments)
    return True


def holidays(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Mark the holidays of a folder's feriado files on the calendar."""
    calendar = upsert_holidays(
        _open_warehouse(spark, arguments),
        _read_corrected_rows(spark, arguments, HOLIDAYS),
    )
    _show(calendar.where("eh_feriado").orderBy("data"), arguments)
    return True


def targets(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Publish the attainment of the period targets in a folder's metas files."""
    warehouse = _open_warehouse(spark, arguments)
    attainment = target_attainment(
        Sales(warehouse), _read_corrected_rows(spark, arguments, PERIOD_TARGETS)
    )
    _show(warehouse.refined(ATTAINMENT).replace(attainment).read(), arguments)
    return True


def migrate(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Copy the trusted tables of the database that the environment names into those that are still empty."""
    warehouse = _open_warehouse(spark, arguments)
    source = DatabaseTables(Database.from_environment(spark), arguments.schema)
    found = [spec for spec in LOADABLE_TABLES if source.find(spec.name)]
    for spec in found:
        if warehouse[spec.name].isEmpty():
            warehouse.table(spec.layer, spec.name).append(source[spec.name])
            log.info("copied %s", spec.name)
    if not found:
        log.error(
            "the database has none of the tables in its schema %s", arguments.schema
        )
    return bool(found)


def sql(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Run a SQL statement over the warehouse's tables, such as refined.kpis_vendas."""
    # Spark would look for a stream's log under each view's path pattern, and print a stack trace for every miss.
    spark.conf.set("spark.sql.streaming.fileStreamSink.ignoreMetadata", "true")
    register_views(_open_warehouse(spark, arguments))
    _show(spark.sql(arguments.statement), arguments)
    return True


def query(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Run a ready-made query over a folder of Parquet tables."""
    job = discover_queries()[arguments.name]
    storage = (
        {"output": arguments.warehouse}
        if "output" in inspect.signature(job).parameters
        else {}
    )
    result = job(spark, arguments.tables, **storage)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        _show(result, arguments)
    return True


def _open_warehouse(spark: SparkSession, arguments: argparse.Namespace) -> Warehouse:
    existing = (
        ParquetFolder(spark, arguments.start_from) if arguments.start_from else None
    )
    return Warehouse(spark, arguments.warehouse).create_layers(existing)


def _read_corrected_rows(
    spark: SparkSession, arguments: argparse.Namespace, spec: TableSpec
) -> DataFrame:
    return parse_latest_rows(
        read_deliveries(spark, arguments.csv, [spec.delivered_as]), spec
    )


def _show(rows: DataFrame, arguments: argparse.Namespace) -> None:
    rows.show(arguments.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    printing = argparse.ArgumentParser(add_help=False)
    printing.add_argument(
        "--rows", type=int, default=50, help="how many result rows to print"
    )

    stored = argparse.ArgumentParser(add_help=False, parents=[printing])
    stored.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    stored.add_argument(
        "--start-from", help="folder of Parquet tables that a new warehouse starts with"
    )
    stored.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="default: now",
    )

    delivered = argparse.ArgumentParser(add_help=False, parents=[stored])
    delivered.add_argument("--csv", required=True, help="folder of delivered CSV files")

    loading = argparse.ArgumentParser(add_help=False, parents=[delivered])
    loading.add_argument(
        "--language",
        choices=LANGUAGES,
        default=PORTUGUESE,
        help="of new calendar labels",
    )

    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(
        command: Callable, options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__, help=command.__doc__, parents=[options]
        )
        added.set_defaults(command=command)
        return added

    options = add(daily, loading)
    options.add_argument(
        "--gate",
        action="store_true",
        help="keep the old marts if the trusted layer fails a check",
    )
    options.add_argument(
        "--retry-delay",
        type=float,
        default=300,
        help="seconds before a failed stage's second try",
    )
    add(load, loading).add_argument(
        "--strict", action="store_true", help="fail instead of quarantining records"
    )
    add(retry, stored)
    add(organize, stored)
    add(publish, stored)
    add(validate, stored).add_argument("layer", choices=(TRUSTED, REFINED, STAR))
    add(star, stored)
    add(holidays, delivered)
    add(targets, delivered)
    add(migrate, stored).add_argument(
        "--schema", default=TRUSTED, help="the database's schema to copy from"
    )
    add(sql, stored).add_argument("statement")
    options = add(query, printing)
    options.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    options.add_argument("--tables", required=True, help="folder of Parquet tables")
    options.add_argument(
        "--warehouse",
        help="where a job keeps its tables; default: a new scratch warehouse",
    )
    options.add_argument(
        "--save", help="new folder to write the whole result to, as Parquet"
    )
    return parser
