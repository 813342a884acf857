"""Tests for ingestion: constraints, audit logging and failure recovery. All records and customers are synthetic."""

import hashlib
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.small_shop import SHOP
from tests.support import (
    LARGE_SCALE_CONF,
    Stopped,
    collect_as_lines,
    deliveries,
    make_dataframe,
    settings,
    stopping_before_write,
    write_tables,
)
from tillhouse import model
from tillhouse.dimensions.calendar import upsert_holidays
from tillhouse.functions.dates import ENGLISH, timestamp_ntz_literal
from tillhouse.ingest import constraints
from tillhouse.ingest.landing import profile_columns, land_csv_folder
from tillhouse.ingest.loader import (
    AUDIT_LOG,
    DELIVERED_TABLES,
    FILE_LEDGER,
    LOADABLE_TABLES,
    QUARANTINE,
    RESERVED_IDS,
    SKIPPED_FILES,
    Loader,
    RejectedRecords,
    group_by_dependency_level,
    read_quarantine,
)
from tillhouse.ingest.queries import recover_early_lines
from tillhouse.sources.literal import create_literal_df
from tillhouse.sources.parquet import ParquetFolder
from tillhouse.sources.warehouse import Warehouse

NOW = datetime(2025, 1, 16, 3, 0)

CATALOGUE = [model.BRANDS, model.PRODUCTS]
CATALOGUE_FILES = [
    ("produto", "id,idMarca,nome", "10,2,Orphan", "10,1,Bola", "10.0,1,Copy"),
    ("marca", "id,nome", "1,Alfa", "2,"),
]


def load(warehouse, specs, *files, first_id=1, received="2025-01-02", **options):
    loader = Loader(warehouse, NOW, specs, **options)
    loader.load(
        make_dataframe(
            warehouse.spark,
            "carga_csv",
            deliveries(*files, first_id=first_id, received=received),
        )
    )
    return loader


def collect_rejections(warehouse):
    return collect_as_lines(read_quarantine(warehouse), "motivo", "registro")


def assert_catalogue_loaded_once(warehouse):
    assert collect_as_lines(warehouse["marca"]) == [f"1,Alfa,{NOW},{NOW}"]
    assert collect_as_lines(warehouse["produto"], "id", "nome", "descricao") == [
        "10,Bola,Sem descrição disponível"
    ]
    assert collect_rejections(warehouse) == [
        "duplicate,10.0,1,Copy",
        "null,2,",
        "reference,10,2,Orphan",
    ]
    audit_df = warehouse.trusted(AUDIT_LOG).read().drop("usuario")
    assert collect_as_lines(audit_df) == [
        f"1,trusted.marca,{NOW},1",
        f"2,trusted.produto,{NOW},1",
    ]


def test_every_table_loads_after_its_parents():
    levels = {
        spec.name: level
        for level, specs in enumerate(group_by_dependency_level(LOADABLE_TABLES))
        for spec in specs
    }
    assert len(levels) == len(LOADABLE_TABLES)
    for spec in LOADABLE_TABLES:
        assert all(
            levels[key.parent] < levels[spec.name]
            for key in spec.foreign_keys
            if key.parent != spec.name
        )


def test_rerun_is_idempotent_and_redelivered_records_are_rejected(warehouse, caplog):
    for _ in range(2):
        load(warehouse, CATALOGUE, *CATALOGUE_FILES)
    assert_catalogue_loaded_once(warehouse)
    assert "no new files for marca" in caplog.text

    loader = load(warehouse, CATALOGUE, *CATALOGUE_FILES, received="2025-01-03")
    assert collect_as_lines(loader.summary()) == [
        "marca,1,4,1,3,1",
        "produto,1,6,1,5,1",
    ]


@pytest.mark.parametrize(
    "table", [FILE_LEDGER, QUARANTINE, "marca", AUDIT_LOG, "produto"]
)
def test_rerun_completes_interrupted_load(warehouse, table):
    Loader(warehouse, NOW, CATALOGUE)
    with stopping_before_write(table), pytest.raises(Stopped):
        load(warehouse, CATALOGUE, *CATALOGUE_FILES)
    load(warehouse, CATALOGUE, *CATALOGUE_FILES)
    assert_catalogue_loaded_once(warehouse)


def test_strict_load_writes_nothing_if_any_record_is_rejected(warehouse):
    files = [("marca", "id,nome", "1,Alfa"), ("produto", "id,id_marca,nome", "1,2,x")]
    with pytest.raises(RejectedRecords, match="produto.*reference"):
        load(warehouse, CATALOGUE, *files, strict=True)
    assert (
        warehouse["marca"].isEmpty() and warehouse.trusted(AUDIT_LOG).read().isEmpty()
    )


def test_orphan_lines_are_recovered_exactly_once_after_order_arrives(
    spark, warehouse, tmp_path
):
    early_lines = deliveries(
        ("pedido_item", "id_pedido,id_produto", "1,10", "1,10", "2,10", "1,x"),
        ("pedido_item", "id,id_pedido,id_produto", "7,1,11", "7,1,12", "500,1,10"),
    )
    late_orders = deliveries(
        ("pedido", "id,data", "1,2024-01-01"), first_id=20, received="2025-01-10"
    )
    folder = write_tables(
        tmp_path / "tables", **SHOP, carga_csv=early_lines + late_orders
    )
    recovered = [
        collect_as_lines(
            recover_early_lines(spark, folder, warehouse.root), "id", "id_produto"
        )
        for _ in range(2)
    ]
    assert recovered == [[",10", ",10", "7,11"], []]
    generated_id_rows = [f"{RESERVED_IDS + offset},10" for offset in (1, 2)]
    assert collect_as_lines(
        warehouse["pedido_item"].where("id_pedido = 1"), "id", "id_produto"
    ) == [*generated_id_rows, "7,11"]

    load(warehouse, [model.ORDERS], ("pedido", "id,data", "2,2024-01-01"))
    Loader(warehouse, NOW, [model.ORDER_LINES]).retry_orphans()
    assert collect_as_lines(
        warehouse["pedido_item"].where("id_pedido < 100"), "id_pedido"
    ) == ["1", "1", "1", "2"]


def test_incremental_loads_match_single_full_load(spark, samples):
    source = ParquetFolder(spark, samples("sf0.01"))

    def load_and_collect(*days):
        warehouse = Warehouse.at(spark, None).create_layers(source)
        for day in days:
            loader = Loader(warehouse, NOW.replace(day=day))
            loader.load(
                source["carga_csv"].where(
                    F.col("recebido_em") < timestamp_ntz_literal(date(2025, 1, day))
                )
            )
        lines_df = warehouse["pedido_item"].withColumn(
            "id", F.least("id", F.lit(RESERVED_IDS))
        )
        other_dfs = [
            warehouse[spec.name].select(*spec.field_names)
            for spec in DELIVERED_TABLES
            if spec != model.ORDER_LINES
        ]
        rejected_df = read_quarantine(warehouse).drop("rejeitado_em")
        return [
            collect_as_lines(df)
            for df in (loader.summary(), rejected_df, lines_df, *other_dfs)
        ]

    assert load_and_collect(6, 9, 16) == load_and_collect(16)


@pytest.mark.parametrize("table", [QUARANTINE, "produto", AUDIT_LOG])
def test_orphan_is_loaded_exactly_once_after_interrupted_parent_load(warehouse, table):
    load(
        warehouse, CATALOGUE, ("produto", "id,id_marca,nome", "1,7,Early", "2,8,Orphan")
    )
    parent_file = ("marca", "id,nome", "7,Alfa")
    with stopping_before_write(table), pytest.raises(Stopped):
        load(warehouse, CATALOGUE, parent_file)
    load(warehouse, CATALOGUE, parent_file, strict=True)
    assert collect_as_lines(warehouse["produto"], "nome") == [
        "Early"
    ] and collect_rejections(warehouse) == ["reference,2,8,Orphan"]


def test_large_load_pushes_down_key_range_filters_and_stages_raw_text_once(
    spark, warehouse, tmp_path, monkeypatch
):
    stage_calls = []
    original_stage = constraints.stage

    def spy_stage(df, *args):
        stage_calls.append(
            (df.columns, df._jdf.queryExecution().executedPlan().toString())
        )
        return original_stage(df, *args)

    monkeypatch.setattr(constraints, "stage", spy_stage)
    warehouse.create_layers(
        ParquetFolder(spark, write_tables(tmp_path / "tables", **SHOP))
    )
    with settings(
        spark, LARGE_SCALE_CONF | {"spark.sql.maxMetadataStringLength": "999"}
    ):
        load(
            warehouse,
            [model.ORDER_LINES],
            ("pedido_item", "id,id_pedido,id_produto", "506,103,10", "507,104,12"),
        )
    (record_columns, _), (rejection_columns, plan) = stage_calls
    assert (
        "registro" in record_columns
        and len(rejection_columns) == 2
        and "Broadcast" not in plan
    )
    for pushed_filter in (
        "GreaterThanOrEqual(id,506)",
        "LessThanOrEqual(id,507)",
        "GreaterThanOrEqual(id,103)",
    ):
        assert pushed_filter in plan


def test_every_skipped_file_is_reported(warehouse, tmp_path, caplog):
    (folder := tmp_path / "files").mkdir()
    for name in ("marca.xlsx", "outra.csv", "marca_jan.csv"):
        (folder / name).write_text("id,nome\n1,Alfa\n")
    Loader(warehouse, NOW, [model.BRANDS]).load_folder(str(folder))
    assert "marca.xlsx" in caplog.text and "outra.csv" in caplog.text
    assert warehouse.trusted(SKIPPED_FILES).read().count() == 2 and collect_as_lines(
        warehouse["marca"], "nome"
    ) == ["Alfa"]


def test_child_category_is_accepted_only_if_parent_is_accepted(warehouse):
    records = [
        "3,C,2,3",
        "2,B,1,2",
        "1,A,,1",
        "4,D,5,2",
        "5,E,4,2",
        "6,F,,4",
        "7,G,6,2",
        "8,A,,1",
    ]
    load(
        warehouse,
        [model.CATEGORIES],
        ("categoria", "id_categoria,nome,id_categoria_pai,nivel", *records),
    )
    assert collect_as_lines(warehouse["categoria"], "ativo", "caminho_completo") == [
        "True,A",
        "True,A > B",
        "True,A > B > C",
    ]
    assert collect_rejections(warehouse) == [
        "check,6,F,,4",
        "duplicate,8,A,,1",
        "reference,4,D,5,2",
        "reference,5,E,4,2",
        "reference,7,G,6,2",
    ]


def test_orders_can_reference_default_or_delivered_pseudonym(warehouse):
    default_hash = hashlib.sha256(b"2").hexdigest()
    orders = [
        f"{i},2024-01-01,{pseudonym}"
        for i, pseudonym in enumerate([default_hash, "own", "", "other"])
    ]
    load(
        warehouse,
        [model.CALENDAR, model.CUSTOMERS, model.PSEUDONYMS, model.ORDERS],
        ("pedido", "id,data,cliente_id_hash", *orders),
        ("cliente_pseudo", "cliente_id,cliente_id_hash", "1,own", "2,own", "3,other"),
        ("cliente_pii", "cliente_id", "1", "2"),
        ("data", "data", "2024-01-01"),
    )
    assert collect_as_lines(warehouse["pedido"], "id") == ["0", "1", "2"]
    assert collect_rejections(warehouse) == [
        "duplicate,2,own",
        "reference,3,2024-01-01,other",
        "reference,3,other",
    ]


def test_pii_is_written_only_to_restricted_layer(warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "tillhouse.operators.staging.scratch_root", lambda _: str(tmp_path / "scratch")
    )
    monkeypatch.setattr(
        "tillhouse.sources.files.TemporaryFolder.discard", lambda _: None
    )
    (tmp_path / "cliente_pii.csv").write_text(
        'cliente_id,nome_full\n1,"Secret\nName"\nx,Secret Name\n'
    )
    Loader(warehouse, NOW, [model.CUSTOMERS, model.BRANDS]).load_folder(str(tmp_path))
    pii_files = [
        path
        for path in tmp_path.rglob("*.parquet")
        if "Secret" in str(pq.read_table(path).to_pylist())
    ]
    assert {path.relative_to(tmp_path).parts[1:3] for path in pii_files} == {
        ("restricted", "cliente_pii"),
        ("restricted", QUARANTINE),
        ("restricted", "staging"),
    }


def test_new_dates_get_descriptions_and_append_to_calendar_with_holidays(
    spark, warehouse
):
    load(
        warehouse,
        [model.CALENDAR],
        ("data", "data,descricao", "2024-03-05,", "2024-03-06,Feira"),
    )
    holidays_df = create_literal_df(
        spark,
        [(date(2024, 3, 6), "Festa", None)],
        "data date, nome string, tipo string",
    )
    upsert_holidays(warehouse, holidays_df)
    load(
        warehouse,
        [model.CALENDAR],
        ("data", "data", "2024-03-09"),
        first_id=9,
        language=ENGLISH,
    )
    assert collect_as_lines(warehouse["calendario"], "descricao", "nome_feriado") == [
        "Feira,Festa",
        "Saturday, 09 March 2024,",
        "Terça-feira, 05 Março 2024,",
    ]


def test_holidays_are_upserted_by_date_and_applied_once_date_is_loaded(
    spark, warehouse
):
    def upsert(*holidays):
        rows = [(date(2024, 1, day), name, None) for day, name in holidays]
        calendar_df = upsert_holidays(
            warehouse,
            create_literal_df(spark, rows, "data date, nome string, tipo string"),
        )
        return collect_as_lines(calendar_df.where("eh_feriado"), "nome_feriado")

    load(warehouse, [model.CALENDAR], ("data", "data", "2024-01-01", "2024-01-02"))
    assert upsert((1, "Ano Novo"), (2, "Errado"), (3, "Adiante")) == [
        "Ano Novo",
        "Errado",
    ]
    load(warehouse, [model.CALENDAR], ("data", "data", "2024-01-03"), first_id=9)
    assert upsert((2, "Festa")) == ["Adiante", "Ano Novo", "Festa"]


def test_landing_retains_and_profiles_duplicates_and_orphans(warehouse, tmp_path):
    (tmp_path / "marca.csv").write_text(
        f"nome,id\n{'é' * 101},1\nNA,1\nx,one\n", encoding="utf-8"
    )
    for _ in range(2):
        land_csv_folder(warehouse, str(tmp_path), CATALOGUE, NOW)
    profile_df = profile_columns(warehouse, [model.BRANDS])
    assert collect_as_lines(profile_df) == ["marca,id,2,0,1,", "marca,nome,2,1,1,101"]
    assert collect_rejections(warehouse) == ["type,x,one"]
