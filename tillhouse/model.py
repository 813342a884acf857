"""The retail data model: the single source of truth for table schemas, defaults and constraints.

Parquet does not enforce these rules. The readers, loader, data quality checks and data
dictionary all use these definitions. Table names, column names and stored values are in
Portuguese to match the business's source files and dashboards.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Warehouse layers. Each is a separate folder so that access can be granted per layer.
TRUSTED = "trusted"
REFINED = "refined"
STAR = "star"
RESTRICTED = "restricted"
LAYERS = (TRUSTED, REFINED, STAR, RESTRICTED)

# Order statuses and line flags used in business logic. Matching is exact: 'finalizado' matches neither status.
COMPLETED = "FINALIZADO"
CANCELLED = "CANCELADO"
ACTIVE_FLAG = "N"
CANCELLED_FLAG = "S"

# Exactly two uppercase letters. Uses `\z` because Java's `$` would also accept a trailing newline.
STATE_PATTERN = r"\A[A-Z]{2}\z"

# Maps alternative CSV header names to canonical column names.
HEADER_ALIASES = {
    "idMarca": "id_marca",
    "vlr_meta": "valor",
    "uf_entrega": "sgl_uf_entrega",
}

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
BOOLEAN = BooleanType()
MONEY = DecimalType(12, 2)
PRICE = DecimalType(10, 2)
DEGREES = DecimalType(10, 7)


@dataclass(frozen=True)
class Field:
    """A column definition with its load and validation rules.

    ``default`` applies only when the column is missing from the source file. ``padded`` text has
    trailing spaces trimmed before ``length`` is checked. ``pattern`` and ``bounds`` allow nulls.
    The loader generates sequential values for a ``serial`` column missing from the source file.
    """

    name: str
    type: DataType
    description: str
    required: bool = False
    default: str | bool | None = None
    length: int | None = None
    padded: bool = False
    json: bool = False
    pattern: str | None = None
    bounds: tuple[int, int] | None = None
    serial: bool = False
    personal: bool = False


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key constraint: non-null ``column`` values must exist in ``parent_column`` of ``parent``."""

    column: str
    parent: str
    parent_column: str = "id"


@dataclass(frozen=True)
class TableSpec:
    """A table definition. ``fields`` come from source files; the loader populates the ``audit`` columns.

    Loaded rows are written in ``sorted_by`` order so that Parquet statistics enable data skipping on those columns.
    """

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    audit: tuple[Field, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    unique: tuple[str, ...] = ()
    layer: str = TRUSTED
    alias: str | None = None
    sorted_by: tuple[str, ...] = ()

    @property
    def delivered_as(self) -> str:
        """The table name used by source files."""
        return self.alias or self.name

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def columns(self) -> tuple[Field, ...]:
        return self.fields + self.audit

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(column.name, column.type) for column in self.columns]
        )


_CREATED_AT = Field("criado_em", TIMESTAMP, "When the row was loaded")
_UPDATED_AT = Field("atualizado_em", TIMESTAMP, "When the row was last changed")
_CHANGED_AT = Field(
    "alterado_em", TIMESTAMP, "When the change happened at its source", required=True
)
_RECEIVED_AT = Field("recebido_em", TIMESTAMP, "When the row arrived", required=True)

BRANDS = TableSpec(
    "marca",
    key=("id",),
    fields=(
        Field("id", BIGINT, "Brand id", required=True),
        Field(
            "nome",
            TEXT,
            "Brand name; two brands may share one",
            required=True,
            length=100,
        ),
    ),
    audit=(_CREATED_AT, _UPDATED_AT),
)

CATEGORIES = TableSpec(
    "categoria",
    key=("id_categoria",),
    fields=(
        Field("id_categoria", BIGINT, "Category id", required=True),
        Field("nome", TEXT, "Category name", required=True, length=100),
        Field("id_categoria_pai", BIGINT, "Parent category; null for a department"),
        Field(
            "nivel",
            INT,
            "Declared level: 1 department, 2 category, 3 subcategory",
            required=True,
            bounds=(1, 3),
        ),
        Field("ativo", BOOLEAN, "Whether the category is in use", default=True),
    ),
    audit=(_CREATED_AT, _UPDATED_AT),
    foreign_keys=(ForeignKey("id_categoria_pai", "categoria", "id_categoria"),),
    unique=("nome",),
)

GEOGRAPHY = TableSpec(
    "geografia",
    key=("id_geografia",),
    fields=(
        Field("id_geografia", BIGINT, "Delivery place id", required=True),
        Field("cidade", TEXT, "City", length=100),
        Field("uf", TEXT, "Two-letter state", length=2, padded=True),
        Field("regiao", TEXT, "Region of the country", length=50),
        Field("cep", TEXT, "Postcode", length=10),
        Field("latitude", DEGREES, "Latitude in degrees"),
        Field("longitude", DEGREES, "Longitude in degrees"),
    ),
)

CHANNELS = TableSpec(
    "canal",
    key=("id_canal",),
    fields=(
        Field("id_canal", BIGINT, "Sales channel id", required=True),
        Field("nome", TEXT, "Channel name", length=100),
        Field("tipo", TEXT, "Online, offline or marketplace", length=50),
        Field(
            "plataforma",
            TEXT,
            "Where it sells, such as the site, the app or a shop",
            length=100,
        ),
    ),
)

CAMPAIGNS = TableSpec(
    "campanha",
    key=("id_campanha",),
    fields=(
        Field("id_campanha", BIGINT, "Marketing campaign id", required=True),
        Field("nome", TEXT, "Campaign name", length=200),
        Field("tipo", TEXT, "Medium, such as email or SMS", length=50),
        Field("data_inicio", DATE, "First day of the campaign"),
        Field("data_fim", DATE, "Last day of the campaign"),
        Field("investimento", MONEY, "What was spent on it"),
    ),
)

CALENDAR = TableSpec(
    "calendario",
    key=("data",),
    fields=(
        Field("data", DATE, "The day", required=True),
        Field("ano", INT, "Year"),
        Field("mes", INT, "Month, 1 to 12"),
        Field("dia", INT, "Day of the month"),
        Field(
            "descricao",
            TEXT,
            "The day written out, or a label given by hand",
            length=50,
        ),
    ),
    alias="data",
)

PRODUCTS = TableSpec(
    "produto",
    key=("id",),
    fields=(
        Field("id", BIGINT, "Product id", required=True),
        Field("id_marca", BIGINT, "The product's brand", required=True),
        Field(
            "nome",
            TEXT,
            "Product name; two products may share one",
            required=True,
            length=255,
        ),
        Field(
            "descricao",
            TEXT,
            "Catalogue description",
            default="Sem descrição disponível",
        ),
        Field("id_categoria", BIGINT, "The product's category, at any level"),
    ),
    audit=(_CREATED_AT, _UPDATED_AT),
    foreign_keys=(
        ForeignKey("id_marca", "marca"),
        ForeignKey("id_categoria", "categoria", "id_categoria"),
    ),
)

CUSTOMERS = TableSpec(
    "cliente_pii",
    key=("cliente_id",),
    fields=(
        Field("cliente_id", BIGINT, "Customer id", required=True),
        Field("nome_full", TEXT, "Full name", length=255),
        Field(
            "cpf",
            TEXT,
            "Tax number, as text to keep its leading zeros",
            length=11,
            padded=True,
        ),
        Field("email", TEXT, "Email address", length=255),
        Field("telefone", TEXT, "Phone number", length=50),
        Field("endereco", TEXT, "Postal address as JSON text", json=True),
    ),
    audit=(_CREATED_AT,),
    layer=RESTRICTED,
)

PSEUDONYMS = TableSpec(
    "cliente_pseudo",
    key=("cliente_id",),
    fields=(
        Field("cliente_id", BIGINT, "Customer id", required=True, personal=True),
        Field(
            "cliente_id_hash",
            TEXT,
            "The customer's pseudonym",
            length=64,
            padded=True,
            personal=True,
        ),
    ),
    foreign_keys=(ForeignKey("cliente_id", "cliente_pii", "cliente_id"),),
    unique=("cliente_id_hash",),
)

ORDERS = TableSpec(
    "pedido",
    key=("id",),
    fields=(
        Field("id", BIGINT, "Order id", required=True),
        Field("data", DATE, "Day of the order", required=True),
        Field("status", TEXT, "Order status", default=COMPLETED, length=50),
        Field(
            "sgl_uf_entrega",
            TEXT,
            "Delivery state",
            length=2,
            padded=True,
            pattern=STATE_PATTERN,
        ),
        Field(
            "vlr_total", MONEY, "Order total; should equal the value of its live lines"
        ),
        Field(
            "cliente_id_hash",
            TEXT,
            "The customer's pseudonym",
            length=64,
            padded=True,
            personal=True,
        ),
        Field("id_geografia_entrega", BIGINT, "Delivery place"),
        Field("id_canal", BIGINT, "Sales channel"),
        Field("id_campanha", BIGINT, "Marketing campaign, if any"),
        Field("vlr_desconto", MONEY, "Discount, not included in the total"),
        Field("vlr_frete", MONEY, "Freight, not included in the total"),
    ),
    audit=(_CREATED_AT, _UPDATED_AT),
    foreign_keys=(
        ForeignKey("data", "calendario", "data"),
        ForeignKey("cliente_id_hash", "cliente_pseudo", "cliente_id_hash"),
    ),
    sorted_by=("data", "sgl_uf_entrega"),
)

ORDER_LINES = TableSpec(
    "pedido_item",
    key=("id",),
    fields=(
        Field("id", BIGINT, "Order line id", required=True, serial=True),
        Field("id_pedido", BIGINT, "The line's order", required=True),
        Field("id_produto", BIGINT, "The product sold", required=True),
        Field(
            "flg_cancelado",
            TEXT,
            "N if live, S if cancelled",
            default=ACTIVE_FLAG,
            length=1,
            padded=True,
        ),
        Field("qtd_produto", INT, "Units"),
        Field("vlr_unitario", PRICE, "Price of one unit"),
    ),
    foreign_keys=(
        ForeignKey("id_pedido", "pedido"),
        ForeignKey("id_produto", "produto"),
    ),
    sorted_by=("id_pedido", "id"),
)

MONTHLY_TARGETS = TableSpec(
    "meta",
    key=("ano", "mes", "id_marca"),
    fields=(
        Field("ano", INT, "Year of the target", required=True),
        Field("mes", INT, "Month of the target", required=True),
        Field("dia", INT, "Unused: targets are monthly"),
        Field("id_marca", BIGINT, "The brand that has the target", required=True),
        Field("valor", MONEY, "Sales target"),
    ),
    audit=(_CREATED_AT, _UPDATED_AT),
    foreign_keys=(ForeignKey("id_marca", "marca"),),
)

HOLIDAYS = TableSpec(
    "feriado",
    key=("data",),
    fields=(
        Field("id", BIGINT, "Holiday id"),
        Field("data", DATE, "Day of the holiday", required=True),
        Field("nome", TEXT, "Holiday name", length=100),
        Field("tipo", TEXT, "National, state, municipal or commercial", length=50),
        Field("uf", TEXT, "State that keeps it; null for all", length=2, padded=True),
        Field("cidade", TEXT, "City that keeps it; null for all", length=100),
    ),
)

PERIOD_TARGETS = TableSpec(
    "metas",
    key=("id",),
    fields=(
        Field("id", BIGINT, "Target id", required=True),
        Field("id_tipo_meta", BIGINT, "What is measured: 1 money, 2 units"),
        Field("id_marca", BIGINT, "Brand; null for any"),
        Field("id_categoria", BIGINT, "Category; null for any"),
        Field("id_canal", BIGINT, "Channel; null for any"),
        Field("id_geografia", BIGINT, "Delivery place; null for any"),
        Field("periodo_inicio", DATE, "First day of the period", required=True),
        Field("periodo_fim", DATE, "Last day of the period", required=True),
        Field("valor", MONEY, "The target"),
    ),
)

ORDER_UPDATES = TableSpec(
    "pedido_alteracao",
    key=("id",),
    fields=(
        Field("id", BIGINT, "Update id", required=True),
        Field("id_pedido", BIGINT, "The order that changed", required=True),
        Field("status", TEXT, "New status"),
        Field("sgl_uf_entrega", TEXT, "New delivery state"),
        Field("vlr_total", MONEY, "New total"),
        _CHANGED_AT,
        _RECEIVED_AT,
    ),
)

PRODUCT_UPDATES = TableSpec(
    "produto_alteracao",
    key=("id",),
    fields=(
        Field("id", BIGINT, "Update id", required=True),
        Field("id_produto", BIGINT, "The product that changed", required=True),
        Field("nome", TEXT, "New name", required=True),
        Field("id_marca", BIGINT, "New brand", required=True),
        Field("id_categoria", BIGINT, "New category"),
        Field("preco_sugerido", PRICE, "New list price"),
        _CHANGED_AT,
        _RECEIVED_AT,
    ),
)

RAW_RECORDS = TableSpec(
    "carga_csv",
    key=("id",),
    fields=(
        Field(
            "id",
            BIGINT,
            "Record id; earlier deliveries have smaller ones",
            required=True,
        ),
        Field("arquivo", TEXT, "Name of the delivered file", required=True),
        Field("tabela", TEXT, "Table that the file is meant for", required=True),
        Field("cabecalho", TEXT, "The file's header line", required=True),
        Field("linha", INT, "Position of the record in its file", required=True),
        Field("registro", TEXT, "The record's CSV text", required=True, personal=True),
        _RECEIVED_AT,
    ),
    layer=RESTRICTED,
)

# A second source with the same raw schema, providing categories, locations and pseudonyms.
RAW_MASTER_DATA_RECORDS = replace(RAW_RECORDS, name="carga_cadastro")

# Core business tables, optional tables, and the full set that a warehouse is initialized with.
BASE_TABLES = (
    BRANDS,
    CATEGORIES,
    GEOGRAPHY,
    CALENDAR,
    PRODUCTS,
    CUSTOMERS,
    ORDERS,
    ORDER_LINES,
    MONTHLY_TARGETS,
)
OPTIONAL_TABLES = (CHANNELS, CAMPAIGNS, PSEUDONYMS)
WAREHOUSE_TABLES = (*BASE_TABLES, *OPTIONAL_TABLES, ORDER_UPDATES, PRODUCT_UPDATES)

SPECS = {
    spec.name: spec
    for spec in (*WAREHOUSE_TABLES, RAW_RECORDS, RAW_MASTER_DATA_RECORDS)
}
