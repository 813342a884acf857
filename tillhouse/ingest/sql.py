"""DuckDB SQL equivalents of the load and merge queries, using their default parameters."""

from __future__ import annotations

from collections.abc import Sequence

from tillhouse import model
from tillhouse.functions.csv_text import NULL_MARKERS
from tillhouse.model import Field, TableSpec
from tillhouse.sql import latest_update_subquery, cast_money, statement

_CELL_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'
_RUN_TIME = "TIMESTAMP '2025-01-16'"
_TRUE_WORDS = ("true", "t", "yes", "y", "on", "1")
_FALSE_WORDS = ("false", "f", "no", "n", "off", "0")

_LOAD_ORDER = (
    model.BRANDS,
    model.PRODUCTS,
    model.CALENDAR,
    model.CUSTOMERS,
    model.ORDERS,
    model.ORDER_LINES,
    model.MONTHLY_TARGETS,
)


def _split_csv_fields(column: str) -> str:
    unquoted = """if(starts_with(c, '"'), replace(c[2:-2], '""', '"'), c)"""
    return f"[{unquoted} FOR c IN regexp_extract_all(',' || {column}, ',({_CELL_PATTERN})', 1)]"


def _field_value(field: Field) -> str:
    return f"cells[list_position(names, '{field.name}')]"


def _cast_field(field: Field) -> str:
    cell = _field_value(field)
    sql_type = field.type.simpleString()
    if sql_type == "date":
        is_iso_date = (
            rf"regexp_full_match({cell}, '\d{{4}}-\d\d-\d\d') AND {cell} >= '0001'"
        )
        return f"if({is_iso_date}, try_cast({cell} AS DATE), NULL)"
    if sql_type == "boolean":
        normalised = f"lower(trim({cell}, ' '))"
        return f"if({normalised} IN {_TRUE_WORDS + _FALSE_WORDS}, {normalised} IN {_TRUE_WORDS}, NULL)"
    if sql_type != "string":
        number = f"try_cast({cell} AS {sql_type if sql_type.startswith('decimal') else 'DECIMAL(38, 0)'})"
        return rf"if(regexp_full_match({cell}, ' *[+-]?\d+(\.\d+)? *'), try_cast({number} AS {sql_type}), NULL)"
    if field.json:
        return f"if(json_valid({cell}), {cell}, NULL)"
    text = f"rtrim({cell}, ' ')" if field.padded else cell
    return (
        f"if(length({text}) > {field.length}, NULL, {text})" if field.length else text
    )


def parsed(spec: TableSpec, feed: str = "carga_csv") -> str:
    """Build the ``parsed_<table>`` CTE, which casts the table's raw records and reports any error in ``fault``."""
    aliases = " ".join(
        f"WHEN '{alias}' THEN '{name}'" for alias, name in model.HEADER_ALIASES.items()
    )
    value_exprs = []
    type_errors = []
    null_errors = []
    check_errors = ["false"]
    for field in spec.fields:
        in_header = f"list_contains(names, '{field.name}')"
        value = f"value_{field.name}"
        default = repr(field.default) if field.default else "NULL"
        value_exprs.append(
            f"if({in_header}, {_cast_field(field)}, {default}) AS {value}"
        )
        type_errors.append(f"({_field_value(field)} IS NOT NULL AND {value} IS NULL)")
        if field.required:
            null_errors.append(
                f"({value} IS NULL AND {in_header if field.serial else 'true'})"
            )
        if field.pattern:
            check_errors.append(f"NOT regexp_matches({value}, '{field.pattern}')")
        if field.bounds:
            check_errors.append(
                f"{value} < {field.bounds[0]} OR {value} > {field.bounds[1]}"
            )
    return f"""
parsed_{spec.name} AS MATERIALIZED (
    SELECT id AS id_carga, arquivo, linha, tabela, registro, recebido_em,
           {", ".join(f"value_{name} AS {name}" for name in spec.field_names)},
           CASE WHEN NOT regexp_full_match(registro, '{_CELL_PATTERN}(,{_CELL_PATTERN})*') OR len(cells) > len(names) THEN 'format'
                WHEN {" OR ".join(type_errors)} THEN 'type'
                WHEN {" OR ".join(null_errors)} THEN 'null'
                WHEN {" OR ".join(check_errors)} THEN 'check' END AS fault
    FROM (
        SELECT *, {", ".join(value_exprs)}
        FROM (
            SELECT *, [CASE n {aliases} ELSE n END FOR n IN {_split_csv_fields("cabecalho")}] AS names,
                   [if(t IN {NULL_MARKERS}, NULL, t) FOR t IN {_split_csv_fields("registro")}] AS cells
            FROM {feed} WHERE tabela = '{spec.delivered_as}'
        )
    )
)"""


def validation_ctes(specs: Sequence[TableSpec] = _LOAD_ORDER) -> str:
    """Build the ``judged_<table>`` CTEs for ``specs``. ``motivo`` is a record's rejection reason, null if accepted."""
    ctes = []
    for spec in specs:
        reference_errors = ["false"]
        for foreign_key in spec.foreign_keys:
            is_hashed_key = foreign_key.parent == model.PSEUDONYMS.name
            parent = "cliente_pii" if is_hashed_key else foreign_key.parent
            parent_key = (
                "sha256(cliente_id::VARCHAR)"
                if is_hashed_key
                else foreign_key.parent_column
            )
            parent_keys_sql = f"SELECT {parent_key} FROM {parent}"
            if model.SPECS[parent] in specs:
                parent_keys_sql += f" UNION SELECT {parent_key} FROM judged_{parent} WHERE motivo IS NULL"
            reference_errors.append(
                f"(r.{foreign_key.column} IS NOT NULL AND r.{foreign_key.column} NOT IN ({parent_keys_sql}))"
            )
        key_condition = " AND ".join(
            f"other.{column} = r.{column}" for column in spec.key
        )
        ctes.append(f"""{parsed(spec)},
linked_{spec.name} AS (
    SELECT * REPLACE (coalesce(fault, if({" OR ".join(reference_errors)}, 'reference', NULL)) AS fault)
    FROM parsed_{spec.name} r
),
judged_{spec.name} AS MATERIALIZED (
    SELECT *, coalesce(fault, if(
        EXISTS (FROM {spec.name} other WHERE {key_condition}) OR EXISTS (
            FROM linked_{spec.name} other WHERE {key_condition} AND other.fault IS NULL AND other.id_carga < r.id_carga
        ), 'duplicate', NULL)) AS motivo
    FROM linked_{spec.name} r
)""")
    return ",".join(ctes)


def _accepted_records_sql(spec: TableSpec) -> str:
    columns = ", ".join(spec.field_names)
    return statement(
        validation_ctes([spec]),
        f"SELECT {columns} FROM judged_{spec.name} WHERE motivo IS NULL",
    )


ACCEPTED_ORDERS = _accepted_records_sql(model.ORDERS)

ACCEPTED_PRODUCTS = _accepted_records_sql(model.PRODUCTS)

ACCEPTED_CUSTOMERS = _accepted_records_sql(model.CUSTOMERS)

LOAD_SUMMARY = statement(
    validation_ctes(),
    " UNION ALL ".join(f"""
SELECT '{spec.delivered_as}' AS tabela, count(DISTINCT arquivo) AS qtd_arquivos, count(*) AS qtd_lidos,
       count(*) - count(motivo) AS qtd_registros, count(motivo) AS qtd_rejeitados,
       count(*) - count(motivo) + (SELECT count(*) FROM {spec.name}) AS qtd_total
FROM judged_{spec.name}""" for spec in _LOAD_ORDER),
)

REJECTED_RECORDS = statement(
    validation_ctes(),
    " UNION ALL ".join(
        f"SELECT id_carga AS id, arquivo, linha, tabela, motivo FROM judged_{spec.name} WHERE motivo IS NOT NULL"
        for spec in _LOAD_ORDER
    ),
)

ASSIGNED_LINE_KEYS = statement(
    parsed(model.ORDER_LINES),
    """
taken AS (
    SELECT 0 AS id UNION SELECT id FROM pedido_item UNION SELECT id FROM parsed_pedido_item WHERE fault IS NULL
)""",
    """
SELECT id_carga, (SELECT max(id) FROM taken) + row_number() OVER (ORDER BY id_carga) AS id,
       id_pedido, id_produto, flg_cancelado, qtd_produto, vlr_unitario
FROM parsed_pedido_item r WHERE fault IS NULL AND r.id IS NULL""",
)

UPDATED_ORDERS = statement(f"""
SELECT o.id, o.data, u.status, u.sgl_uf_entrega, u.vlr_total, o.criado_em, {_RUN_TIME} AS atualizado_em
FROM orders o JOIN {latest_update_subquery("pedido_alteracao", "id_pedido")} u ON u.id_pedido = o.id
UNION ALL
SELECT id, data, status, sgl_uf_entrega, vlr_total, criado_em, atualizado_em
FROM orders WHERE id NOT IN (SELECT id_pedido FROM pedido_alteracao)""")

UPSERTED_PRODUCTS = f"""
SELECT u.id_produto AS id, u.id_marca, u.nome, if(p.id IS NULL, 'Sem descrição disponível', p.descricao) AS descricao,
       u.id_categoria, if(p.id IS NULL, {_RUN_TIME}, p.criado_em) AS criado_em, {_RUN_TIME} AS atualizado_em
FROM {latest_update_subquery("produto_alteracao", "id_produto")} u LEFT JOIN produto p ON p.id = u.id_produto
UNION ALL
SELECT * FROM produto WHERE id NOT IN (SELECT id_produto FROM produto_alteracao)"""

EXCHANGED_ORDERS = (
    "SELECT DISTINCT id, data, status, sgl_uf_entrega, vlr_total FROM pedido"
)

VALIDATED_CATEGORIES = statement(
    parsed(model.CATEGORIES, "carga_cadastro"),
    """
sifted AS MATERIALIZED (
    SELECT * REPLACE (coalesce(fault, if(
        id_categoria IN (SELECT id_categoria FROM categoria) OR nome IN (SELECT nome FROM categoria)
        OR id_carga > min(id_carga) FILTER (fault IS NULL) OVER (PARTITION BY id_categoria)
        OR id_carga > min(id_carga) FILTER (fault IS NULL) OVER (PARTITION BY nome), 'duplicate', NULL)) AS fault)
    FROM parsed_categoria
),
links AS (
    SELECT id_categoria, id_categoria_pai FROM categoria
    UNION SELECT id_categoria, id_categoria_pai FROM sifted WHERE fault IS NULL
),
climbs(origin, reached) AS (
    FROM links UNION SELECT origin, id_categoria_pai FROM climbs JOIN links ON id_categoria = reached
),
acyclic AS MATERIALIZED (
    FROM sifted WHERE fault IS NULL AND id_categoria NOT IN (SELECT origin FROM climbs WHERE origin = reached)
),
admitted(node, name, parent) AS (
    (SELECT id_categoria, nome, id_categoria_pai FROM categoria
     UNION ALL SELECT id_categoria, nome, id_categoria_pai FROM acyclic WHERE id_categoria_pai IS NULL)
    UNION SELECT id_categoria, nome, id_categoria_pai FROM acyclic JOIN admitted ON node = id_categoria_pai
),
paths(tip, path) AS (
    SELECT node, name FROM admitted WHERE parent IS NULL
    UNION ALL SELECT node, path || ' > ' || name FROM paths JOIN admitted ON parent = tip
)""",
    """
SELECT id_carga AS id, NULL::VARCHAR AS motivo, id_categoria, nome, id_categoria_pai, nivel, ativo,
       path AS caminho_completo
FROM acyclic JOIN admitted ON node = id_categoria LEFT JOIN paths ON tip = node
UNION ALL BY NAME
SELECT id_carga AS id, coalesce(fault, 'reference') AS motivo
FROM sifted WHERE fault IS NOT NULL OR id_categoria NOT IN (SELECT node FROM admitted)""",
)

ACCEPTED_PSEUDONYMS = statement(
    validation_ctes([model.CUSTOMERS]),
    parsed(model.PSEUDONYMS, "carga_cadastro"),
    """
SELECT cliente_id, cliente_id_hash
FROM (
    FROM parsed_cliente_pseudo r
    WHERE fault IS NULL AND cliente_id IN (SELECT cliente_id FROM judged_cliente_pii WHERE motivo IS NULL)
      AND NOT EXISTS (FROM cliente_pii c WHERE sha256(c.cliente_id::VARCHAR) = r.cliente_id_hash)
    QUALIFY id_carga = min(id_carga) OVER (PARTITION BY cliente_id)
)
QUALIFY cliente_id_hash IS NULL OR id_carga = min(id_carga) OVER (PARTITION BY cliente_id_hash)""",
)

_KEY_JOIN_CONDITION = " AND ".join(
    f"w.{key} IS NOT DISTINCT FROM s.{key}"
    for key in ("tabela", "id_marca", "ano", "mes")
)

CORRECTED_BRANDS_AND_TARGETS = statement(
    parsed(model.BRANDS),
    parsed(model.MONTHLY_TARGETS),
    """
stored AS (
    SELECT 'marca' AS tabela, id AS id_marca, * EXCLUDE (id) FROM marca
    UNION ALL BY NAME SELECT 'meta' AS tabela, * FROM meta
),
winners AS (
    FROM (
        SELECT tabela, id_carga, id AS id_marca, nome FROM parsed_marca WHERE fault IS NULL
        UNION ALL BY NAME
        SELECT tabela, id_carga, id_marca, ano, mes, dia, valor FROM parsed_meta
        WHERE fault IS NULL AND id_marca IN (SELECT id FROM marca UNION SELECT id FROM parsed_marca WHERE fault IS NULL)
    )
    QUALIFY id_carga = max(id_carga) OVER (PARTITION BY tabela, id_marca, ano, mes)
)""",
    f"""
SELECT w.tabela, w.id_marca, w.ano, w.mes, w.nome, w.dia, w.valor,
       if(s.tabela IS NULL, {_RUN_TIME}, s.criado_em) AS criado_em, {_RUN_TIME} AS atualizado_em
FROM winners w LEFT JOIN stored s ON {_KEY_JOIN_CONDITION}
UNION ALL BY NAME FROM stored s ANTI JOIN winners w ON {_KEY_JOIN_CONDITION}""",
)

ORGANIZED_SALES_FIGURES = statement(f"""
SELECT date_trunc('month', data)::DATE AS mes_ano, sgl_uf_entrega, count(id) AS qtd_pedidos,
       count(*) FILTER (status = 'CANCELADO') AS qtd_cancelamentos, {cast_money("coalesce(sum(vlr_total), 0)")} AS vlr_total,
       coalesce(sum(size), 0)::BIGINT AS qtd_linhas, {cast_money("coalesce(sum(worth), 0)")} AS vlr_linhas
FROM ({UPDATED_ORDERS})
FULL JOIN (SELECT id_pedido, count(*) AS size, sum(worth) AS worth FROM items GROUP BY ALL) ON id_pedido = id
GROUP BY ALL""")
