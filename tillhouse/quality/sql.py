"""DuckDB SQL equivalents of the data quality queries, using their default parameters."""

from tillhouse.marts.sql import BRAND_MONTHS, MONTHLY_KPIS, REGION_RANKS, STATE_RANKS
from tillhouse.sql import cast_money, percent, statement

_FOREIGN_KEYS = (
    ("produto", "id_marca", "SELECT id FROM marca"),
    ("meta", "id_marca", "SELECT id FROM marca"),
    ("pedido", "data", "SELECT data FROM calendario"),
    ("pedido_item", "id_pedido", "SELECT id FROM pedido"),
    ("pedido_item", "id_produto", "SELECT id FROM produto"),
)

MALFORMED_STATE = "NOT regexp_full_match(sgl_uf_entrega, '[A-Z][A-Z]')"
_DATE_PART_MISMATCH = "ano <> year(data) OR mes <> month(data) OR dia <> day(data)"

_MISMATCHES = f"""
mismatches AS (
    SELECT id_pedido AS id, vlr_total, {cast_money("sum(if(flg_cancelado = 'N', worth, 0))")} AS vlr_calculado,
           {cast_money("vlr_total - vlr_calculado")} AS diferenca
    FROM lines GROUP BY id_pedido, vlr_total HAVING abs(diferenca) > 0.01
)"""

_RANK_METRICS = f"""{STATE_RANKS},
rank_figures AS (
    SELECT mes_ano, sgl_uf_entrega, count(*) AS qtd_produtos, min(posicao) AS min_posicao,
           count(*) FILTER (posicao <> preceding_rank + 1) AS qtd_gaps,
           count(*) FILTER (posicao <> due) AS qtd_gaps_reais
    FROM (
        SELECT *, lag(posicao) OVER ranks AS preceding_rank, rank() OVER ranks AS due
        FROM state_ranks WINDOW ranks AS (PARTITION BY mes_ano, sgl_uf_entrega ORDER BY posicao)
    ) GROUP BY ALL
)"""

_DIFFERENCE_PCT = f"if(source < 0, 0, {percent('abs(mart - source)', 'source')})"
_EXCEEDS_TOLERANCE = "source > 0 AND abs(mart - source) * 100 > source"


def _build_count_queries(check_name: str, *cases: tuple[str, str]) -> list[str]:
    return [
        f"SELECT '{check_name}', '{subject}', count(*) FROM {from_clause}"
        for subject, from_clause in cases
    ]


def _build_check_case(subject: str, condition: str) -> tuple[str, str]:
    return subject, f"{subject.partition('.')[0]} WHERE {condition}"


_NOT_NULL_COLUMNS = (
    "marca.nome produto.nome produto.id_marca pedido.data pedido.vlr_total pedido_item.id_pedido "
    "pedido_item.id_produto pedido_item.qtd_produto calendario.ano calendario.mes"
)
_UNIQUE_COLUMNS = "marca.id produto.id pedido.id pedido_item.id calendario.data"

_CHECK_QUERIES = [
    *_build_count_queries(
        "row_count",
        *(
            (table, table)
            for table in "marca produto calendario pedido pedido_item meta".split()
        ),
    ),
    *_build_count_queries(
        "foreign_key",
        *(
            _build_check_case(f"{table}.{column}", f"{column} NOT IN ({parent_query})")
            for table, column, parent_query in _FOREIGN_KEYS
        ),
    ),
    *_build_count_queries(
        "not_null",
        *(
            _build_check_case(subject, f"{subject} IS NULL")
            for subject in _NOT_NULL_COLUMNS.split()
        ),
    ),
    *_build_count_queries(
        "range",
        _build_check_case("pedido.vlr_total", "vlr_total < 0"),
        _build_check_case("pedido_item.qtd_produto", "qtd_produto < 1"),
        _build_check_case("calendario.mes", "mes NOT BETWEEN 1 AND 12"),
    ),
    *_build_count_queries(
        "format", _build_check_case("pedido.sgl_uf_entrega", MALFORMED_STATE)
    ),
    *_build_count_queries(
        "unique",
        *(
            (
                key,
                f"(SELECT {key} FROM {key.partition('.')[0]} GROUP BY {key} HAVING count(*) > 1)",
            )
            for key in _UNIQUE_COLUMNS.split()
        ),
    ),
    *_build_count_queries(
        "date_fields", _build_check_case("calendario", _DATE_PART_MISMATCH)
    ),
    *_build_count_queries(
        "no_lines", ("pedido", "orders WHERE id NOT IN (SELECT id_pedido FROM items)")
    ),
    *_build_count_queries("order_total", ("pedido", "mismatches")),
]

TRUSTED_CHECKS = statement(
    _MISMATCHES,
    f"observations(check_name, subject, observed) AS (FROM ({' UNION ALL '.join(_CHECK_QUERIES)}))",
    """
SELECT check_name, subject,
       CASE WHEN check_name = 'row_count' THEN if(observed = 0, 'ERROR', if(observed < 10, 'WARNING', 'SUCCESS'))
            WHEN observed = 0 THEN 'SUCCESS'
            WHEN check_name IN ('no_lines', 'order_total') THEN 'WARNING'
            ELSE 'ERROR' END AS status,
       observed
FROM observations""",
)

REFINED_CHECKS = statement(
    _RANK_METRICS,
    BRAND_MONTHS,
    f"""
coverage AS (
    SELECT count(*) AS n, count(sgl_uf_entrega) AS states, count(nome_produto) AS names, max(mes_ano) AS latest
    FROM state_ranks
),
totals(name, mart, source) AS (VALUES
    ('units', (SELECT sum(total_qtd)::BIGINT FROM state_ranks),
              (SELECT sum(qtd_produto)::BIGINT FROM lines WHERE flg_cancelado = 'N')),
    ('value', (SELECT sum(vlr_total_vendido) FROM brand_months), (SELECT sum(vlr_total) FROM orders))
),
results(check_name, severity, found, observed) AS (FROM (
    SELECT 'exists_a', 'ERROR', false, {cast_money("1")}
    UNION ALL SELECT 'exists_b', 'ERROR', false, 1
    UNION ALL SELECT 'rows_a', 'WARNING', n = 0, n FROM coverage
    UNION ALL SELECT 'rows_b', 'WARNING', count(*) = 0, count(*) FROM brand_months
    UNION ALL SELECT 'rank_start', 'ERROR', count(*) > 0, count(*) FROM rank_figures WHERE min_posicao <> 1
    UNION ALL SELECT 'rank_gaps', 'WARNING', sum(qtd_gaps) > 0, coalesce(sum(qtd_gaps), 0)::BIGINT FROM rank_figures
    UNION ALL SELECT 'attainment', 'ERROR', count(*) > 0, count(*) FROM brand_months
        WHERE vlr_meta > 0 AND perc_atingimento_meta <> {percent("vlr_total_vendido", "vlr_meta")}
    UNION ALL SELECT 'negatives', 'ERROR', count(*) > 0, count(*) FROM brand_months
        WHERE least(vlr_total_vendido, vlr_meta) < 0
    UNION ALL SELECT 'idle_brands', 'WARNING', count(*) > 0, count(*) FROM marca ANTI JOIN brand_months USING (id)
    UNION ALL SELECT name, 'WARNING', {_EXCEEDS_TOLERANCE}, {_DIFFERENCE_PCT} FROM totals WHERE mart <> 0 AND source <> 0
    UNION ALL SELECT 'filled_uf', 'WARNING', false, coalesce({percent("states", "n")}, 0) FROM coverage
    UNION ALL SELECT 'filled_name', 'WARNING', false, coalesce({percent("names", "n")}, 0) FROM coverage
    UNION ALL SELECT 'date_range', 'WARNING', n = 0, NULL FROM coverage
    UNION ALL SELECT 'future_month', 'WARNING', true, NULL FROM coverage WHERE latest > DATE '2025-01-16'
    UNION ALL SELECT 'low_fill', 'WARNING', true, NULL FROM coverage WHERE n = 0 OR least(states, names) < 0.95 * n
))""",
    f"SELECT check_name, if(found, severity, 'SUCCESS') AS status, {cast_money('observed')} AS observed FROM results",
)

LAYER_VERDICTS = f"""
SELECT origem, DATE '2025-01-16' AS dia, TIMESTAMP '2025-01-16' AS executado_em,
       count(*) FILTER (outcome = 'SUCCESS') AS qtd_success, count(*) FILTER (outcome = 'WARNING') AS qtd_warning,
       count(*) FILTER (outcome = 'ERROR') AS qtd_error,
       if(qtd_error > 0, 'ERROR', if(qtd_warning > 0, 'WARNING', 'SUCCESS')) AS status
FROM (
    SELECT 'trusted' AS origem, status AS outcome FROM ({TRUSTED_CHECKS})
    UNION ALL SELECT 'refined', status FROM ({REFINED_CHECKS})
) GROUP BY origem"""

POST_LOAD_PROFILE = """
SELECT 'Total pedidos' AS metrica, count(*) AS valor FROM pedido
UNION ALL SELECT 'Total itens', count(*) FROM pedido_item
UNION ALL SELECT 'Pedidos com cliente nulo', count(*) - count(cliente_id_hash) FROM pedido
UNION ALL SELECT 'Itens sem pedido correspondente', count(*) FROM pedido_item ANTI JOIN pedido ON pedido.id = id_pedido
UNION ALL SELECT 'Produtos sem marca correspondente', count(*) FROM produto ANTI JOIN marca ON marca.id = id_marca"""

ORPHAN_KEYS = "\nUNION ALL\n".join(
    f"SELECT '{table}.{column}' AS subject, {column}::VARCHAR AS valor, count(*) AS qtd_registros "
    f"FROM {table} WHERE {column} NOT IN ({parent_query}) GROUP BY {column}"
    for table, column, parent_query in _FOREIGN_KEYS
)

FIELD_VIOLATIONS = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS tabela, {key}::VARCHAR AS chave, '{rule}' AS regra, count(*) AS qtd_registros "
    f"FROM {table} WHERE {condition} GROUP BY {key}"
    for table, key, rule, condition in (
        ("pedido", "id", "total_null", "vlr_total IS NULL"),
        ("pedido", "id", "total_negative", "vlr_total < 0"),
        ("pedido", "id", "state_format", MALFORMED_STATE),
        ("pedido_item", "id", "units_null", "qtd_produto IS NULL"),
        ("pedido_item", "id", "units_range", "qtd_produto < 1"),
        ("calendario", "data", "year_null", "ano IS NULL"),
        ("calendario", "data", "month_null", "mes IS NULL"),
        ("calendario", "data", "month_range", "mes NOT BETWEEN 1 AND 12"),
        ("calendario", "data", "date_fields", _DATE_PART_MISMATCH),
    )
)

DUPLICATE_KEYS = """
SELECT tabela, id, count(*) AS qtd_registros
FROM (SELECT 'pedido' AS tabela, id FROM pedido UNION ALL SELECT 'pedido_item', id FROM pedido_item)
GROUP BY ALL HAVING count(*) > 1"""

ORDER_TOTAL_MISMATCHES = statement(_MISMATCHES, "SELECT * FROM mismatches")

ORDERS_WITHOUT_LINES = statement(
    """
SELECT id, data, status, vlr_total FROM orders WHERE id NOT IN (SELECT id_pedido FROM items)"""
)

RANK_INTEGRITY = statement(
    _RANK_METRICS,
    """
SELECT *, if(min_posicao <> 1, 'ERROR', if(qtd_gaps > 0, 'WARNING', 'SUCCESS')) AS status FROM rank_figures""",
)

MONTHLY_RECONCILIATION = statement(
    MONTHLY_KPIS,
    f"""
totals AS (FROM (
    SELECT mes_ano, 'units' AS medida,
           (SELECT {cast_money("sum(qtd_produto)")} FROM catalogued c WHERE c.mes_ano = k.mes_ano) AS mart,
           (SELECT {cast_money("sum(qtd_produto)")} FROM lines l WHERE l.mes_ano = k.mes_ano AND flg_cancelado = 'N')
               AS source
    FROM monthly_kpis k
    UNION ALL
    SELECT mes_ano, 'value', receita_bruta, (SELECT sum(vlr_total) FROM orders o WHERE o.mes_ano = k.mes_ano)
    FROM monthly_kpis k
))""",
    f"""
SELECT mes_ano, medida, mart AS total_refined, source AS total_trusted,
       if(mart <> 0 AND source <> 0, {_DIFFERENCE_PCT}, NULL) AS pct_diferenca,
       if(mart <> 0 AND source <> 0, if({_EXCEEDS_TOLERANCE}, 'WARNING', 'SUCCESS'), NULL) AS status
FROM totals""",
)

RANKING_PROFILE = statement(
    REGION_RANKS,
    """
SELECT count(*) AS total_linhas, count(DISTINCT (ano, mes)) AS meses_distintos,
       count(DISTINCT regiao) AS regioes_distintas,
       min(mes_referencia) AS primeiro_mes, max(mes_referencia) AS ultimo_mes
FROM region_ranks""",
)

RANKING_DEPTH = statement(
    REGION_RANKS,
    """
SELECT mes_referencia, regiao, max(ranking) AS max_ranking, count(*) AS qtd_produtos
FROM region_ranks GROUP BY ALL ORDER BY mes_referencia DESC, regiao""",
)

SALES_ANOMALIES = statement(
    f"""
months AS (
    SELECT id_marca, sgl_uf_entrega, mes_ano, {cast_money("coalesce(sum(worth), 0)")} AS receita
    FROM sold WHERE sgl_uf_entrega IS NOT NULL GROUP BY ALL
),
histories AS (
    SELECT *, list(receita) OVER (
        PARTITION BY id_marca, sgl_uf_entrega ORDER BY mes_ano ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING
    ) AS past
    FROM months
)""",
    """
SELECT * EXCLUDE (past),
       if(len(past) = 12 AND list_unique(past) > 1, (receita - list_avg(past)) / list_stddev_samp(past), NULL) AS z,
       coalesce(abs(z) > 3, false) AS anomalia
FROM histories""",
)
