"""DuckDB SQL for the dimension, history and fact tables, using the queries' default parameters."""

from tillhouse.ingest.sql import parsed
from tillhouse.model import HOLIDAYS
from tillhouse.sql import cast_money, rounded_divide, statement

# Portuguese weekday names start at Monday, and month names at January.
_PORTUGUESE_LABEL = """
['Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira', 'Sábado', 'Domingo'][isodow(data)]
|| strftime(data, ', %d ')
|| ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro',
    'Dezembro'][month(data)]
|| strftime(data, ' %Y')"""

_CATEGORY_ANCESTORS_CTE = """
walks AS (
    SELECT id_categoria AS origin, id_categoria AS reached, id_categoria_pai AS above,
           [id_categoria] AS seen, nome AS path
    FROM categoria
    UNION ALL
    SELECT origin, id_categoria, id_categoria_pai, list_append(seen, id_categoria), nome || ' > ' || path
    FROM walks JOIN categoria ON id_categoria = above WHERE NOT list_contains(seen, id_categoria)
)"""

_PRODUCT_STATES_CTE = """
product_states AS (
    SELECT * FROM produto_alteracao
    QUALIFY row_number() OVER (PARTITION BY id_produto, alterado_em ORDER BY id DESC) = 1
)"""


def _build_rfm_scores_cte(*snapshot_dates: str) -> str:
    def build_quintile_sql(order_by: str) -> str:
        return f"(1 + 5 * (rank() OVER (PARTITION BY day ORDER BY {order_by}) - 1) // count(*) OVER (PARTITION BY day))"

    return f"""
measures AS (
    SELECT day, cliente_id_hash, (day - max(data))::INT AS recencia_dias, count(*) AS frequencia_compras,
           {cast_money("coalesce(sum(vlr_total), 0)")} AS valor_total
    FROM orders JOIN (SELECT unnest({list(snapshot_dates)})::DATE AS day) ON data <= day
    WHERE status = 'FINALIZADO' AND cliente_id_hash IS NOT NULL GROUP BY day, cliente_id_hash
),
scores AS (
    SELECT *,
           round(({build_quintile_sql("recencia_dias DESC")} + {build_quintile_sql("frequencia_compras")} + {build_quintile_sql("valor_total")}) / 3)::INT
                  AS score_rfm,
           if(score_rfm = 5, 'VIP', 'Regular') AS segmento
    FROM measures
)"""


def _build_allocation_sql(column: str) -> str:
    total_cents = f"({column} * 100)::HUGEINT"
    prorated_cents = f"coalesce({total_cents} * weight // nullif(order_weight, 0), 0)"
    remainder_cents = (
        f"({total_cents} - sum({prorated_cents}) OVER (PARTITION BY id_pedido))"
    )
    return f"(({prorated_cents} + (id = last_line)::INT * {remainder_cents})::DECIMAL(18, 0) * 0.01)::DECIMAL(12, 2)"


LABELLED_CALENDAR = f"""
SELECT data, coalesce(descricao, {_PORTUGUESE_LABEL}) AS descricao, strftime(data, '%A, %d %B %Y') AS descricao_en
FROM calendario"""

FULL_CALENDAR = f"""
SELECT data, year(data)::INT AS ano, month(data)::INT AS mes, day(data)::INT AS dia, quarter(data)::INT AS trimestre,
       ((month(data) + 5) // 6)::INT AS semestre, {_PORTUGUESE_LABEL} AS descricao
FROM (SELECT unnest(generate_series(min(data), max(data), INTERVAL 1 DAY))::DATE AS data FROM pedido)"""

CALENDAR_HOLIDAYS = statement(
    parsed(HOLIDAYS),
    """
SELECT data, id_carga IS NOT NULL AS eh_feriado, nome AS nome_feriado, tipo AS tipo_feriado
FROM calendario LEFT JOIN (FROM parsed_feriado WHERE fault IS NULL) USING (data)
QUALIFY row_number() OVER (PARTITION BY data ORDER BY id_carga DESC) = 1""",
)

CATEGORY_PATHS = statement(
    _CATEGORY_ANCESTORS_CTE,
    """
SELECT id_categoria, reached AS id_raiz, len(seen)::INT AS nivel, path AS caminho_completo,
       coalesce(len(seen) <= 3 AND len(seen) = categoria.nivel, false) AS valido
FROM categoria LEFT JOIN walks ON origin = id_categoria AND above IS NULL""",
)

CATEGORY_TREE_SALES = statement(
    _CATEGORY_ANCESTORS_CTE,
    f"""
SELECT mes_ano, reached AS id_categoria, nome, coalesce(sum(qtd_produto), 0)::BIGINT AS total_qtd,
       {cast_money("coalesce(sum(worth), 0)")} AS total_valor,
       {cast_money("coalesce(sum(worth) FILTER (origin = reached), 0)")} AS valor_proprio
FROM sold JOIN walks ON origin = sold.id_categoria JOIN categoria ON categoria.id_categoria = reached
GROUP BY mes_ano, reached, nome""",
)

ORDER_STATUS_HISTORY = """
SELECT id, id_pedido, lag(status) OVER (PARTITION BY id_pedido ORDER BY alterado_em, id) AS status_anterior,
       status AS status_novo, alterado_em AS data_mudanca
FROM (SELECT DISTINCT * FROM pedido_alteracao) QUALIFY status_novo IS DISTINCT FROM status_anterior"""

PRODUCT_PRICE_HISTORY = """
WITH closing AS (
    SELECT id_produto, alterado_em::DATE AS data_inicio, last(preco_sugerido ORDER BY alterado_em, id) AS price
    FROM produto_alteracao WHERE preco_sugerido IS NOT NULL GROUP BY ALL
),
changes AS (
    SELECT id_produto, data_inicio, lag(price) OVER (PARTITION BY id_produto ORDER BY data_inicio) AS preco_anterior,
           price AS preco_novo
    FROM closing QUALIFY preco_novo IS DISTINCT FROM preco_anterior
)
SELECT *, lead(data_inicio) OVER (PARTITION BY id_produto ORDER BY data_inicio) AS data_fim FROM changes"""

# Omits the surrogate key, whose value is unspecified.
PRODUCT_VERSIONS = statement(
    _PRODUCT_STATES_CTE,
    """
starts AS (
    SELECT *, to_json((nome, id_marca, id_categoria, preco_sugerido::VARCHAR))::VARCHAR AS look FROM product_states
    QUALIFY look IS DISTINCT FROM lag(look) OVER (PARTITION BY id_produto ORDER BY alterado_em)
)""",
    """
SELECT id_produto AS id_produto_trusted, nome, id_marca, id_categoria, preco_sugerido, alterado_em AS valid_from,
       lead(alterado_em) OVER (PARTITION BY id_produto ORDER BY alterado_em) AS valid_to, valid_to IS NULL AS is_current
FROM starts""",
)

CUSTOMER_RFM = statement(
    _build_rfm_scores_cte("2024-12-31"),
    f"""
SELECT cliente_id_hash, recencia_dias, frequencia_compras, valor_total,
       {rounded_divide("valor_total", "frequencia_compras")} AS ticket_medio, score_rfm, segmento, day AS data_snapshot
FROM scores""",
)

CUSTOMER_SCORE_HISTORY = statement(
    _build_rfm_scores_cte("2024-03-31", "2024-06-30", "2024-09-30", "2024-12-31"),
    """
SELECT cliente_id_hash, score_rfm, segmento, day::TIMESTAMP AS valid_from,
       lead(day::TIMESTAMP) OVER (PARTITION BY cliente_id_hash ORDER BY day) AS valid_to, valid_to IS NULL AS is_current
FROM (
    FROM scores QUALIFY score_rfm IS DISTINCT FROM lag(score_rfm) OVER (PARTITION BY cliente_id_hash ORDER BY day)
)""",
)

SALES_FACT = statement(
    _PRODUCT_STATES_CTE,
    """
weighed AS (
    SELECT l.*, p.id_marca, p.id_categoria, p.preco_sugerido, if(worth > 0, worth * 100, 0)::HUGEINT AS weight,
           sum(weight) OVER (PARTITION BY id_pedido) AS order_weight,
           max(l.id) OVER (PARTITION BY id_pedido) AS last_line
    FROM (FROM lines WHERE flg_cancelado = 'N') l
    ASOF LEFT JOIN product_states p ON p.id_produto = l.id_produto AND p.alterado_em <= l.data::TIMESTAMP
)""",
    f"""
SELECT id, id_pedido, data, id_canal, id_campanha, id_geografia_entrega AS id_geografia, cliente_id_hash, id_produto,
       id_marca, id_categoria, preco_sugerido, qtd_produto AS qtd_vendida, {cast_money("worth")} AS vlr_total,
       {_build_allocation_sql("vlr_desconto")} AS vlr_desconto, {_build_allocation_sql("vlr_frete")} AS vlr_frete
FROM weighed""",
)
