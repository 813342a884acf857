"""DuckDB SQL equivalents of the marts and reports, using the queries' default parameters."""

from tillhouse.sql import (
    latest_update_subquery,
    cast_money,
    percent,
    rounded_divide,
    statement,
)

STATE_RANKS = """
state_ranks AS (
    SELECT *, (rank() OVER (PARTITION BY mes_ano, sgl_uf_entrega ORDER BY total_qtd DESC NULLS FIRST))::INT AS posicao
    FROM (
        SELECT mes_ano, sgl_uf_entrega, id_produto, nome_produto, sum(qtd_produto)::BIGINT AS total_qtd
        FROM catalogued GROUP BY ALL
    )
)"""

BRAND_MONTHS = f"""
brand_months AS (
    SELECT ano, mes, id_marca AS id, marca AS nome_marca, {cast_money("vendido")} AS vlr_total_vendido,
           coalesce(valor, 0)::DECIMAL(12, 2) AS vlr_meta, {percent("vendido", "valor")} AS perc_atingimento_meta
    FROM (
        SELECT ano, mes, id_marca, marca, sum(vlr_total) AS vendido
        FROM branded JOIN calendario USING (data) GROUP BY ALL
    )
    LEFT JOIN meta USING (ano, mes, id_marca)
)"""

# Weight each order's total by its number of active lines, or by 1 if it has none.
_ORDERS_WITH_LINE_COUNTS = """
weighted AS (
    SELECT orders.*, coalesce(live, 1) AS times, units
    FROM orders LEFT JOIN (
        SELECT id_pedido AS id, count(*) AS live, sum(qtd_produto) AS units
        FROM items WHERE flg_cancelado = 'N' GROUP BY ALL
    ) USING (id)
)"""

_AVERAGE_TICKET = rounded_divide(
    "sum(vlr_total * times)", "sum(times) FILTER (vlr_total IS NOT NULL)"
)
_CANCELLED_COUNT = "count(*) FILTER (status = 'CANCELADO')"

MONTHLY_KPIS = f"""{_ORDERS_WITH_LINE_COUNTS},
monthly_kpis AS (
    SELECT mes_ano, count(*) AS qtd_pedidos, {cast_money("sum(vlr_total * times)")} AS receita_bruta,
           {_AVERAGE_TICKET} AS ticket_medio,
           {_CANCELLED_COUNT} AS qtd_cancelamentos, {percent(_CANCELLED_COUNT, "count(*)")} AS pct_cancelamento,
           (SELECT count(DISTINCT id_produto) FROM lines WHERE flg_cancelado = 'N' AND lines.mes_ano = weighted.mes_ano)
               AS qtd_produtos_distintos,
           sum(units)::BIGINT AS qtd_itens_vendidos
    FROM weighted GROUP BY mes_ano
)"""

_LINES_WITH_GEOGRAPHY = """
placed AS (
    SELECT branded.*, geografia.regiao AS stored_region, coalesce(geografia.regiao, 'Outros') AS regiao, geografia.uf
    FROM branded LEFT JOIN geografia ON id_geografia = id_geografia_entrega
    WHERE flg_cancelado = 'N' AND status = 'FINALIZADO'
)"""

REGION_RANKS = f"""{_LINES_WITH_GEOGRAPHY},
entries AS (
    SELECT mes_ano AS mes_referencia, regiao, uf, id_produto, nome_produto, marca,
           sum(qtd_produto)::BIGINT AS qtd_vendida,
           count(DISTINCT id_pedido) AS qtd_pedidos, {cast_money("sum(worth)")} AS receita_total,
           {rounded_divide("sum(vlr_unitario)", "count(vlr_unitario)")} AS preco_medio_unitario
    FROM placed GROUP BY mes_ano, stored_region, regiao, uf, id_produto, nome_produto, marca
),
region_ranks AS (
    SELECT *, year(mes_referencia)::INT AS ano, month(mes_referencia)::INT AS mes,
           (rank() OVER (PARTITION BY mes_referencia, regiao ORDER BY qtd_vendida DESC NULLS FIRST))::INT AS ranking,
           (rank() OVER (PARTITION BY mes_referencia ORDER BY qtd_vendida DESC NULLS FIRST))::INT AS ranking_nacional,
           {percent("qtd_vendida", "sum(qtd_vendida) OVER (PARTITION BY mes_referencia, regiao)")} AS participacao_pct
    FROM entries
)"""

_RANKING_ROWS = """
SELECT mes_referencia, ano, mes, regiao, ranking, nome_produto, marca, qtd_vendida, qtd_pedidos, receita_total,
       preco_medio_unitario
FROM region_ranks"""


def _cancellations_sql(lines_table: str) -> str:
    return f"""
SELECT mes_ano, sgl_uf_entrega, marca, count(DISTINCT id_pedido) AS qtd_pedidos_cancelados,
       {cast_money("sum(vlr_total)")} AS vlr_total_cancelado, count(*) AS qtd_itens_cancelados,
       {rounded_divide("sum(vlr_total)", "count(vlr_total)")} AS ticket_medio_cancelado
FROM {lines_table} WHERE flg_cancelado = 'S' OR status = 'CANCELADO' GROUP BY ALL"""


BEST_SELLERS_BY_STATE = statement(STATE_RANKS, "SELECT * FROM state_ranks")

BRAND_PERFORMANCE = statement(BRAND_MONTHS, "SELECT * FROM brand_months")

SALES_KPIS = statement(MONTHLY_KPIS, "SELECT * FROM monthly_kpis")

CANCELLATION_ANALYSIS = statement(_cancellations_sql("branded"))

CATEGORY_VARIATION = statement(
    f"""
totals AS (
    SELECT mes_ano, coalesce(c.nome, 'Sem Categoria') AS categoria, sum(qtd_produto)::BIGINT AS total_qtd,
           {cast_money("sum(worth)")} AS total_valor
    FROM catalogued LEFT JOIN categoria c USING (id_categoria) WHERE flg_cancelado = 'N' GROUP BY ALL
)""",
    f"""
SELECT now.*,
       if(was.total_qtd > 0, {percent("now.total_qtd - was.total_qtd", "was.total_qtd")}, NULL) AS pct_variacao_qtd,
       if(was.total_valor > 0, {percent("now.total_valor - was.total_valor", "was.total_valor")}, NULL)
           AS pct_variacao_valor
FROM totals now ASOF LEFT JOIN totals was ON was.categoria = now.categoria AND was.mes_ano < now.mes_ano""",
)

REGIONAL_SALES = statement(
    _ORDERS_WITH_LINE_COUNTS,
    """
variety AS (
    SELECT mes_ano, sgl_uf_entrega, count(DISTINCT id_produto) AS products, count(DISTINCT id_marca) AS brands
    FROM lines LEFT JOIN produto ON produto.id = id_produto WHERE flg_cancelado = 'N' GROUP BY ALL
)""",
    f"""
SELECT mes_ano, sgl_uf_entrega, count(*) AS qtd_pedidos, {cast_money("sum(vlr_total * times)")} AS receita_total,
       {_AVERAGE_TICKET} AS ticket_medio, sum(units)::BIGINT AS qtd_itens,
       coalesce(max(products), 0) AS qtd_produtos_distintos, coalesce(max(brands), 0) AS qtd_marcas_distintas
FROM weighted LEFT JOIN variety USING (mes_ano, sgl_uf_entrega) WHERE sgl_uf_entrega IS NOT NULL GROUP BY ALL""",
)

ORDER_REVENUE_BY_STATE = statement(f"""
SELECT mes_ano, nivel, state AS sgl_uf_entrega, count(*) AS qtd_pedidos, {cast_money("sum(vlr_total)")} AS receita_bruta,
       {rounded_divide("sum(vlr_total)", "count(*)")} AS ticket_medio,
       {cast_money("coalesce(sum(vlr_total) FILTER (status = 'CANCELADO'), 0)")} AS vlr_cancelado
FROM (SELECT *, 'estado' AS nivel, sgl_uf_entrega AS state FROM orders UNION ALL SELECT *, 'pais', NULL FROM orders)
GROUP BY mes_ano, nivel, state""")

BRAND_LINE_REVENUE = statement(
    """
figures AS (
    SELECT year(data)::INT AS ano, month(data)::INT AS mes, id_marca, worth FROM catalogued WHERE flg_cancelado = 'N'
    UNION ALL BY NAME SELECT ano, mes, id_marca, valor FROM meta
)""",
    f"""
SELECT ano, mes, id, nome AS nome_marca, {cast_money("coalesce(sum(worth), 0)")} AS vlr_total_vendido,
       max(valor) AS vlr_meta,
       {percent("coalesce(sum(worth), 0)", "max(valor)")} AS perc_atingimento_meta
FROM figures JOIN marca ON id = id_marca GROUP BY ALL""",
)

TOP_PRODUCTS_BY_REGION = statement(
    REGION_RANKS,
    f"""
SELECT ano, mes, mes_referencia, regiao, ranking, nome_produto, marca, qtd_vendida, qtd_pedidos, receita_total,
       {rounded_divide("receita_total", "qtd_vendida")} AS preco_medio_unitario, ranking_nacional
FROM region_ranks WHERE ranking <= 10 ORDER BY mes_referencia DESC, regiao, ranking""",
)

TOP_PRODUCTS_STATES_MERGED = statement(
    _LINES_WITH_GEOGRAPHY,
    f"""
regional AS (
    SELECT mes_ano AS mes_referencia, regiao, id_produto, nome_produto,
           coalesce(sum(qtd_produto), 0)::BIGINT AS qtd_vendida,
           {cast_money("coalesce(sum(worth), 0)")} AS receita_total
    FROM placed GROUP BY ALL
),
countrywide AS (
    SELECT mes_referencia, id_produto, rank() OVER (PARTITION BY mes_referencia ORDER BY sum(qtd_vendida) DESC) AS place
    FROM regional GROUP BY mes_referencia, id_produto
)""",
    """
SELECT regional.*, (rank() OVER (PARTITION BY mes_referencia, regiao ORDER BY qtd_vendida DESC))::INT AS ranking,
       place::INT AS ranking_nacional
FROM regional JOIN countrywide USING (mes_referencia, id_produto) QUALIFY ranking <= 10""",
)

REGION_RANKING = statement(REGION_RANKS, _RANKING_ROWS)

REGIONAL_SHARE = statement(
    REGION_RANKS,
    """
SELECT mes_referencia, regiao, uf, id_produto, ranking, qtd_vendida, participacao_pct FROM region_ranks""",
)

TOP_WITH_STATE = statement(
    REGION_RANKS,
    """
SELECT mes_referencia, ano, mes, regiao, uf, ranking, nome_produto, qtd_vendida
FROM region_ranks WHERE ranking <= 10 ORDER BY mes_referencia DESC, regiao, uf NULLS LAST, ranking""",
)

REGION_MONTH_TOP = statement(
    REGION_RANKS,
    f"""{_RANKING_ROWS}
WHERE (ano, mes, regiao) = (2024, 1, 'Sudeste') AND ranking <= 10 ORDER BY ranking""",
)

PRODUCT_TRAJECTORY = statement(
    REGION_RANKS,
    """
SELECT mes_referencia, regiao, ranking, qtd_vendida, participacao_pct
FROM region_ranks WHERE contains(nome_produto, 'Zuvaxi') ORDER BY mes_referencia DESC, regiao""",
)

REGIONS_COMPARED = statement(
    REGION_RANKS,
    """
SELECT regiao, ranking, nome_produto, qtd_vendida
FROM region_ranks WHERE (ano, mes) = (2024, 1) AND ranking <= 5 ORDER BY regiao, ranking""",
)

NATIONAL_BEST_SELLERS = statement(
    REGION_RANKS,
    """
SELECT mes_referencia, nome_produto, 'Best Seller Nacional' AS status
FROM (SELECT DISTINCT mes_referencia, nome_produto, regiao FROM region_ranks WHERE ranking <= 10)
GROUP BY ALL HAVING count(*) = 5 ORDER BY mes_referencia DESC""",
)

STATE_MONTH_TOP = statement(
    STATE_RANKS,
    """
SELECT * FROM state_ranks WHERE mes_ano = DATE '2024-01-01' AND sgl_uf_entrega = 'SP' AND posicao <= 5
ORDER BY posicao""",
)

YEARLY_TOP_PRODUCTS = statement(
    """
SELECT nome_produto, sum(qtd_produto)::BIGINT AS total_vendido, count(DISTINCT sgl_uf_entrega) AS qtd_estados
FROM catalogued WHERE year(data) = 2024 GROUP BY ALL ORDER BY total_vendido DESC NULLS FIRST, nome_produto LIMIT 10"""
)

KPI_TREND = statement(
    MONTHLY_KPIS,
    """
SELECT mes_ano, receita_bruta, ticket_medio, pct_cancelamento FROM monthly_kpis ORDER BY mes_ano""",
)

BRANDS_ON_TARGET = statement(
    BRAND_MONTHS,
    """
SELECT * EXCLUDE (ano, mes, id) FROM brand_months
WHERE ano = 2024 AND mes = 1 AND perc_atingimento_meta >= 100 ORDER BY perc_atingimento_meta DESC""",
)

BRANDS_BELOW_TARGET = statement(
    BRAND_MONTHS,
    """
SELECT nome_marca, * EXCLUDE (id, nome_marca) FROM brand_months
WHERE perc_atingimento_meta < 100 ORDER BY perc_atingimento_meta""",
)

MART_CONTROL_TOTALS = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS tabela, 'SUCCESS' AS status, count(*) AS qtd_registros, "
    f"{cast_money(f'coalesce(sum({column}), 0)')} AS total_controle FROM ({query})"
    for table, column, query in (
        ("mais_vendidos_mensal_estado", "total_qtd", BEST_SELLERS_BY_STATE),
        ("performance_mensal_marca", "vlr_total_vendido", BRAND_PERFORMANCE),
        ("kpis_vendas", "receita_bruta", SALES_KPIS),
        ("analise_cancelamentos", "vlr_total_cancelado", CANCELLATION_ANALYSIS),
        ("vendas_categoria_variacao", "total_valor", CATEGORY_VARIATION),
        ("analise_regional", "receita_total", REGIONAL_SALES),
    )
)

REFRESHED_CANCELLATIONS = statement(
    f"""
recent AS (SELECT * FROM pedido_alteracao WHERE recebido_em >= TIMESTAMP '2025-01-01'),
updated AS (
    SELECT b.* REPLACE (u.status AS status, u.sgl_uf_entrega AS sgl_uf_entrega, u.vlr_total AS vlr_total)
    FROM branded b JOIN {latest_update_subquery("recent", "id_pedido")} u USING (id_pedido)
    UNION ALL SELECT * FROM branded ANTI JOIN recent USING (id_pedido)
)""",
    f"""
SELECT *, mes_ano IN (SELECT mes_ano FROM orders WHERE id IN (SELECT id_pedido FROM recent)) AS reprocessado
FROM ({_cancellations_sql("updated")})""",
)

RANKING_REPORT_TOTALS = "\nUNION ALL\n".join(
    f"SELECT '{report}' AS relatorio, count(*) AS qtd_registros, "
    f"{cast_money(f'coalesce(sum({column}), 0)')} AS total_controle FROM ({query})"
    for report, column, query in (
        ("top_with_state", "qtd_vendida", TOP_WITH_STATE),
        ("region_month_top", "receita_total", REGION_MONTH_TOP),
        ("product_trajectory", "participacao_pct", PRODUCT_TRAJECTORY),
        ("compare_regions", "qtd_vendida", REGIONS_COMPARED),
        ("national_best_sellers", "0", NATIONAL_BEST_SELLERS),
        (
            "ranking_profile",
            "size",
            statement(REGION_RANKS, "SELECT count(*) AS size FROM region_ranks"),
        ),
        (
            "ranking_depth",
            "depth",
            statement(
                REGION_RANKS,
                "SELECT max(ranking) AS depth FROM region_ranks GROUP BY mes_referencia, regiao",
            ),
        ),
    )
)
