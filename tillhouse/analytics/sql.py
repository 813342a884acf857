"""DuckDB SQL equivalents of the analytics queries that have exact results, using their default parameters."""

from tillhouse.ingest.sql import parsed
from tillhouse.model import PERIOD_TARGETS
from tillhouse.sql import cast_money, percent, rounded_divide, statement

CHANNEL_CAMPAIGN_SALES = statement(
    """
baskets AS (
    SELECT date_trunc('quarter', data)::DATE AS trimestre, id_pedido, id_canal, id_campanha, cliente_id_hash,
           vlr_desconto, vlr_frete, sum(qtd_produto) AS units, sum(worth) AS worth
    FROM lines WHERE flg_cancelado = 'N' AND status = 'FINALIZADO' GROUP BY ALL
)""",
    f"""
SELECT trimestre, nivel, if(nivel = 'trimestre', NULL, id_canal) AS id_canal,
       if(nivel = 'campanha', id_campanha, NULL) AS id_campanha, count(*) AS qtd_pedidos,
       count(DISTINCT cliente_id_hash) AS qtd_clientes, coalesce(sum(units), 0)::BIGINT AS qtd_vendida,
       {cast_money("coalesce(sum(worth), 0)")} AS vlr_total, {cast_money("coalesce(sum(vlr_desconto), 0)")} AS vlr_desconto,
       {cast_money("coalesce(sum(vlr_frete), 0)")} AS vlr_frete
FROM (SELECT *, unnest(['campanha', 'canal', 'trimestre']) AS nivel FROM baskets) GROUP BY 1, 2, 3, 4""",
)

PRODUCT_SEASONALITY = statement(
    """
months AS (
    SELECT id_produto, coalesce(geografia.regiao, 'Outros') AS regiao, month(data)::INT AS mes,
           coalesce(sum(qtd_produto), 0)::BIGINT AS total_qtd
    FROM sold LEFT JOIN geografia ON id_geografia = id_geografia_entrega GROUP BY 1, 2, 3
),
years AS (SELECT id_produto, regiao, sum(total_qtd) AS units, max(total_qtd) AS peak FROM months GROUP BY ALL)""",
    f"""
SELECT months.*, if(units > 0, {rounded_divide("total_qtd", "units", 12)}, NULL) AS indice_sazonal,
       total_qtd = peak AS mes_pico
FROM months JOIN years USING (id_produto, regiao)""",
)

BRAND_PENETRATION = statement(
    """
brands AS (
    SELECT mes_ano, sgl_uf_entrega, id_marca, count(DISTINCT id_pedido) AS qtd_pedidos,
           count(DISTINCT cliente_id_hash) AS qtd_clientes
    FROM sold GROUP BY ALL
),
markets AS (
    SELECT mes_ano, sgl_uf_entrega, count(DISTINCT id_pedido) AS placed, count(DISTINCT cliente_id_hash) AS buyers
    FROM sold GROUP BY ALL
)""",
    f"""
SELECT brands.*, {percent("qtd_pedidos", "placed")} AS pct_pedidos, {percent("qtd_clientes", "buyers")} AS pct_clientes
FROM brands JOIN markets USING (mes_ano, sgl_uf_entrega)""",
)


def _build_losses_cte(name: str, keys: str) -> str:
    return f"""
{name} AS (
    SELECT {keys}, {cast_money("coalesce(sum(worth), 0)")} AS vlr_pedido,
           {cast_money("coalesce(sum(worth) FILTER (flg_cancelado = 'S' OR status = 'CANCELADO'), 0)")} AS vlr_perdido,
           if(vlr_pedido > 0, {percent("vlr_perdido", "vlr_pedido")}, NULL) AS pct_perdido
    FROM catalogued GROUP BY {keys}
)"""


CANCELLATION_LOSSES = statement(
    _build_losses_cte("pairs", "id_marca, sgl_uf_entrega"),
    _build_losses_cte("brands", "id_marca"),
    _build_losses_cte("states", "sgl_uf_entrega"),
    """
SELECT pairs.*, brands.pct_perdido AS pct_marca, states.pct_perdido AS pct_estado
FROM pairs JOIN brands USING (id_marca)
JOIN states ON states.sgl_uf_entrega IS NOT DISTINCT FROM pairs.sgl_uf_entrega""",
)

TARGET_ATTAINMENT = statement(
    parsed(PERIOD_TARGETS),
    f"""
targets AS (FROM parsed_metas WHERE fault IS NULL QUALIFY id_carga = max(id_carga) OVER (PARTITION BY id)),
achieved AS (
    SELECT t.id, t.valor, {cast_money("coalesce(sum(if(t.id_tipo_meta = 2, s.qtd_produto, s.worth)), 0)")} AS realizado
    FROM targets t LEFT JOIN sold s ON s.data BETWEEN t.periodo_inicio AND t.periodo_fim
        AND (t.id_marca IS NULL OR t.id_marca = s.id_marca)
        AND (t.id_categoria IS NULL OR t.id_categoria = s.id_categoria)
        AND (t.id_canal IS NULL OR t.id_canal = s.id_canal)
        AND (t.id_geografia IS NULL OR t.id_geografia = s.id_geografia_entrega)
    GROUP BY ALL
)""",
    f"SELECT *, {percent('realizado', 'valor')} AS perc_atingimento FROM achieved",
)

BRAND_SALES_TREND = statement(
    """
fitted AS (SELECT *, date_diff('month', DATE '2023-01-01', data) AS x FROM sold WHERE year(data) IN (2023, 2024)),
series AS (
    SELECT id_marca, sgl_uf_entrega, x, sum(worth) AS y
    FROM (
        SELECT id_marca, sgl_uf_entrega, x, worth FROM fitted
        UNION ALL SELECT *, unnest(range(24)), 0 FROM (SELECT DISTINCT id_marca, sgl_uf_entrega FROM fitted)
    ) GROUP BY ALL
)""",
    f"""
SELECT id_marca, sgl_uf_entrega, {cast_money("sum(y)")} AS receita_total, regr_slope(y, x) AS inclinacao,
       regr_intercept(y, x) AS intercepto, intercepto + 24 * inclinacao AS previsao
FROM series GROUP BY id_marca, sgl_uf_entrega""",
)

CAMPAIGN_RETURN = statement(
    """
completed AS (
    SELECT *, data = min(data) OVER (PARTITION BY cliente_id_hash) AS is_debut FROM orders WHERE status = 'FINALIZADO'
),
attributed AS (
    SELECT *, coalesce(data >= data_inicio, true) AND coalesce(data <= data_fim, true) AS counts
    FROM campanha LEFT JOIN completed USING (id_campanha)
)""",
    f"""
SELECT *, if(investimento > 0, {rounded_divide("receita - vlr_desconto", "investimento")}, NULL) AS retorno
FROM (
    SELECT id_campanha, nome, tipo, investimento, count(id) FILTER (counts) AS qtd_pedidos,
           count(id) FILTER (NOT counts) AS qtd_fora_periodo,
           {cast_money("coalesce(sum(vlr_total) FILTER (counts), 0)")} AS receita,
           {cast_money("coalesce(sum(vlr_desconto) FILTER (counts), 0)")} AS vlr_desconto,
           count(DISTINCT cliente_id_hash) FILTER (counts AND is_debut) AS qtd_clientes_novos
    FROM attributed GROUP BY ALL
)""",
)
