"""DuckDB reference queries for the expected results of the streaming jobs once all input is processed."""

from tillhouse.dimensions.sql import ORDER_STATUS_HISTORY
from tillhouse.ingest.sql import validation_ctes
from tillhouse.model import ORDERS
from tillhouse.quality.sql import MALFORMED_STATE
from tillhouse.sql import latest_update_subquery, cast_money, percent, statement

ORDER_FILE_OUTCOMES = statement(
    validation_ctes([ORDERS]),
    f"""
SELECT arquivo, count(*) AS qtd_lidos, count(*) - count(motivo) AS qtd_registros, count(motivo) AS qtd_rejeitados,
       {cast_money("coalesce(sum(vlr_total) FILTER (motivo IS NULL), 0)")} AS vlr_carregado
FROM judged_pedido GROUP BY ALL""",
)

CURRENT_ORDERS = f"""
SELECT id_pedido, status, sgl_uf_entrega, vlr_total, alterado_em, id AS id_alteracao
FROM {latest_update_subquery("pedido_alteracao", "id_pedido")}"""

DAILY_SALES = statement(f"""
SELECT data, sgl_uf_entrega, count(*) AS qtd_pedidos, count(*) FILTER (status = 'CANCELADO') AS qtd_cancelamentos,
       count(*) FILTER (criado_em::DATE > data + 1) AS qtd_atrasados,
       {cast_money("coalesce(sum(vlr_total), 0)")} AS receita_bruta
FROM orders GROUP BY ALL""")

LIVE_BEST_SELLERS = statement("""
SELECT *, (rank() OVER (PARTITION BY mes_ano, sgl_uf_entrega ORDER BY total_qtd DESC))::INT AS posicao
FROM (
    SELECT mes_ano, sgl_uf_entrega, id_produto, nome_produto, coalesce(sum(qtd_produto), 0)::BIGINT AS total_qtd
    FROM catalogued WHERE flg_cancelado = 'N' GROUP BY ALL
) QUALIFY posicao <= 10""")

ORDER_LINE_MATCHES = statement("""
SELECT data,
       CASE WHEN orders.id IS NULL THEN 'no_order' WHEN n IS NULL THEN 'no_lines'
            WHEN abs(vlr_total - due) > 0.01 THEN 'mismatch' ELSE 'ok' END AS situacao,
       count(*) AS qtd_pedidos, coalesce(sum(n), 0)::BIGINT AS qtd_itens
FROM orders FULL JOIN (
    SELECT id_pedido, count(*) AS n, sum(if(flg_cancelado = 'N', worth, 0)) AS due FROM items GROUP BY ALL
) ON id_pedido = orders.id
GROUP BY ALL""")

STATUS_TRANSITIONS = f"""
SELECT date_trunc('month', data_mudanca)::DATE AS mes_ano, status_anterior, status_novo, count(*) AS qtd_mudancas,
       sum(waited)::BIGINT AS segundos_total, max(waited) AS segundos_max
FROM (
    SELECT *, coalesce(epoch_us(data_mudanca) - lag(epoch_us(data_mudanca)) OVER history, 0) // 1000000 AS waited
    FROM ({ORDER_STATUS_HISTORY}) WINDOW history AS (PARTITION BY id_pedido ORDER BY data_mudanca, id)
) GROUP BY ALL"""

DAILY_ORDER_CHECKS = f"""
SELECT dia, check_name, qtd_registros, observed, {percent("observed", "qtd_registros")} AS pct_erro,
       if(observed > 0, 'ERROR', 'SUCCESS') AS status
FROM (
    SELECT criado_em::DATE AS dia, count(*) AS qtd_registros, count(*) - count(vlr_total) AS total_null,
           count(*) FILTER (vlr_total < 0) AS total_negative, count(*) FILTER ({MALFORMED_STATE}) AS state_format,
           count(*) FILTER (data NOT IN (SELECT data FROM calendario)) AS unknown_day,
           count(*) - count(DISTINCT id) AS repeated
    FROM pedido GROUP BY 1
) UNPIVOT (observed FOR check_name IN (total_null, total_negative, state_format, unknown_day, repeated))"""
