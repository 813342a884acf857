"""DuckDB SQL for the governance jobs."""

from tillhouse.governance.deliveries import MONITORED_TABLES
from tillhouse.ingest.sql import parsed
from tillhouse.sql import latest_update_subquery, percent, statement

CUSTOMER_PSEUDONYMS = (
    "SELECT cliente_id, sha256(cliente_id::VARCHAR) AS cliente_id_hash FROM cliente_pii"
)

CATALOGUE_CHANGES = "\nUNION ALL".join(
    f"""
SELECT coalesce(p.id, u.id_produto) AS id_produto, '{column}' AS coluna,
       if(p.id IS NULL, 'INSERT', if(u.id IS NULL, 'DELETE', 'UPDATE')) AS operacao,
       p.{column}::VARCHAR AS valor_anterior, u.{column}::VARCHAR AS valor_novo
FROM produto p FULL JOIN {latest_update_subquery("produto_alteracao", "id_produto")} u ON u.id_produto = p.id
WHERE operacao <> 'UPDATE' OR p.{column} IS DISTINCT FROM u.{column}"""
    for column in ("nome", "id_marca", "id_categoria")
)

_ALL_RECORDS_SQL = " UNION ALL ".join(
    f"SELECT recebido_em, tabela, arquivo, registro, fault FROM parsed_{spec.name}"
    for spec in MONITORED_TABLES
)

DELIVERY_METRICS = statement(
    *map(parsed, MONITORED_TABLES),
    f"""
SELECT recebido_em::DATE AS dia, tabela, count(DISTINCT arquivo) AS qtd_arquivos, count(*) AS qtd_lidos,
       sum(strlen(registro))::BIGINT AS qtd_bytes, count(fault) AS qtd_invalidos,
       {percent("count(fault)", "count(*)")} AS pct_erro
FROM ({_ALL_RECORDS_SQL})
GROUP BY ALL""",
)
