"""DuckDB SQL that reproduces the output of the daily pipeline."""

from tillhouse.ingest.sql import validation_ctes
from tillhouse.marts.sql import MONTHLY_KPIS
from tillhouse.sql import statement

# Order lines that arrive without an id only need a unique identifier, so their record id is sufficient.
KPIS_AFTER_LOAD = statement(
    MONTHLY_KPIS,
    "SELECT * FROM monthly_kpis",
    first=validation_ctes(),
    orders="(FROM pedido UNION ALL BY NAME FROM judged_pedido WHERE motivo IS NULL)",
    lines="""(
        FROM pedido_item UNION ALL BY NAME
        SELECT id, id_carga AS record, id_pedido, id_produto, flg_cancelado, qtd_produto, vlr_unitario
        FROM judged_pedido_item WHERE motivo IS NULL
    )""",
)
