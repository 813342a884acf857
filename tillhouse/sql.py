"""Helpers for the DuckDB reference queries in each package's ``sql`` module.

The queries deliberately favor simplicity over speed. They share no logic with the Spark jobs, so
tests can compare the two implementations. Each table must be available as a view of the same name.
"""

# CTEs available to every statement: deduplicated `orders` and `items`, and joins built on them.
_COMMON_CTES = """
orders AS (SELECT DISTINCT *, date_trunc('month', data)::DATE AS mes_ano FROM {orders}),
items AS (SELECT DISTINCT *, qtd_produto * vlr_unitario::DECIMAL(24, 2) AS worth FROM {lines}),
lines AS (SELECT items.*, orders.* EXCLUDE (id) FROM items JOIN orders ON orders.id = items.id_pedido),
catalogued AS (
    SELECT lines.*, produto.nome AS nome_produto, produto.id_marca, produto.id_categoria
    FROM lines JOIN produto ON produto.id = lines.id_produto
),
branded AS (SELECT catalogued.*, marca.nome AS marca FROM catalogued JOIN marca ON marca.id = catalogued.id_marca),
sold AS (SELECT * FROM catalogued WHERE flg_cancelado = 'N' AND status = 'FINALIZADO')"""


def statement(
    *fragments: str, first: str = "", orders: str = "pedido", lines: str = "pedido_item"
) -> str:
    """Build a SQL statement from any number of CTEs followed by a final SELECT.

    The common CTEs read from ``orders`` and ``lines``, which may reference the CTEs in ``first``.
    """
    ctes = [first, _COMMON_CTES.format(orders=orders, lines=lines), *fragments[:-1]]
    return f"WITH RECURSIVE {','.join(filter(None, ctes))}\n{fragments[-1]}"


def cast_money(expression: str) -> str:
    return f"({expression})::DECIMAL(38, 2)"


def rounded_divide(dividend: str, divisor: str, factor: int = 1) -> str:
    """Build SQL for ``factor * dividend / divisor`` in integer arithmetic, rounded half away from zero to 2 places."""
    numerator = f"(({dividend}) * 100)::HUGEINT * {factor}"
    denominator = f"nullif((({divisor}) * 100)::HUGEINT, 0)"
    hundredths = (
        f"(200 * abs({numerator}) + abs({denominator})) // (2 * abs({denominator}))"
    )
    return cast_money(
        f"(sign({numerator}) * sign({denominator}) * ({hundredths}))::DECIMAL(34, 0) * 0.01"
    )


def percent(part: str, total: str) -> str:
    return rounded_divide(part, total, 100)


def latest_update_subquery(updates_table: str, key: str) -> str:
    """Build a subquery that selects the latest update for each ``key`` by event time."""
    window_spec = f"PARTITION BY {key} ORDER BY alterado_em DESC, id DESC"
    return (
        f"(SELECT * FROM {updates_table} QUALIFY row_number() OVER ({window_spec}) = 1)"
    )
