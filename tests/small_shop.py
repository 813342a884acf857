"""A synthetic dataset of five orders, small enough to compute expected results by hand.

It covers a rank tie, a cancelled order, a cancelled line item, an order without line items, a null
state and category, a month without sales, a zero and a missing target, a brand without sales, and a
percentage that falls on a rounding tie.
"""

from datetime import date, timedelta

from tests.support import records

_DAYS = [date(2024, 1, 1) + timedelta(offset) for offset in range(91)]

SHOP = {
    "marca": records("id nome", (1, "Alfa"), (2, "Beta"), (3, "Gama")),
    "categoria": records("id_categoria nome nivel", (1, "Tênis", 1)),
    "produto": records(
        "id id_marca nome id_categoria",
        (10, 1, "Tênis A", 1),
        (11, 1, "Camiseta A", None),
        (12, 2, "Tênis B", 1),
    ),
    "geografia": records(
        "id_geografia uf regiao", (1, "SP", "Sudeste"), (2, "RJ", "Sudeste")
    ),
    "calendario": records(
        "data ano mes dia", *((day, day.year, day.month, day.day) for day in _DAYS)
    ),
    "pedido": records(
        "id data status sgl_uf_entrega id_geografia_entrega vlr_total",
        (100, "2024-01-15", "FINALIZADO", "SP", 1, "399.90"),
        (101, "2024-01-20", "CANCELADO", "SP", 1, "200.00"),
        (102, "2024-01-25", "FINALIZADO", "RJ", 2, "149.95"),
        (103, "2024-03-05", "FINALIZADO", None, None, "700.00"),
        (104, "2024-03-10", "FINALIZADO", "SP", 1, "80.00"),
    ),
    "pedido_item": records(
        "id id_pedido id_produto flg_cancelado qtd_produto vlr_unitario",
        (500, 100, 10, "N", 2, "149.95"),
        (501, 100, 11, "N", 2, "50.00"),
        (502, 101, 12, "N", 1, "200.00"),
        (503, 102, 10, "N", 1, "149.95"),
        (504, 102, 12, "S", 3, "200.00"),
        (505, 103, 12, "N", 3, "200.00"),
        (506, 103, 12, "N", 1, "100.00"),
    ),
    "meta": records(
        "ano mes id_marca valor", (2024, 1, 1, "1000.00"), (2024, 1, 2, "0.00")
    ),
}
