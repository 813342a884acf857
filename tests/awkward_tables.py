"""Generate small random tables with nulls, duplicates, ties, boundary values and skewed keys.

All data is synthetic, including the PII and the malformed CSV text.
"""

import hashlib
import random
from datetime import date, datetime, timedelta

from tests.support import deliveries

STATES = ["SP", "SP", "SP", "RJ", "BA", None, "sp", "", "SP\n"]
STATUSES = ["FINALIZADO"] * 6 + [
    "CANCELADO",
    "CANCELADO",
    "finalizado",
    "CANCELADO ",
    None,
]
AMOUNTS = [
    "0.00",
    "0.01",
    "10.00",
    "33.33",
    "99.99",
    "-7.77",
    "1234.56",
    "9999999999.99",
    None,
]
PRICES = ["0.00", "0.01", "9.99", "10.00", "-3.50", "149.95", "99999999.99", None]
UNITS = [1, 1, 1, 2, 2, 3, 0, -2, None, 2**31 - 1]
NAMES = [
    "Bola Zuvaxi",
    "bola zuvaxi",
    "Tênis",
    "Tênis",
    "Tênis ",
    "Ｚ",
    "😀 Zuvaxi",
    "",
]

# Borderline and invalid CSV field values, occasionally injected into the mostly valid input records.
_EDGE_CASE_CELLS = [
    "",
    "NA",
    '"null"',
    "x",
    " 7 ",
    "7.0",
    "6.5",
    "+3",
    "-2.5",
    "1e2",
    ".5",
    "99999999999999999999",
    '"a""b"',
    'a"b',
    '"open',
    '"two\nlines"',
    "2024-02-30",
    "2024-1-5",
    "  ",
    "é" * 51,
]


def generate_edge_case_tables(seed):
    """Return a mapping of table name to generated rows."""
    rng = random.Random(seed)
    choice = rng.choice
    days = [date(2022, 12, 31) + timedelta(rng.randrange(760)) for _ in range(90)]
    days += [
        date(2024, 1, 1),
        date(2024, 1, 31),
        date(2024, 2, 29),
        date(2024, 12, 31),
    ] * 4 + [date(2042, 6, 1)]
    hashes = [
        hashlib.sha256(str(number).encode()).hexdigest() for number in range(-2, 40)
    ]

    def random_timestamp():
        # The third option falls in New York's daylight saving time gap.
        midnight = datetime.combine(choice(days), datetime.min.time())
        intraday = midnight + timedelta(microseconds=rng.randrange(86_400 * 10**6))
        return choice([midnight, intraday, datetime(2024, 3, 10, 2, 30)])

    def skewed_key(upper_bound):
        return 1 if rng.random() < 1 / 3 else rng.randrange(-1, upper_bound)

    def with_duplicates(rows):
        all_rows = (
            rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 2)
        )
        return rng.sample(all_rows, len(all_rows))

    def maybe_corrupt(valid_value, *invalid_values):
        return choice([valid_value] * 12 + [None, *invalid_values])

    tables = {
        "marca": [
            {"id": i, "nome": choice(["Alfa", "Alfa", "alfa", "Beta", "Gama "])}
            for i in range(1, 7)
        ],
        "categoria": [
            {
                "id_categoria": i,
                "nome": choice(["A", "B", f"C{i}", "Sem Categoria"]),
                "id_categoria_pai": parent,
                "nivel": rng.randint(1, 4),
            }
            for i, parent in enumerate(
                [None, 0, 1, 2, 3, 4, 5, 8, 9, 7, 7, 11, 99, 12, None, 14]
            )
        ],
        "geografia": [
            {"id_geografia": i, "uf": choice(["SP", "RJ", None]), "regiao": region}
            for i, region in enumerate(
                [
                    "Sudeste",
                    "Sudeste",
                    "Sul",
                    "Norte",
                    "Nordeste",
                    None,
                    "Outros",
                    "Sudeste",
                ]
            )
        ],
        "calendario": [
            {
                "data": day,
                "ano": maybe_corrupt(day.year, 2024),
                "mes": maybe_corrupt(day.month, 1, 0, 13),
                "dia": maybe_corrupt(day.day, 32),
                "descricao": choice([None, None, "", "Feira"]),
            }
            for day in sorted(set(days))[3:]
        ],
        "meta": [
            {"ano": year, "mes": month, "id_marca": brand, "valor": choice(AMOUNTS)}
            for year in (2023, 2024)
            for month in range(14)
            for brand in range(8)
            if rng.random() < 0.7
        ],
        "produto": [
            {
                "id": i,
                "id_marca": skewed_key(8),
                "nome": choice(NAMES),
                "descricao": choice([None, "", "NA", 'a "b",\r\nc\n']),
                "id_categoria": choice([None, *range(17)]),
                "criado_em": choice([None, random_timestamp()]),
            }
            for i in range(14)
        ],
        "cliente_pii": [
            {"cliente_id": i, "cpf": choice([None, "00000000000"])}
            for i in range(-2, 30)
        ],
        "pedido": with_duplicates(
            [
                {
                    "id": i,
                    "data": choice(days),
                    "status": choice(STATUSES),
                    "sgl_uf_entrega": choice(STATES),
                    "vlr_total": choice(AMOUNTS),
                    "cliente_id_hash": choice(
                        [None, "", *[hashes[skewed_key(40)]] * 8]
                    ),
                    "id_geografia_entrega": choice([None, *range(9)]),
                    "id_canal": choice([None, 1, 2]),
                    "id_campanha": choice([None, None, 5]),
                    "vlr_desconto": choice(AMOUNTS),
                    "vlr_frete": choice(AMOUNTS),
                    "criado_em": choice([None, random_timestamp(), random_timestamp()]),
                }
                for i in range(-1, 400)
            ]
        ),
        "pedido_item": with_duplicates(
            [
                {
                    "id": i,
                    "id_pedido": skewed_key(420),
                    "id_produto": skewed_key(16),
                    "flg_cancelado": choice([*"NNNNNSn", None]),
                    "qtd_produto": choice(UNITS),
                    "vlr_unitario": choice(PRICES),
                }
                for i in range(-3, 1500)
            ]
        ),
        "pedido_alteracao": with_duplicates(
            [
                {
                    "id": i,
                    "id_pedido": skewed_key(60) * 7,
                    "status": choice(STATUSES[4:]),
                    "sgl_uf_entrega": choice(STATES),
                    "vlr_total": choice(AMOUNTS),
                    "alterado_em": random_timestamp(),
                    "recebido_em": choice(
                        [random_timestamp()] * 9 + [datetime(2025, 1, 1)]
                    ),
                }
                for i in range(300)
            ]
        ),
        "produto_alteracao": with_duplicates(
            [
                {
                    "id": i,
                    "id_produto": skewed_key(9) * 2,
                    "nome": choice(NAMES[2:4]),
                    "id_marca": 1,
                    "id_categoria": choice([None, 2]),
                    "preco_sugerido": choice([None, "9.99", "9.99", "10.00"]),
                    "alterado_em": random_timestamp(),
                    "recebido_em": random_timestamp(),
                }
                for i in range(300)
            ]
        ),
    }
    tables["carga_csv"] = _generate_deliveries(rng, days, hashes)
    tables["carga_cadastro"] = _generate_master_data(rng, hashes)
    tables["campanha"] = [
        {
            "id_campanha": 5,
            "nome": "Verão",
            "data_fim": date(2024, 1, 31),
            "investimento": "33.33",
        },
        {
            "id_campanha": 6,
            "nome": "Verão",
            "data_inicio": date(2024, 1, 1),
            "investimento": "0.00",
        },
    ]
    return tables


def _generate_master_data(rng, hashes):
    choice = rng.choice
    flags = ["t", " YES ", "on", "Off", "0", "", "maybe"]
    random_categories = [
        f"{rng.randrange(14, 70)},{choice(['A', *(f'N{n}' for n in range(90))])},{choice(['', '', *range(70)])},"
        f"{choice([1, 2, 3] * 4 + [4])},{choice(flags)}"
        for _ in range(70)
    ]
    # A deep parent-child chain listed leaf first, and a cycle through the existing categories 12 and 13.
    category_chain = [
        f"{node},Elo {node},{node + 1 if node < 140 else 0},3"
        for node in range(100, 141)
    ]
    header = "id_categoria,nome,id_categoria_pai,nivel"
    pseudonyms = [
        f"{rng.randrange(27, 42)},{choice([*hashes[28:36], '', 'X', 'X  ', 'x' * 65])}"
        for _ in range(40)
    ]
    return deliveries(
        ("categoria", f"{header},ativo", *random_categories),
        (
            "categoria",
            header,
            *category_chain,
            "99,Laço,13,1",
            "98,Abaixo,99,2",
            "97,Ao lado,13,2",
        ),
        ("cliente_pseudo", "cliente_id,cliente_id_hash", *pseudonyms),
    )


def _generate_deliveries(rng, days, hashes):
    def str_range(start, stop):
        return [str(number) for number in range(start, stop)]

    dates = [day.isoformat() for day in days]
    amounts = [amount or "" for amount in AMOUNTS] + ["1.005", "9999999999.995"]
    values_by_table = {
        "marca": {"id": str_range(5, 12), "nome": ["Delta", '"Épsilon, S.A."']},
        "produto": {
            "id": str_range(10, 30),
            "idMarca": str_range(1, 12),
            "nome": ["Meia", '" x "'],
            "descricao": ['"a\\"'],
            "id_categoria": str_range(10, 18),
        },
        "data": {
            "data": sorted(dates)[:6] + ["2025-02-01"],
            "ano": ["2023"],
            "mes": ["1"],
            "descricao": ["", "Dia"],
        },
        "cliente_pii": {
            "cliente_id": str_range(25, 40),
            "cpf": ["01234567890  ", "012345678901"],
            "endereco": [
                '"{""a"": 1, ""a"": [2]}"',
                "[1]",
                '"{""a"": 1} x"',
                "{'a':1}",
                "3",
            ],
        },
        "pedido": {
            "id": str_range(390, 440),
            "data": dates + ["2025-02-01"],
            "status": ["PAGO", ""],
            "uf_entrega": ["SP", "SP ", "RJ", "rj"],
            "vlr_total": amounts,
            "cliente_id_hash": hashes + [""],
        },
        "pedido_item": {
            "id": str_range(1490, 1560),
            "id_pedido": str_range(380, 440),
            "id_produto": str_range(0, 24),
            "flg_cancelado": ["N", "S "],
            "qtd_produto": ["1", "2.5", "2147483647.5"],
            "vlr_unitario": ["9.99"],
        },
        "meta": {
            "ano": ["2024", "2025"],
            "mes": str_range(1, 3),
            "id_marca": str_range(1, 9),
            "vlr_meta": amounts,
        },
        "feriado": {
            "data": dates[:12],
            "nome": ["Festa", "Dia", ""],
            "tipo": ["Nacional", "Estadual"],
            "uf": ["", "sp"],
        },
        "metas": {
            "id": str_range(0, 70),
            "id_tipo_meta": ["1", "2", ""],
            "id_marca": ["", "", "1", "3"],
            "id_categoria": ["", "", "", "2"],
            "id_canal": ["", "1"],
            "id_geografia": ["", "", "0"],
            "periodo_inicio": dates,
            "periodo_fim": dates + ["9999-12-31"],
            "valor": amounts,
        },
        "outra": {"id": ["1"]},
    }
    files = []
    for table, column_values in values_by_table.items():
        for variant in range(4):
            columns = rng.sample(list(column_values), len(column_values))
            if variant == 1:
                columns = [
                    name
                    for name in columns
                    if name not in ("status", "descricao", "flg_cancelado")
                ] + ["extra"]
            if variant == 2:
                columns = [
                    name for name in columns if name != "id" or table != "pedido_item"
                ]
                columns += columns[:1] * (table == "pedido")
            csv_rows = []
            for _ in range(30):
                record = [
                    rng.choice(
                        _EDGE_CASE_CELLS
                        if rng.random() < 0.06
                        else column_values.get(name, ["?"])
                    )
                    for name in columns
                ]
                csv_rows.append(
                    ",".join(rng.choice([record] * 20 + [record[:-1], record + [""]]))
                )
            files.append(
                (
                    table,
                    ",".join(f'"{name}"' if variant == 3 else name for name in columns),
                    *csv_rows,
                )
            )
    return deliveries(*rng.sample(files, len(files)))
