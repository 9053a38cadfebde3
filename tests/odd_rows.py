"""Small tables of edge-case rows. All data, including the malformed text, is synthetic.

Amounts are multiples of 0.25 so that floating-point sums and ties are exact.
"""

import json
import math
import random
from datetime import timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from ordertide.functions.clock import DAY, HOUR, MICROSECOND, MINUTE, utc
from ordertide.sources.dataset import TABLE_SCHEMAS
from tests.support import create_arrow_table, payload

# The last two sort one way by code point and the other way by UTF-16 code unit.
INDUSTRIES = ["Food", "Oil&Gas", "Paper", "food", "Pâper", "Ｚinc", "𝐙inc"]
CUSTOMERS = [
    "001",
    "1",
    " 1",
    "",
    "K7",
    "k7",
    "é",
    "Ｚ",
    "𝐙",
    'a,"b"',
    "null",
    "blank",
    "ghost",
]
PRODUCTS = [f"P{i}" for i in range(14)] + ["", " P1", "p1"]
NAMES = [
    None,
    "",
    "Acme, Inc.",
    "ACME inc",
    'The "Best"\nLtd',
    "Éclair",
    "éclair",
    " . ",
    "Zed",
]

BOUNDARY_TIMESTAMPS = [
    utc(text)
    for text in (
        "2024-03-01",
        "2024-04-01",
        "2024-04-25",
        "2024-04-30",
        "2024-05-01",
        "2024-05-18",
        "2024-05-23 12:00",
        "2024-05-24 12:00",
        "2024-05-25",
        "2024-05-28 12:00",
        "2024-05-30 12:00",
        "2024-05-31",
        "2024-05-31 12:00",
        "2024-06-01",
    )
]
ARRIVAL_TIMES = [
    utc("2024-05-25 12:00") + hours * HOUR
    for hours in (0, 12, 60, 72, 73, 84, 132, 144)
]

MALFORMED_JSON = [
    "",
    " ",
    "null",
    "42",
    "{}",
    "ping",
    f"[{payload().decode()}]",
    payload().decode()[:-1],
    payload().decode() + " and more",
    payload().decode() * 2,
    payload().decode().replace('"', "'"),
    payload(order_id=17).decode(),
    payload(order_id=["o1"]).decode(),
    payload(customer_id=1).decode(),
    payload(amount="10.0").decode(),
    payload(amount=True).decode(),
    payload(amount={"value": 1}).decode(),
    payload(timestamp=1717063200).decode(),
    payload(timestamp="2024-02-30T10:00:00").decode(),
    payload(timestamp="now").decode(),
    payload().decode().replace("order_id", "Order_ID"),
]
EDGE_CASE_ORDER_LINES = [
    "none",
    "[]",
    {"product_id": "P1", "volume": 1, "price": 1.0},
    [7, None, [], {}],
    [
        {"product_id": 5, "volume": "2", "price": "1"},
        {"product_id": "P1", "volume": 2, "price": 3},
    ],
    [
        {"product_id": "P1", "volume": 2.5, "price": 1e2},
        {"product_id": "P2", "volume": 2**40},
    ],
]


def generate_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    history = _history(rng)
    return {
        "order_history": history,
        "order_messages": _generate_messages(rng),
        "history_jsonl": _assign_files_and_line_ids(
            rng,
            [_generate_order_json(rng, _instant(rng)) for _ in range(80)]
            + MALFORMED_JSON,
        ),
        "industry_orders": _generate_enriched_orders(rng),
        "customer_list": _generate_customers(rng),
        "customer_deliveries": [
            (*row, time)
            for time in ARRIVAL_TIMES
            for row in _generate_customers(rng)
            if rng.random() < 0.6
        ]
        + [
            (None, "Nobody", "Food", ARRIVAL_TIMES[2] - HOUR),
            ("ghost", "", "Food", ARRIVAL_TIMES[-1]),
        ],
        "customer_csv": _assign_files_and_line_ids(rng, _customer_csv_lines()),
        "product_csv": _assign_files_and_line_ids(rng, _product_csv_lines()),
        "draft_headers": [
            (row[0], row[1], row[4]) for row in history[:30] + history[:3]
        ],
        "draft_lines": [
            (
                row[0],
                line_number,
                rng.choice([*PRODUCTS, None]),
                rng.choice([None, 0, 3, 100]),
            )
            for row in dict((row[0], row) for row in history[10:40]).values()
            for line_number in rng.sample(range(1, 13), rng.randrange(1, 6))
        ]
        * 2,
        "products": [
            (product, rng.choice(NAMES), _random_amount(rng, 0.3))
            for product in [*PRODUCTS[2:], None, "X"] * 2
        ]
        + [("same", None, 1.5), ("unpriced", "Gift", math.nan)],
        "industries": [(name,) for name in INDUSTRIES[:3] + ["Unused"]],
    }


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet; those missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _instant(rng: random.Random):
    """Return a timestamp within a microsecond of a period boundary, or a preset offset before it."""
    boundary = rng.choice(BOUNDARY_TIMESTAMPS)
    if rng.random() < 0.5:
        return boundary + rng.choice([-1, 0, 1]) * MICROSECOND
    return boundary - rng.choice([10, 20, 30, 40, 60, 90, 600]) * MINUTE


def _random_amount(rng: random.Random, edge_case_rate: float = 0.1):
    if rng.random() < edge_case_rate:
        return rng.choice([None, math.nan, math.inf, -math.inf, 0.0, -12.5])
    return rng.choice(
        [10.0, 10.0, 25.25, rng.randrange(1, 400) / 4, 4.0 ** rng.randrange(1, 5)]
    )


def _random_customer_id(rng: random.Random) -> str:
    return CUSTOMERS[0] if rng.random() < 1 / 3 else rng.choice(CUSTOMERS)


def _sometimes_null(rng: random.Random, value):
    return None if rng.random() < 0.04 else value


def _generate_order_lines(rng: random.Random, edge_case_price_rate: float):
    def generate_line():
        return {
            "product_id": _sometimes_null(
                rng, rng.choice(PRODUCTS[: rng.choice([5, 17])])
            ),
            "volume": _sometimes_null(rng, rng.choice([0, 1, 2, 100, -1])),
            "price": _random_amount(rng, edge_case_price_rate),
        }

    return _sometimes_null(
        rng, [_sometimes_null(rng, generate_line()) for _ in range(rng.randrange(8))]
    )


def _history(rng: random.Random) -> list[tuple]:
    orders = [
        (
            f"o{i}",
            _sometimes_null(rng, _random_customer_id(rng)),
            _generate_order_lines(rng, 0.05),
            _random_amount(rng),
            _sometimes_null(rng, _instant(rng)),
        )
        for i in range(100, 400)
    ]
    shared_lines = [
        {"product_id": f"Q{i}", "volume": 2, "price": 0.5} for i in range(10)
    ]
    orders += [
        (
            f"twin{i}",
            f"twin{i}",
            shared_lines[: 10 if i < 3 else 8],
            10.0,
            BOUNDARY_TIMESTAMPS[1],
        )
        for i in range(5)
    ]
    orders += rng.choices(orders, k=20) + orders[:1] * 40
    rng.shuffle(orders)
    return orders


def _generate_order_json(rng: random.Random, event_time) -> str:
    timestamp_str = rng.choice(
        [
            event_time.replace(tzinfo=None).isoformat(),
            event_time.isoformat().replace("+00:00", "Z"),
            event_time.astimezone(
                timezone(timedelta(hours=-5, minutes=-30))
            ).isoformat(),
        ]
    )
    order = {
        "order_id": f"o{rng.randrange(160)}",
        "customer_id": _random_customer_id(rng),
        "order_lines": (
            rng.choice(EDGE_CASE_ORDER_LINES)
            if rng.random() < 0.15
            else _generate_order_lines(rng, 0)
        ),
        "amount": rng.choice(
            [_random_amount(rng, 0), _random_amount(rng, 0), 7, -3.5, 0, 9000]
        ),
        "timestamp": timestamp_str,
        "note": rng.choice([None, 'say "hi" \\', True, {"a": [1]}, 1e3]),
    }
    shuffled_fields = rng.sample(list(order.items()), len(order))
    return json.dumps(dict(shuffled_fields), ensure_ascii=rng.random() < 0.5)


def _generate_messages(rng: random.Random) -> list[tuple]:
    delays = [0 * HOUR, MINUTE, HOUR, 2 * HOUR, DAY, -5 * MINUTE, -30 * HOUR, 24 * DAY]

    def generate_arrival_time():
        base_time = rng.choice(ARRIVAL_TIMES + BOUNDARY_TIMESTAMPS[8:-1])
        aligned_time = base_time + rng.randrange(-2, 3) * 30 * MINUTE
        return aligned_time + rng.choice([-1, 0, 0, 1]) * MICROSECOND

    def generate_message():
        arrival_time = generate_arrival_time()
        event_time = (
            arrival_time - rng.choice(delays) + rng.choice([-1, 0, 0, 1]) * MICROSECOND
        )
        return arrival_time, _generate_order_json(rng, event_time).encode()

    malformed_payloads = [text.encode() for text in MALFORMED_JSON] + [
        None,
        payload().replace(b"c1", b"c\xff"),
    ]
    messages = [generate_message() for _ in range(300)] + [
        (generate_arrival_time(), content) for content in malformed_payloads
    ]
    messages.append((BOUNDARY_TIMESTAMPS[-1], b"ping"))
    rng.shuffle(messages)
    return [(i - 5, *message) for i, message in enumerate(messages)]


def _generate_enriched_orders(rng: random.Random) -> list[tuple]:
    rows = []
    for i in range(500):
        amount = (
            4.0 ** rng.randrange(5, 12) if rng.random() < 0.04 else _random_amount(rng)
        )
        event_time = _sometimes_null(rng, _instant(rng))
        order = (
            _sometimes_null(rng, f"s{i % 450}"),
            _random_customer_id(rng),
            amount,
            event_time,
        )
        # The last two industries always occur together, so they tie in every report.
        industries = rng.choice(
            [INDUSTRIES[:1], INDUSTRIES[-2:], rng.sample(INDUSTRIES[:5], 2)]
        )
        rows += [(*order, industry) for industry in industries]
    rows += [("flat", "K7", 0.25, boundary, "Flat") for boundary in BOUNDARY_TIMESTAMPS]
    rows += [
        ("old", "K7", 5.0, BOUNDARY_TIMESTAMPS[4], "Silent"),
        ("loss", "1", -5.0, BOUNDARY_TIMESTAMPS[-2], "Loss"),
    ]
    return rows + rng.choices(rows, k=60)


def _generate_customers(rng: random.Random) -> list[tuple]:
    def generate_industries():
        industries = rng.choices(
            [*INDUSTRIES, "", " ", " Food ", "\tFood"], k=rng.randrange(4)
        )
        return _sometimes_null(rng, ";".join(industries))

    rows = [
        (customer, rng.choice(NAMES), generate_industries())
        for customer in [*CUSTOMERS[:-2], None]
    ]
    rows += [
        ("001", "Acme, Inc.", "Food;Paper"),
        ("blank", None, " ; "),
        ("same", "Same", "Food"),
    ]
    rows += [
        (f"chain{(n + offset) * 7 % 23}", f"Link {n}", None)
        for n in range(20)
        for offset in (0, 1)
    ]
    return rows + rows[:2]


def _customer_csv_lines() -> list[str]:
    return [
        "customer_id,company_name,specialized_industries",
        '"customer_id",company_name,specialized_industries',
        "",
        " ",
        '007,"Acme, ""the"" Inc.", Food ;Paper;;Food',
        "001,One,Food;Paper",
        'K7,"Seven",Ｚinc;𝐙inc;Food',
        "007,,Oil&Gas",
        "007,,Oil&Gas",
        " 007, padded ,",
        '"7","",""',
        '8,"unclosed,Food',
        '8,"closed"late,Food',
        '8,Name,"Food',
        '9,2" pipes,Ｚinc;𝐙inc',
        "10,too few",
        "10,too,many,",
        ",No id,Food",
        '"",No id,Food',
        "#11,back\\slash\\,Food",
        '12,"' + 'long "" name, ' * 3000 + '",Food',
    ]


def _product_csv_lines() -> list[str]:
    prices = [
        "1",
        " 2.50 ",
        '"3.25"',
        "007",
        "",
        "-1",
        "1e3",
        ".5",
        '"1,5"',
        "NaN",
        "4 EUR",
        "٣",
    ]
    lines = [f"P{i},Name {i},{price}" for i, price in enumerate(prices)]
    return lines + [
        "product_id,product_name,price",
        "",
        "P2,Again,9",
        "P2,Broken,x",
        "same,,1.5",
        "unpriced,Gift,2",
        ",No id,1",
        "P13,too few",
        'P13,"unclosed,1',
    ]


def _assign_files_and_line_ids(rng: random.Random, lines: list[str]) -> list[tuple]:
    """Assign lines to two files with interleaved line IDs and return the rows in random order."""
    rows = [
        (i * 3, rng.choice(["b.txt", "a.txt"]), text) for i, text in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))
