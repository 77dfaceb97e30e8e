"""Small tables of edge cases: nulls, duplicates, ties, hot keys and unusual text.

All names, prices and corrupted lines here are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

NAN, INFINITY = float("nan"), float("inf")

TEXTS = [
    None,
    "",
    " ",
    " padded ",
    'say "hi", twice',
    "back\\slash\\",
    "\\N",
    "two\nlines",
    "crlf\r\nend\r",
    "#first",
    "null",
    "007",
    "Zoë",
    "Zoe\u0308",
    "\U0001f43e",
    "ｚ",
]
SKUS = [
    None,
    "",
    " ",
    "007",
    "7",
    "7 ",
    "a",
    "A",
    *(f"{number:05d}" for number in range(40)),
]
PRICES = [
    None,
    "",
    "$12.99",
    "$1,299.00",
    "-5.00",
    "12,99",
    "5.",
    "$.89",
    ".",
    "N/A",
    "1.5 - 2.5",
]
BREADCRUMBS = [
    None,
    "",
    "Dog > Food",
    "Fish > Food",
    "Dog > Dental Treats",
    "Cat > GAMES",
    "Gift Cards",
    "Fish > Filters",
    "Dog > Grooming",
    "Farm Animal > Fencing",
    "Farm  Animal",
    "Cat > Seafood",
    "dog_food",
    "éfood",
    "Bird Cages > Feeders",
    "Reptile > Health > Pills",
]
KEYWORDS = [
    None,
    "",
    "wool",
    "WOOL",
    "wool ball",
    "3.5 lb",
    "(2 pack)",
    ".*",
    "vita+",
    "crème",
]
NAME_PARTS = [
    "Wool",
    "ball",
    "3x5 lb",
    "3.5 lb",
    "(2 pack)",
    "x(2 pack)",
    "Vita+",
    "CRÈME",
    ".*",
]
COUNTRIES = [
    "USA",
    "USA",
    "usa",
    "Canada",
    "CANADA",
    "Mexico",
    " Mexico",
    "Australia",
    "",
    None,
]
CITIES = [
    None,
    "",
    "Alder",
    "Alder",
    "alder",
    "Birch ",
    "Birch",
    "Cèdre",
    'Elm, "Old" Town',
]
CATEGORIES = ["food", "food", "toys", "fish", "Food", "unknown", "", None]
PAYMENT_METHODS = ["Card", "Card", "UPI", "Wallet", "card", ""]
REASONS = ["", "", None, "Insufficient Funds", "Transaction Timedout", "Other"]
TIMESTAMPS = [
    datetime(2022, 1, 1),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 9, 30, 23, 59, 59, 999999),
    datetime(2023, 10, 1),
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 2, 29, 18),
    datetime(2024, 11, 5),
    datetime(2024, 11, 5, 0, 0, 0, 1),
    datetime(2024, 12, 31),
]

VALID_ORDER_LINE = '1,007,"Li, A",Alder,USA,2,"8"" bed",beds,4.5,2023-03-12T02:30:00.120,3,UPI,s,4,Y,""'
FIELD_REPLACEMENTS = [
    ("1,007", '"1",'),
    ("1,007", "+1,007"),
    ("1,007", ",007"),
    ("1,007", "9" * 18 + ",007"),
    ("1,007", "1" * 19 + ",007"),
    ("1,007", "１,007"),
    ("Alder", "Al\\der\\"),
    ("Alder", 'Al"der'),
    ("Alder", '"Al"der'),
    ("Alder", ' "Alder"'),
    ("Alder", '"Al\nder"'),
    ("Alder", '""""'),
    ("Alder", "Al,der"),
    ("Alder", '"' + '""x,' * 5000 + '"'),
    ("4.5", ""),
    ("4.5", '""'),
    ("4.5", "4."),
    ("4.5", "4e2"),
    ("4.5", "4.5\n"),
    ("2023-", "0000-"),
    ("2023-", "1500-"),
    ("03-12T", "02-29T"),
    ("T02:30:00", "T24:00:00"),
    ("T02:30:00", "T23:59:60"),
    (".120", ".12"),
    (".120", ".120Z"),
    (',Y,""', ",Y,"),
    (',Y,""', ",Y"),
    (',Y,""', ',Y,"",'),
    (',Y,""', ',Y,"","'),
    (',Y,""', ',Y,"'),
]


def make_edge_case_rows(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case rows for each shop table, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice
    customer_ids = [-(2**63), 2**63 - 1, *range(60)]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return (
            rng.sample(rows, len(rows))
            + rows[: len(rows) // 10]
            + [rows[-1]] * (len(rows) // 4)
        )

    def make_product_name() -> str | None:
        return pick(
            [
                pick(TEXTS),
                *[pick([" ", "  ", "\t"]).join(rng.sample(NAME_PARTS, 2))] * 4,
            ]
        )

    def make_city(**overrides: object) -> dict:
        population = pick(
            [None, 0, -4, 5, 5, 900, 2**31 - 1, 2**31, rng.randrange(10**6)]
        )
        return {
            "city_ascii": pick(CITIES),
            "lat": 1.5,
            "population": population,
            **overrides,
        }

    def make_order() -> dict:
        days = pick([0, 0, 0, 14, 28, 42, 3, rng.randrange(-300, 0)])
        ordered_at = pick(TIMESTAMPS) + timedelta(days=days)
        return {
            "product_id": pick(["00001", pick(SKUS), pick([*SKUS[:12], "delisted"])]),
            "customer_name": pick(TEXTS),
            "city": pick([*CITIES, "Nowhere"]),
            "country": pick(COUNTRIES),
            "customer_id": pick([7, 7, pick(customer_ids), pick([*customer_ids, 99])]),
            "product_name": pick(TEXTS),
            "product_category": pick(CATEGORIES),
            "price": pick(
                [None, 0.0, -3.0, NAN, INFINITY, 0.05, 900.0, *[rng.uniform(5, 9)] * 9]
            ),
            "datetime": ordered_at,
            "qty": pick([0, 1, 2, 3, 4, 5, 6, 99]),
            "payment_type": pick([*PAYMENT_METHODS, None]),
            "ecommerce_website_name": "shop.example.com",
            "payment_txn_id": rng.randrange(2000),
            "payment_txn_success": pick("YYYNNy"),
            "failure_reason": pick(REASONS),
        }

    deliveries = {}
    for order_id in range(2**40, 2**40 + 600):
        version = make_order()
        for _ in range(150 if order_id == 2**40 else pick([1, 1, 1, 2, 4])):
            hours = pick([0, 24, 24 + 1e-9, rng.uniform(0, 24), rng.uniform(0, 900)])
            delay = timedelta(hours=hours)
            delivery_key = {
                "order_id": order_id,
                "received_at": version["datetime"] + delay,
            }
            deliveries[tuple(delivery_key.values())] = version | delivery_key
            version = version | dict(
                rng.sample(sorted(make_order().items()), pick([0, 1, 5]))
            )

    lines = [None, "", " ", "order_id,x", VALID_ORDER_LINE, VALID_ORDER_LINE]
    lines += [VALID_ORDER_LINE.replace(old, new) for old, new in FIELD_REPLACEMENTS]
    listings = [
        {
            "sku": pick(SKUS),
            "name": make_product_name(),
            "price": pick(PRICES),
            "breadcrumb": pick(BREADCRUMBS),
            "brand": pick(TEXTS),
            "description": pick([*TEXTS, "long " * 9000]),
            "scraped_at": datetime(2024, 12, pick([1, 9, 10, 20])),
        }
        for _ in range(110)
    ]
    postal_codes = [None, "", "M5V", "m5v", "H2X M5V", " K1A", "N"]
    float_populations = [
        None,
        NAN,
        INFINITY,
        -0.9,
        7.9,
        7.1,
        2147483647.5,
        2147483648.0,
    ]
    return {
        "product_scrape": add_duplicates(listings),
        "us_cities": add_duplicates(
            [make_city(state_name="North") for _ in range(1150)]
        ),
        "canada_cities": add_duplicates(
            [
                make_city(postal=pick(postal_codes), population=pick(float_populations))
                for _ in range(120)
            ]
        ),
        "world_cities": add_duplicates(
            [make_city(country=pick(COUNTRIES)) for _ in range(900)]
        ),
        "customer_names": add_duplicates(
            [{"customer_name": pick(TEXTS)} for _ in range(200)]
        ),
        "keyword_rules": add_duplicates(
            [
                {"priority": pick([1, 2]), "label": pick("abZ"), "keyword": k}
                for k in KEYWORDS * 2
            ]
        ),
        "shoppers": [
            make_order() | {"customer_id": customer_id} for customer_id in customer_ids
        ],
        "product_picks": [
            make_order() | {"pick_id": pick_id} for pick_id in range(-5, 200)
        ],
        "base_orders": [
            make_order()
            | {
                "payment_txn_id": txn_id,
                "price": pick(PRICES),
                "payment_type": pick(PAYMENT_METHODS),
            }
            for txn_id in rng.sample(range(-(2**40), 2**40), 300)
        ],
        "order_log": add_duplicates(list(deliveries.values())),
        "export_lines": [
            {"line_id": line_id, "file_name": "a.csv", "raw_line": line}
            for line_id, line in enumerate(lines)
        ],
    }
