"""Helpers for building handwritten test rows and asserting expected results."""

from __future__ import annotations

from datetime import datetime, timedelta

from tests.support import assert_same_rows

MONDAY = datetime(2024, 1, 1, 12)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)


def order(order_id, delay=timedelta(0), **overrides):
    """Build an order row, paid and for one unit by default, received ``delay`` after it was placed."""
    defaults = {
        "customer_id": order_id,
        "datetime": MONDAY,
        "qty": 1,
        "payment_txn_success": "Y",
    }
    row = {"order_id": order_id, "payment_txn_id": order_id} | defaults | overrides
    return row | {"received_at": row["datetime"] + delay}


def rows_to_dicts(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def assert_rows(df, *expected):
    assert_same_rows(df.collect(), expected)
