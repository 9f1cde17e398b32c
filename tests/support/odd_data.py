"""Synthetic extracts with frequent data quality issues. Strings are corrupted on purpose."""

import random
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq

from retailmart import tables
from retailmart.schema import INT, MONEY, STRING, TIMESTAMP
from tests.support import rows
from tests.support.rows import MAX_AMOUNT, SENTINEL_DATE, day

EDGE_CASE_VALUES = {
    # The last two strings sort in opposite orders by code point and by UTF-16 code unit.
    STRING: [
        "",
        "  ",
        "\t",
        "unknown",
        "Unknown",
        "é" * 300,
        "Ａ",
        "\U0001f600\U0001f600",
    ],
    INT: [0, 1, 2, -3, 2**31 - 1],
    MONEY: [0, Decimal("-0.01"), 10, MAX_AMOUNT, -MAX_AMOUNT],
    # The second timestamp falls in a DST gap in the test session's time zone.
    TIMESTAMP: [
        day(1, hour=0),
        datetime(2024, 9, 29, 2, 30),
        datetime(2023, 12, 31, 23, 59, 59),
    ],
}

CATEGORIES = ["toys", "Toys ", "tools", "lamps", "rugs", "Unknown", "", None]


def generate_edge_case_extracts(seed=7):
    """Return generated rows keyed by extract name."""
    rng = random.Random(seed)
    extracts = {}
    for table, valid_rows in _generate_valid_rows(rng).items():
        initial_rows, new_rows = (
            valid_rows[: len(valid_rows) * 4 // 5],
            valid_rows[len(valid_rows) * 4 // 5 :],
        )
        resent_rows = [
            _mutate_row(rng, table, row)
            for row in rng.sample(initial_rows, len(initial_rows) // 3)
        ]
        extracts[f"stg_{table.name}"] = _inject_dirty_rows(rng, table, initial_rows)
        extracts[f"next_{table.name}"] = _inject_dirty_rows(
            rng, table, new_rows + resent_rows
        )
    return extracts


def write_extracts(directory, extracts):
    """Write every extract, empty if absent from ``extracts``, and return the directory path."""
    for table in tables.BASE_TABLES:
        for name in (f"stg_{table.name}", f"next_{table.name}"):
            arrow_table = rows.make_arrow_table(table, extracts.get(name, []))
            pq.write_table(arrow_table, directory / f"{name}.parquet")
    return str(directory)


def _generate_valid_rows(rng):
    def sample_skewed_id(prefix, count):
        """Return a random ID, choosing a single hot key about a third of the time."""
        return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(count)}"

    def make_location(prefix):
        city = rng.choice(["Évora", "ÉVORA ", " évora", "Evora", None])
        return {
            f"{prefix}_city": city,
            f"{prefix}_state": rng.choice(["AA", "aa", "BB"]),
        }

    def make_order(order_number):
        purchase_day = rng.choice([1, 1, 2, 30, 60, 364, 366, 370, 400])
        delivered_at = day(purchase_day + rng.randrange(-3, 15), rng.randrange(24))
        return rows.order(
            f"o{order_number}",
            sample_skewed_id("c", 50),
            order_status=rng.choice(
                ["delivered", "delivered", "canceled", "Canceled", None]
            ),
            order_purchase_timestamp=day(purchase_day),
            order_approved_at=rng.choice(
                [day(purchase_day), day(purchase_day, hour=3), SENTINEL_DATE, None]
            ),
            order_delivered_carrier_date=day(purchase_day + rng.randrange(-1, 3)),
            order_delivered_customer_date=rng.choice(
                [delivered_at] * 6 + [SENTINEL_DATE, None]
            ),
            order_estimated_delivery_date=day(
                purchase_day + rng.randrange(-1, 9), hour=0
            ),
        )

    def make_item(order_number, sequence_number):
        return rows.item(
            f"o{order_number}",
            sequence_number,
            product_id=sample_skewed_id("p", 40),
            seller_id=sample_skewed_id("s", 15),
            price=rng.choice([5, 10, 10, Decimal("19.99"), -4, None]),
            freight_value=rng.choice([0, 2, 2, None]),
        )

    def make_payment(order_number, sequence_number):
        value = rng.choice([12, 7, -1, None])
        installments = rng.choice([0, 1, 6, None])
        overrides = {"payment_value": value, "payment_installments": installments}
        return rows.payment(f"o{order_number}", sequence_number, **overrides)

    def generate_per_order(make_row, max_rows):
        return [
            make_row(n, k + 1)
            for n in range(200)
            for k in range(rng.randint(0, max_rows))
        ]

    return {
        tables.ORDERS: [make_order(n) for n in range(200)],
        tables.CUSTOMERS: [
            rows.make_customer(
                f"c{n}", sample_skewed_id("b", 40), **make_location("customer")
            )
            for n in range(50)
        ],
        tables.PRODUCTS: [
            rows.make_product(f"p{n}", rng.choice(CATEGORIES)) for n in range(45)
        ],
        tables.SELLERS: [
            rows.seller(f"s{n}", **make_location("seller")) for n in range(18)
        ],
        tables.ORDER_ITEMS: _shuffled(rng, generate_per_order(make_item, 7)),
        tables.ORDER_PAYMENTS: _shuffled(rng, generate_per_order(make_payment, 3)),
        tables.ORDER_REVIEWS: [
            rows.make_review(
                f"r{n}", sample_skewed_id("o", 200), review_score=rng.randint(0, 6)
            )
            for n in range(150)
        ],
    }


def _inject_dirty_rows(rng, table, valid_rows):
    """Mix in exact and mutated duplicates, skipping the first row so the hot key stays valid."""
    duplicates = rng.choices(
        valid_rows[1:], k=len(valid_rows) // (1 if len(table.key) > 1 else 3)
    )
    return _shuffled(
        rng, valid_rows + [_mutate_row(rng, table, row) for row in duplicates]
    )


def _mutate_row(rng, table, row):
    mutated_row = dict(row)
    for field in rng.sample(table.fields, rng.choice([0, 1, 1, 2])):
        choices = [None, None, *EDGE_CASE_VALUES[field.type]]
        if field.type == STRING and row[field.name]:
            choices += [row[field.name].upper(), row[field.name] + " "]
        mutated_row[field.name] = rng.choice(choices)
    return mutated_row


def _shuffled(rng, items):
    return rng.sample(items, len(items))
