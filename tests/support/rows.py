"""Factories for valid synthetic rows. Tests override only the columns they exercise."""

from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from retailmart import tables

MAX_AMOUNT = Decimal("9999999999999999.99")
SENTINEL_DATE = datetime(1900, 1, 1)


def day(day_number, hour=12):
    """Return a timestamp on the given day of January 2024, rolling over into later months."""
    return datetime(2024, 1, 1, hour) + timedelta(days=day_number - 1)


def order(order_id="o1", customer_id="c1", **overrides):
    values = (
        order_id,
        customer_id,
        "delivered",
        day(1),
        day(1),
        day(2),
        day(5),
        day(9, hour=0),
    )
    return _make_row(tables.ORDERS, values, overrides)


def make_customer(customer_id="c1", customer_unique_id="b1", **overrides):
    values = customer_id, customer_unique_id, "01234", "Northtown", "AA"
    return _make_row(tables.CUSTOMERS, values, overrides)


def make_product(product_id="p1", product_category_name="toys", **overrides):
    values = product_id, product_category_name, 20, 200, 2, 500, 30, 10, 20
    return _make_row(tables.PRODUCTS, values, overrides)


def seller(seller_id="s1", **overrides):
    return _make_row(tables.SELLERS, (seller_id, "04321", "Southtown", "BB"), overrides)


def item(order_id="o1", order_item_id=1, **overrides):
    return _make_row(
        tables.ORDER_ITEMS,
        (order_id, order_item_id, "p1", "s1", day(3), 10, 2),
        overrides,
    )


def payment(order_id="o1", payment_sequential=1, **overrides):
    return _make_row(
        tables.ORDER_PAYMENTS, (order_id, payment_sequential, "card", 3, 12), overrides
    )


def make_review(review_id="r1", order_id="o1", **overrides):
    values = review_id, order_id, 5, "Good", "Came on time", day(6), day(7)
    return _make_row(tables.ORDER_REVIEWS, values, overrides)


def make_arrow_table(table, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def make_dataframe(spark, table, rows):
    """Create a DataFrame from row dictionaries using the schema of ``table``."""
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def _make_row(table, values, overrides):
    assert set(overrides) <= set(table.columns)
    return dict(zip(table.columns, values, strict=True)) | overrides
