"""Test measures and reports against hand-computed expected results."""

from datetime import date, datetime

import pytest

from retailmart import tables
from retailmart.plans import item_measures, quality, service, star, time_series
from tests.support.compare import values
from tests.support.rows import (
    MAX_AMOUNT,
    make_customer,
    day,
    make_dataframe,
    item,
    order,
    payment,
    make_product,
    seller,
)


@pytest.fixture
def sales_tables(spark):
    """Return a factory for the sales tables, using the default customer, product and seller."""

    def build_tables(items, orders):
        table_rows = items, orders, [make_customer()], [make_product()], [seller()]
        return [
            make_dataframe(spark, *pair)
            for pair in zip(tables.SALES_TABLES, table_rows)
        ]

    return build_tables


def test_payment_count_sums_installments_without_matching_order(spark):
    items_df = make_dataframe(spark, tables.ORDER_ITEMS, [item("o1"), item("unknown")])
    payments_df = make_dataframe(
        spark, tables.ORDER_PAYMENTS, [payment("unknown", 1), payment("unknown", 2)]
    )
    orders_df = make_dataframe(spark, tables.ORDERS, [order()])

    measures_df = item_measures.calculated_items(items_df, orders_df, payments_df)

    assert values(measures_df, "order_id", *measures_df.columns[-4:]) == [
        ("o1", 12, 8, 4, None),
        ("unknown", 12, 8, None, 6),
    ]


def test_out_of_range_check_applies_after_deduplication(spark):
    staged_rows = [
        item("o1", price=MAX_AMOUNT, freight_value=0),
        item("o2", price=MAX_AMOUNT),
        item("o2", shipping_limit_date=day(9)),
        item("o3", price=5 * 10**15, freight_value=-5 * 10**15),
    ]

    out_of_range_df = item_measures.find_out_of_range_items(
        make_dataframe(spark, tables.ORDER_ITEMS, staged_rows)
    )

    assert values(out_of_range_df, "order_id", "total_price", "profit_margin") == [
        ("o3", 0, 10**16)
    ]


def test_calendar_is_uncapped_and_ends_on_estimated_date_of_undelivered_order(spark):
    undelivered = order(
        order_purchase_timestamp=datetime(2000, 12, 31, 23),
        order_delivered_customer_date=None,
    )

    days = values(star.calendar(make_dataframe(spark, tables.ORDERS, [undelivered])))

    assert len(days) == (date(2024, 1, 9) - date(2000, 12, 31)).days + 1
    assert days[0][2:] == (1, "Sunday", 31, 366, 54, 12, "December", 4, 2000, True)
    assert days[-1][:2] == (20240109, date(2024, 1, 9))


def test_item_is_either_sold_or_excluded_with_all_reasons_flagged(sales_tables):
    items = [
        item("o1"),
        item("o2", seller_id="S1"),
        item("o3", product_id="", price=MAX_AMOUNT),
    ]
    input_dfs = sales_tables(items, [order("o1"), order("o2", "stranger")])

    assert values(star.sold_items(*input_dfs), "order_id") == ["o1"]
    assert values(star.find_excluded_items(*input_dfs)) == [
        ("o2", 1, False, True, False, True, False, 12),
        ("o3", 1, True, False, True, False, True, MAX_AMOUNT + 2),
    ]


def test_order_is_open_until_delivered_and_overdue_after_estimated_date(spark):
    late = order(order_estimated_delivery_date=day(2))
    same_day = order("o2", order_delivered_customer_date=day(1, hour=20))
    orders_df = make_dataframe(
        spark, tables.ORDERS, [late, same_day, order("o3", order_status="canceled")]
    )

    daily_counts = values(
        time_series.count_open_orders(orders_df, star.calendar(orders_df))
    )

    assert [counts for _, *counts in daily_counts] == [
        [1, 0],
        [1, 0],
        [1, 1],
        [1, 1],
        [0, 0],
    ]


def test_payment_reconciliation_avoids_join_fan_out(spark):
    items = [item("o1", 1), item("o1", 2), item("o2")]
    payments = [payment("o1", 1), payment("o1", 2), payment("o3")]

    reconciled_df = service.reconcile_payments(
        make_dataframe(spark, tables.ORDER_ITEMS, items),
        make_dataframe(spark, tables.ORDER_PAYMENTS, payments),
    )

    assert values(reconciled_df) == [
        ("o1", 24, 24, 0, "matched"),
        ("o2", 12, None, -12, "no_payments"),
        ("o3", None, 12, 12, "no_items"),
    ]


def test_counts_rows_by_violation_pattern(spark):
    staged_rows = [
        seller("s1"),
        seller("s2"),
        seller("s3"),
        seller("s3", seller_state="long"),
    ]
    staged_rows.append(seller(None, seller_city=None))

    patterns_df = quality.violation_patterns(
        make_dataframe(spark, tables.SELLERS, staged_rows), tables.SELLERS
    )

    assert values(patterns_df) == [
        ((), 2),
        (("missing:seller_id", "missing:seller_city"), 1),
        (("repeated_key",), 1),
        (("too_long:seller_state", "repeated_key"), 1),
    ]
