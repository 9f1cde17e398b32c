"""Test the cleaning rules against hand-computed expected results."""

import pytest

from retailmart import tables
from retailmart.plans import cleaning
from tests.support.compare import assert_same_rows, values
from tests.support.rows import (
    SENTINEL_DATE,
    make_customer,
    day,
    make_dataframe,
    item,
    order,
    payment,
    make_review,
)


@pytest.fixture
def clean(spark):
    return lambda table, *staged_rows: cleaning.clean(
        make_dataframe(spark, table, staged_rows), table
    )


def test_deduplicates_after_filling_defaults_and_drops_conflicting_versions(clean):
    order_with_defaults = order("o1", order_status="unknown", order_approved_at=None)

    cleaned_df = clean(
        tables.ORDERS,
        order("o1", order_status=None, order_approved_at=SENTINEL_DATE),
        order_with_defaults,
        order("o1", customer_id=None),
        order("o2"),
        order("o2", order_status="Delivered"),
        order("o2 "),
    )

    assert_same_rows(cleaned_df, [order_with_defaults, order("o2 ")])


def test_keeps_latest_item_and_breaks_ties_before_filling_null_price(clean):
    cleaned_df = clean(
        tables.ORDER_ITEMS,
        item("o1", product_id="a"),
        item("o1", product_id="b", shipping_limit_date=day(4)),
        item("o2", price=-5, freight_value=1),
        item("o2", price=None, freight_value=9),
        item("o3", product_id="\U0001f600"),
        item("o3", product_id="Ａ"),
    )

    assert values(cleaned_df, "order_id", "product_id", "price", "freight_value") == [
        ("o1", "b", 10, 2),
        ("o2", "p1", 0, 9),
        ("o3", "Ａ", 10, 2),
    ]


def test_payment_deduplication_prefers_negative_value_over_null(clean):
    cleaned_df = clean(
        tables.ORDER_PAYMENTS,
        payment(payment_value=None),
        payment(payment_value=-1, payment_type=None, payment_installments=None),
    )

    assert values(cleaned_df) == [("o1", 1, "unknown", 1, -1)]


def test_blank_comments_become_null_after_review_deduplication(clean):
    latest_fields = {"review_creation_date": day(8), "review_comment_message": "\t"}

    cleaned_df = clean(
        tables.ORDER_REVIEWS,
        make_review(),
        make_review(review_score=None, review_comment_title=" ", **latest_fields),
    )

    assert_same_rows(
        cleaned_df,
        [make_review(review_score=0, review_comment_title=None, **latest_fields)],
    )


def test_prunes_unneeded_columns(spark):
    staged_df = make_dataframe(
        spark,
        tables.ORDER_REVIEWS,
        [make_review(order_id="o2"), make_review(order_id="o1")],
    )

    cleaned_df = cleaning.clean(staged_df, tables.ORDER_REVIEWS, through="order_id")

    assert values(cleaned_df) == [("r1", "o1", day(6))]


def test_row_counts_reconcile_and_quarantined_rows_include_reason(spark):
    valid = make_customer("c1")
    conflicting = make_customer("c2", customer_city=None)
    missing_zip = make_customer("c1", customer_zip_code_prefix=None)
    missing_id_and_zip = make_customer("c1", None, customer_zip_code_prefix=None)
    rows = [
        valid,
        valid,
        missing_zip,
        missing_id_and_zip,
        make_customer("c2"),
        conflicting,
        conflicting,
    ]
    staged_df = make_dataframe(spark, tables.CUSTOMERS, rows)

    assert values(cleaning.row_accounting(staged_df, tables.CUSTOMERS)) == [
        (7, 1, 4, 1, 1)
    ]
    assert_same_rows(
        cleaning.get_quarantined_rows(staged_df, tables.CUSTOMERS),
        [(*missing_zip.values(), "missing_customer_zip_code_prefix")]
        + [(*row.values(), "conflicting_versions") for row in rows[-3:]],
    )
