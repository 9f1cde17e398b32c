"""Test reports against hand-computed results for a small synthetic marketplace.

=====  ========  ===========  ==========  ========  ==========================================
order  customer  purchased    delivered   estimate  items (product, seller, price; freight 2)
=====  ========  ===========  ==========  ========  ==========================================
o1     c1 (b1)   30 Dec 2023  2 Jan       2 Jan     toys p1 s1 10, toys p1 s1 10, null p3 s2 30
o2     c1 (b1)   1 Jan 2024   9 Jan       5 Jan     toys p2 s1 22
o3     c2 (b1)   1 Jan        31 Dec      3 Jan     "Toys " p4 s2 5
o4     c3 (b2)   8 Jan        never       9 Jan     null p3 s3 100, and one of unknown "P1 "
=====  ========  ===========  ==========  ========  ==========================================

Customers c1 and c2 are in the same city in state AA, and c3 is in BB. Sellers s1 and s2 are
in BB, and s3 is in CC.
"""

from datetime import date

import pytest

from retailmart import tables
from retailmart.queries import analyses, checks, reports
from tests.support.compare import assert_same_rows, values
from tests.support.odd_data import write_extracts
from tests.support.rows import (
    make_customer,
    day,
    item,
    order,
    payment,
    make_product,
    make_review,
    seller,
)


def make_order_with_dates(
    order_id, customer_id, purchase_day, delivery_day, estimated_day
):
    return order(
        order_id,
        customer_id,
        order_purchase_timestamp=day(purchase_day),
        order_approved_at=None,
        order_delivered_carrier_date=day(
            purchase_day, hour=11 if order_id == "o4" else 13
        ),
        order_delivered_customer_date=(
            None if delivery_day is None else day(delivery_day)
        ),
        order_estimated_delivery_date=day(estimated_day, hour=0),
    )


MARKETPLACE = {
    "stg_orders": [
        make_order_with_dates("o1", "c1", -1, 2, 2),
        make_order_with_dates("o2", "c1", 1, 9, 5),
        make_order_with_dates("o3", "c2", 1, 0, 3),
        make_order_with_dates("o4", "c3", 8, None, 9),
    ],
    "stg_customers": [
        make_customer("c1", "b1", customer_city="Évora"),
        make_customer("c2", "b1", customer_city="ÉVORA "),
        make_customer("c3", "b2", customer_state="BB", customer_city=None),
    ],
    "stg_products": [
        make_product("p1"),
        make_product("p2"),
        make_product("p3", None),
        make_product("p4", "Toys "),
    ],
    "stg_sellers": [seller("s1"), seller("s2"), seller("s3", seller_state="CC")],
    "stg_order_items": [
        item("o1", 1),
        item("o1", 2),
        item("o1", 3, product_id="p3", seller_id="s2", price=30),
        item("o2", 1, product_id="p2", price=22),
        item("o3", 1, product_id="p4", seller_id="s2", price=5),
        item("o4", 1, product_id="p3", seller_id="s3", price=100),
        item("o4", 2, product_id="P1 ", seller_id="s3", price=1),
    ],
    "stg_order_payments": [payment("o1", 1), payment("o1", 2, payment_value=44)],
    "stg_order_reviews": [
        make_review("r1", "o1", review_score=4),
        make_review("r2", "o1", review_score=1, review_comment_message=" "),
        make_review("r3", "o2", review_score=2),
        make_review("r4", "o3", review_score=9),
        make_review("r5", "o4", review_score=3),
    ],
}

EXPECTED = {
    reports.sales_by_state: [("AA", 3, 2, 1.5, 87), ("BB", 1, 1, 1.0, 102)],
    reports.sales_by_city_any_case: [
        ("aa", "évora", 2, 3, 2, 87),
        ("bb", "unknown", 1, 1, 1, 102),
    ],
    reports.sales_by_category_any_case: [
        ("toys", 4, 5, 48, 10, 58),
        ("unknown", 2, 2, 130, 4, 134),
    ],
    reports.top_products_per_category: [
        ("toys", "p1", 2, 24, 1),
        ("toys", "p2", 1, 24, 1),
        ("Unknown", "p3", 2, 134, 1),
        ("Toys ", "p4", 1, 7, 1),
    ],
    reports.seller_scorecard: [
        ("s1", "BB", 2, 48, 1, 3, 7 / 3, 1),
        ("s2", "BB", 2, 39, 0, 2, 2.5, 2),
        ("s3", "CC", 1, 102, 0, 1, 3.0, 1),
    ],
    reports.review_scores_by_lateness: [
        ("on_time", 2, 2.5, 0.5, 1),
        ("late_4_7", 1, 2.0, 1.0, 1),
        ("undelivered", 1, 3.0, 0.0, 1),
    ],
    reports.buyer_cohort_retention: [
        (date(2023, 12, 1), 0, 1, 1, 1, 1.0),
        (date(2023, 12, 1), 1, 1, 2, 1, 1.0),
        (date(2024, 1, 1), 0, 1, 1, 1, 1.0),
    ],
    checks.order_timeline: [
        ("o3", "delivered_before_purchase", 1),
        ("o3", "delivered_before_carrier", 1),
        ("o4", "carrier_before_purchase", 0),
    ],
    checks.near_miss_ids: [("order_items.product_id", "P1 ", 1, "p1", 1)],
    analyses.customer_running_sales_top: [
        ("c1", "o1", "p1", 10, 10, 3, 1),
        ("c1", "o1", "p1", 10, 20, 3, 2),
        ("c1", "o1", "p3", 30, 50, 1, 3),
        ("c1", "o2", "p2", 22, 72, 2, 4),
        ("c2", "o3", "p4", 5, 5, 1, 1),
        ("c3", "o4", "p3", 100, 100, 1, 1),
        ("c3", "o4", "P1 ", 1, 101, 2, 2),
    ],
    analyses.category_delivery_top: [
        ("Toys ", "o3", day(1), -1, 1, -1, -1, -1, -1, -1, -1),
        ("toys", "o1", day(-1), 3, 1, 4, 3, 3, 3, 3, 8),
        ("toys", "o1", day(-1), 3, 2, 4, 3, 3, 3, 3, 8),
        ("toys", "o2", day(1), 8, 3, 4, 4, 4, 4, 3, 8),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("marketplace"), MARKETPLACE)


@pytest.mark.parametrize("query", EXPECTED)
def test_report_matches_expected_rows(spark, folder, query):
    assert_same_rows(query(spark, folder), EXPECTED[query])


def test_subtotals_count_distinct_orders_across_categories(spark, folder):
    subtotals = {
        row[:3]: row[3:] for row in reports.sales_subtotals(spark, folder).collect()
    }

    assert len(subtotals) == 1 + (2 + 3 + 2) + (5 + 3 + 4) + 5
    assert subtotals[None, None, None] == (6, 4, 189)
    assert subtotals[2023, None, "AA"] == (3, 1, 56)
    assert subtotals[None, "Unknown", None] == (2, 2, 134)
    assert subtotals[2023, "toys", "AA"] == (2, 1, 24)


def test_rolling_week_spans_year_boundary_and_year_to_date_resets(spark, folder):
    daily_sales = values(reports.daily_sales_calendar(spark, folder).drop("full_date"))

    assert daily_sales[:3] == [
        (20231230, True, 1, 56, 56, 56),
        (20231231, True, 0, 0, 56, 56),
        (20240101, False, 2, 31, 87, 31),
    ]
    assert daily_sales[6:] == [
        (20240105, False, 0, 0, 87, 31),
        (20240106, True, 0, 0, 31, 31),
        (20240107, True, 0, 0, 31, 31),
        (20240108, False, 1, 102, 102, 133),
        (20240109, False, 0, 0, 102, 133),
    ]
