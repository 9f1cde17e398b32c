"""Test physical plan properties that only matter at scale."""

import re

import pytest

from retailmart.queries import checks, cleaning, estimates, item_measures, reports


@pytest.fixture
def plan_of(spark, sample_dir, configure, capsys):
    """Return a function that captures a query's physical plan with auto-broadcast disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def explain_query(query):
        query(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def get_scan_pushdown(plan, extract):
    """Return the pushed filters and the columns read by the first scan of an extract."""
    match = re.search(
        rf"{extract}\.parquet\]\nPushedFilters: (.*)\nReadSchema: struct(.*)", plan
    )
    return match[1], re.findall(r"(\w+):", match[2])


@pytest.mark.parametrize(
    "query",
    [
        checks.fact_reconciliation,
        checks.foreign_keys,
        checks.near_miss_ids,
        checks.row_violations,
        checks.unique_keys,
        cleaning.row_accounting,
        item_measures.view,
        reports.order_payment_reconciliation,
        reports.review_scores_by_lateness,
        reports.sales_by_category,
        reports.sales_by_city_any_case,
        reports.sales_by_state,
        reports.sales_subtotals,
        reports.seller_delivery_performance,
    ],
)
def test_plan_avoids_memory_intensive_and_skew_prone_operators(plan_of, query):
    assert not re.search("Broadcast|Cartesian|Window|collect_|Python", plan_of(query))


def test_cleaning_filters_are_pushed_down_and_unused_columns_are_pruned(plan_of):
    filters, columns = get_scan_pushdown(
        plan_of(estimates.best_selling_products), "stg_order_items"
    )

    assert "IsNotNull(shipping_limit_date)" in filters
    assert "product_id" in columns and not {"price", "freight_value"} & set(columns)


def test_top_products_apply_partial_rank_limit_before_shuffle(plan_of):
    assert re.search(
        r"rank\(.*\), 10, Partial", plan_of(reports.top_products_per_category)
    )
