"""Compare SQL-expressible queries with reference SQL on realistic, edge-case and empty extracts."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from retailmart.operators.windows import MIN_HOT_ROWS_SETTING
from retailmart.queries import (
    checks,
    increments,
    item_measures,
    reports,
)
from retailmart.storage.warehouse import SMALL_FILE_SETTING
from tests.support.compare import assert_matches_sql, values

# Force the large-data code paths (shuffle joins and sliced windows) on a few hundred rows.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    MIN_HOT_ROWS_SETTING: "20",
    SMALL_FILE_SETTING: "1",
}


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def run(spark, data_dir, odd_dir):
    """Return a function that runs a query on the extracts in a new Spark session."""

    def run_in_new_session(query):
        session = spark.newSession()
        for name, value in LARGE_DATA_SETTINGS.items() if data_dir == odd_dir else ():
            session.conf.set(name, value)
        return query(session, data_dir)

    return run_in_new_session


def assert_dense_keys(df, key):
    keys = values(df, key)
    assert keys == list(range(1, len(keys) + 1))


def test_calculated_table_contains_storable_items_with_equal_audit_timestamps(
    run, data_dir
):
    result_df = run(item_measures.table)

    without_timestamps_df = result_df.drop("created_at", "updated_at")
    assert_matches_sql(without_timestamps_df, data_dir, "storable_calculated_items")
    assert result_df.filter("(created_at = updated_at) IS NOT TRUE").isEmpty()


def test_incremental_refresh_matches_rebuild_and_timestamps_changed_rows(run, data_dir):
    result_df = run(increments.refresh_calculated_items)

    without_timestamps_df = result_df.drop("created_at", "updated_at")
    assert_matches_sql(without_timestamps_df, data_dir, "merged_calculated_items")
    updated_df = result_df.filter("updated_at > created_at").select(
        "order_id", "order_item_id"
    )
    assert_matches_sql(updated_df, data_dir, "updated_calculated_items")


@pytest.mark.parametrize(
    "query, key, members",
    [
        (increments.upsert_customers, "customer_key", "merged_customers"),
        (increments.upsert_products, "product_key", "merged_product_members"),
    ],
    ids=["customers", "products"],
)
def test_upsert_preserves_surrogate_keys_and_assigns_new_ones_sequentially(
    run, data_dir, query, key, members
):
    dimension_df = run(query)

    assert_matches_sql(dimension_df.drop(key, "previous_key"), data_dir, members)
    assert_dense_keys(dimension_df, key)
    assert_dense_keys(dimension_df.filter("merge_action != 'inserted'"), key)
    for current_key, previous_key, action in values(
        dimension_df, key, "previous_key", "merge_action"
    ):
        assert previous_key == (None if action == "inserted" else current_key)


def test_row_violations_sum_to_per_constraint_totals(run, data_dir):
    patterns_df = run(checks.row_violations)

    totals_df = (
        patterns_df.select(
            "table_name", explode("violations").alias("violation"), "row_count"
        )
        .groupBy("table_name", "violation")
        .agg(F.sum("row_count").alias("row_count"))
    )
    assert_matches_sql(totals_df, data_dir, "violation_totals")


@pytest.mark.parametrize(
    "query, column, descending",
    [
        (reports.sales_by_category, "total_sales", True),
        (reports.category_sales_null_kept, "total_sales", True),
        (reports.sales_by_state, "order_count", True),
        (reports.seller_delivery_performance, "avg_delivery_days", False),
    ],
)
def test_report_is_sorted(spark, odd_dir, query, column, descending):
    sort_values = [row[column] for row in query(spark, odd_dir).collect()]

    assert sort_values == sorted(sort_values, reverse=descending)
