"""Test that approximate aggregations stay within their documented error bounds."""

import pytest
from pyspark.sql.functions import col, when

from retailmart.plans.estimates import (
    estimate_best_selling_products,
    estimate_sales_by_state,
)
from retailmart.queries import estimates
from tests.support.compare import run_reference_sql, values


@pytest.fixture(params=["large_sample", "odd", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_state_report_has_exact_sums_and_counts_within_tolerance(spark, data_dir):
    exact_rows = sorted(run_reference_sql(data_dir, "exact_state_counts"))

    report_df = estimates.sales_by_state(spark, data_dir)

    assert values(report_df) == [
        (*sums, approx_count(orders), approx_count(buyers))
        for *sums, orders, buyers in exact_rows
    ]


def test_high_cardinality_sketch_is_within_tolerance_and_independent_of_partitioning(
    spark,
):
    def estimate_counts(num_partitions):
        sales_df = spark.range(0, 300_000, numPartitions=num_partitions).selectExpr(
            "'AA' AS customer_state",
            "1 AS total_price",
            "id AS order_id",
            "id div 3 AS customer_id",
        )
        return values(
            estimate_sales_by_state(sales_df),
            "approx_order_count",
            "approx_customer_count",
        )

    assert (
        estimate_counts(1)
        == estimate_counts(7)
        == [(approx_count(300_000), approx_count(100_000))]
    )


def test_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    days_by_category = dict(run_reference_sql(data_dir, "delivery_days_by_category"))

    report = values(estimates.delivery_percentiles(spark, data_dir))

    assert [row[:2] for row in report] == sorted(
        (category, len(days_by_category[category])) for category in days_by_category
    )
    for category, count, *percentiles in report:
        for quantile, days in zip((0.5, 0.9, 0.99), percentiles):
            assert days in days_by_category[category]
            assert (
                sum(other < days for other in days_by_category[category]) / count
                <= quantile + 0.005
            )
            assert (
                sum(other <= days for other in days_by_category[category]) / count
                >= quantile - 0.005
            )


def test_best_sellers_include_all_frequent_products_and_exclude_rare_ones(
    spark, data_dir
):
    exact_units = dict(run_reference_sql(data_dir, "product_units"))
    total = sum(exact_units.values())

    report = values(estimates.best_selling_products(spark, data_dir))

    assert {product for product, _, _ in report} >= {
        product for product in exact_units if exact_units[product] >= total / 500
    }
    for product, estimated_units, total_units in report:
        assert (
            exact_units[product]
            >= total / 1000
            >= abs(estimated_units - exact_units[product])
        )
        assert total_units == total


def test_best_sellers_exclude_runner_up_when_products_exceed_sketch_capacity(spark):
    row_id = col("id")
    product_id = (
        when(row_id % 500 == 0, -1).when(row_id % 1010 == 1, -2).otherwise(row_id)
    )
    units_df = spark.range(0, 400_000, numPartitions=4)
    items_df = units_df.select(product_id.cast("string").alias("product_id"))

    assert values(estimate_best_selling_products(items_df)) == [
        ("-1", pytest.approx(800, abs=400), 400_000)
    ]


def test_active_buyers_are_deduplicated_across_twelve_month_window(spark, data_dir):
    exact_rows = sorted(run_reference_sql(data_dir, "exact_active_buyers"))

    report_df = estimates.active_buyers(spark, data_dir)

    assert values(report_df) == [
        (*fields, approx_count(monthly), approx_count(yearly))
        for *fields, monthly, yearly in exact_rows
    ]
