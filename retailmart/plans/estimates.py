"""Sketch-based reports for data too large to count exactly. Counting does not shuffle ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    col,
    count,
    explode,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
)

from retailmart.functions.numbers import money_sum
from retailmart.functions.sketches import (
    sketch_union_agg,
    estimate_distinct_count,
    sketch_agg,
)
from retailmart.plans.category_delivery import CATEGORY, DAYS, delivered_items
from retailmart.plans.time_series import count_monthly_buyer_orders

DELIVERY_PERCENTILES = (50, 90, 99)
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000

# A product is a heavy hitter if it has at least 1 / HEAVY_HITTER_DIVISOR of all units.
HEAVY_HITTER_DIVISOR = 750
# With this many counters, the estimation error is below 1/4,000 of all units.
MAX_TRACKED_PRODUCTS = 10_000
# Per-task sketches are first merged into this many groups so that no task has to read them all.
SKETCH_MERGE_TASKS = 256


def estimate_sales_by_state(sold_items: DataFrame) -> DataFrame:
    """Return exact items and sales, and approximate orders and accounts, per customer state."""
    return sold_items.groupBy("customer_state").agg(
        count("*").alias("item_count"),
        money_sum("total_price").alias("total_sales"),
        estimate_distinct_count(sketch_agg("order_id")).alias("approx_order_count"),
        estimate_distinct_count(sketch_agg("customer_id")).alias(
            "approx_customer_count"
        ),
    )


def estimate_delivery_percentiles(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of delivery days per category."""
    quantiles = [percent / 100 for percent in DELIVERY_PERCENTILES]
    estimates = percentile_approx(DAYS, quantiles, PERCENTILE_ACCURACY)
    return (
        delivered_items(items, orders, products)
        .groupBy(CATEGORY)
        .agg(
            count("*").alias("delivery_count"),
            *(
                estimates[i].alias(f"p{p}_days")
                for i, p in enumerate(DELIVERY_PERCENTILES)
            ),
        )
    )


def estimate_best_selling_products(items: DataFrame) -> DataFrame:
    """Return the heavy-hitter products with their estimated unit counts.

    Given the error bound, every product with at least 1/500 of units is found, none below 1/1,000.
    """
    max_tracked = lit(MAX_TRACKED_PRODUCTS)
    sketch = call_function("approx_top_k_accumulate", "product_id", max_tracked)
    merged_sketch = call_function("approx_top_k_combine", "sketch", max_tracked)
    # Fewer than this many products can reach the heavy-hitter threshold.
    top_k = call_function(
        "approx_top_k_estimate", "sketch", lit(2 * HEAVY_HITTER_DIVISOR)
    )
    return (
        items.withColumn("combiner", spark_partition_id() % SKETCH_MERGE_TASKS)
        .groupBy("combiner")
        .agg(sketch.alias("sketch"), count("*").alias("units"))
        # Group by a constant: on empty input, a global aggregate would fail merging zero sketches.
        .groupBy(lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("units").alias("total_units"))
        .select(inline(top_k).alias("product_id", "approx_units"), "total_units")
        .filter(col("approx_units") * HEAVY_HITTER_DIVISOR >= col("total_units"))
    )


def build_monthly_buyer_sketches(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the order count and a sketch of distinct buyers per purchase month."""
    return (
        count_monthly_buyer_orders(orders, customers)
        .groupBy("purchase_month")
        .agg(
            F.sum("orders").alias("order_count"),
            sketch_agg("customer_unique_id").alias("buyers"),
        )
    )


def estimate_active_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and trailing 12-month buyers from :func:`build_monthly_buyer_sketches`."""
    is_same_month = col("age") == 0
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(11))))
        .groupBy(add_months("purchase_month", "age").alias("purchase_month"))
        .agg(
            F.sum(when(is_same_month, col("order_count"))).alias("order_count"),
            estimate_distinct_count(
                sketch_union_agg(when(is_same_month, col("buyers")))
            ).alias("approx_buyers"),
            estimate_distinct_count(sketch_union_agg("buyers")).alias(
                "approx_buyers_12_months"
            ),
        )
        .filter("order_count > 0")
    )
