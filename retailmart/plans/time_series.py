"""Time series reports. Window functions run over daily or monthly aggregates, never raw orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from retailmart.functions.dates import month_start, months_between
from retailmart.functions.numbers import money_sum, or_zero
from retailmart.plans.star import purchase_day
from retailmart.schema import MONEY_SUM


def compute_daily_sales(sold_items: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute orders and sales per ``calendar`` day, with rolling 7-day and year-to-date sales."""
    daily_totals = sold_items.groupBy(purchase_day().alias("day")).agg(
        count_distinct("order_id").alias("orders"),
        money_sum("total_price").alias("sales"),
    )
    # Each day's sales contribute to the rolling 7-day total of that day and the next six.
    is_same_day = col("age") == 0
    rolling_totals = (
        daily_totals.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("day", "age").alias("full_date"))
        .agg(
            F.sum(when(is_same_day, col("orders"))).alias("orders"),
            F.sum(when(is_same_day, col("sales"))).alias("sales"),
            F.sum("sales").alias("week"),
        )
    )
    ytd_sales = F.sum("sales").over(Window.partitionBy("year").orderBy("full_date"))
    return calendar.join(rolling_totals, "full_date", "left").select(
        "date_key",
        "full_date",
        "is_weekend",
        or_zero("orders").alias("order_count"),
        or_zero("sales").cast(MONEY_SUM).alias("total_sales"),
        or_zero("week").cast(MONEY_SUM).alias("sales_7_days"),
        or_zero(ytd_sales).cast(MONEY_SUM).alias("sales_year_to_date"),
    )


def count_open_orders(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count open and overdue orders per ``calendar`` day, excluding canceled orders.

    Each order emits +1 on the day it becomes open or overdue and -1 on the day it is delivered.
    The counts are running sums of these deltas, so cost is independent of how long orders stay open.
    """
    delivery_day = to_date("order_delivered_customer_date")
    overdue_day = greatest(purchase_day(), date_add("order_estimated_delivery_date", 1))

    def build_deltas(state: str, start_day: Column) -> list[Column]:
        increment = when(delivery_day <= start_day, 0).otherwise(1)
        return [
            struct(
                lit(state).alias("state"), day.alias("full_date"), delta.alias("step")
            )
            for day, delta in ((start_day, increment), (delivery_day, -increment))
        ]

    def sum_deltas(state: str) -> Column:
        return F.sum(when(col("state") == state, col("step"))).alias(state)

    daily_deltas = (
        orders.filter(col("order_status") != "canceled")
        .select(
            inline(
                array(
                    *build_deltas("open", purchase_day()),
                    *build_deltas("overdue", overdue_day),
                )
            )
        )
        .groupBy("full_date")
        .agg(sum_deltas("open"), sum_deltas("overdue"))
    )
    # An unpartitioned window is safe here: it sees one row per day regardless of order volume.
    running_window = Window.orderBy("full_date")
    return calendar.join(daily_deltas, "full_date", "left").select(
        "full_date",
        or_zero(F.sum("open").over(running_window)).alias("open_orders"),
        or_zero(F.sum("overdue").over(running_window)).alias("overdue_orders"),
    )


def count_monthly_buyer_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count ``orders`` per known customer account and purchase month, labeled with the buyer ID."""
    return (
        orders.groupBy(
            "customer_id",
            month_start("order_purchase_timestamp").alias("purchase_month"),
        )
        .agg(count("*").alias("orders"))
        .join(customers, "customer_id")
        .select("customer_unique_id", "purchase_month", "orders")
    )


def compute_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly buyer retention for cohorts defined by first-purchase month."""
    first_month = F.min("purchase_month").over(Window.partitionBy("customer_unique_id"))
    months_since = months_between("cohort_month", "purchase_month").alias(
        "months_since"
    )
    # Every buyer is active in the cohort's first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_buyers").over(Window.partitionBy("cohort_month"))
    return (
        count_monthly_buyer_orders(orders, customers)
        .groupBy("customer_unique_id", "purchase_month")
        .agg(F.sum("orders").alias("orders"))
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_buyers"), F.sum("orders").alias("order_count"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_buyers") / col("cohort_size"))
    )
