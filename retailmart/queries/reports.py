"""Sales, delivery and buyer reports.

No report exposes a surrogate key, so each can run as a single plan over the extracts without
materializing the star schema. :func:`publish` does materialize it to write the three standard reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailmart import tables
from retailmart.jobs import reports, star_schema
from retailmart.plans import cleaning, sales_reports, service, star, time_series
from retailmart.queries.common import open_warehouse
from retailmart.sources.extracts import Extracts


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, items, product sales, shipping revenue and total sales by category."""
    return sales_reports.by_category(Extracts(spark, data_dir).sold_items())


def sales_by_category_any_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category report using a case-insensitive collation.

    Case and trailing spaces are ignored throughout: in cleaning, IDs and category names.
    """
    staged = Extracts(spark, data_dir).staging(*tables.SALES_TABLES)
    base_dfs = (
        cleaning.clean(cleaning.with_case_insensitive_text(df, t), t)
        for t, df in staged.items()
    )
    return sales_reports.by_category_any_case(star.sold_items(*base_dfs))


def category_sales_null_kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales by category, keeping uncategorized products as a separate null group."""
    return sales_reports.by_category_name(Extracts(spark, data_dir).sold_items())


def seller_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average, min and max delivery time per seller with at least five delivered orders."""
    extracts = Extracts(spark, data_dir)
    return sales_reports.seller_delivery(
        extracts.sold_items(), extracts.clean(tables.SELLERS)
    )


def sales_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, customers, orders per customer and total sales by customer state."""
    return sales_reports.by_state(Extracts(spark, data_dir).sold_items())


def sales_by_city_any_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by city, ignoring case and trailing spaces in city names."""
    return sales_reports.by_city_any_case(Extracts(spark, data_dir).sold_items())


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by year, category and state, with all subtotals and the grand total."""
    return sales_reports.subtotals(Extracts(spark, data_dir).sold_items())


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products in each category, including ties."""
    return sales_reports.top_products(Extracts(spark, data_dir).sold_items())


def daily_sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, rolling 7-day and year-to-date sales, including days with no sales."""
    extracts = Extracts(spark, data_dir)
    calendar = star.calendar(extracts.clean(tables.ORDERS))
    return time_series.compute_daily_sales(extracts.sold_items(), calendar)


def open_orders_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders awaiting delivery on each calendar day, and how many are overdue."""
    orders = Extracts(spark, data_dir).clean(tables.ORDERS)
    return time_series.count_open_orders(orders, star.calendar(orders))


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly buyer retention for cohorts defined by first-purchase month."""
    read_clean = Extracts(spark, data_dir).clean
    return time_series.compute_cohort_retention(
        read_clean(tables.ORDERS), read_clean(tables.CUSTOMERS)
    )


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's item total against its payments."""
    read_clean = Extracts(spark, data_dir).clean
    return service.reconcile_payments(
        read_clean(tables.ORDER_ITEMS), read_clean(tables.ORDER_PAYMENTS)
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's sales, late orders, review score and sales rank within their state."""
    extracts = Extracts(spark, data_dir)
    reviews = extracts.clean(tables.ORDER_REVIEWS, through="review_score")
    return service.build_seller_scorecard(extracts.sold_items(), reviews)


def review_scores_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by delay relative to the estimated delivery date."""
    read_clean = Extracts(spark, data_dir).clean
    return service.aggregate_scores_by_lateness(
        read_clean(tables.ORDER_REVIEWS), read_clean(tables.ORDERS)
    )


def publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the category, seller and state reports, and return control totals to reconcile them."""
    warehouse = open_warehouse(spark, output_dir)
    star_schema.build(warehouse, Extracts(spark, data_dir).clean_once(tables.ORDERS))
    reports.publish(warehouse)
    return reports.control_totals(warehouse)
