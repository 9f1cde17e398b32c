"""Incremental sales aggregates over the order item stream, including corrections.

Each job journals every order line's contribution, so it can be retracted when a later version
supersedes the line. The other inputs are static: they must already be cleaned and must not change
for the lifetime of the job's checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from retailmart import tables
from retailmart.operators.frames import union_all
from retailmart.operators.merge import with_merge_action
from retailmart.plans import cleaning, customer_sales, sales_reports, star
from retailmart.schema import BIGINT, MONEY, MONEY_SUM, STRING, TIMESTAMP, Field, Table
from retailmart.storage.scratch import materialize
from retailmart.storage.versions import Batch
from retailmart.storage.warehouse import Warehouse
from retailmart.streaming.journal import Journal, prune_for_lookup, filter_by_batch_keys
from retailmart.streaming.runner import StreamJob, create_stateful_job

PLACED_ORDERS = Table("live", "placed_orders", tables.ORDERS.pick("order_id"))

CATEGORY_LINES = Table(
    "live",
    "category_lines",
    (
        *tables.ORDER_ITEMS.pick(*tables.ITEM_KEY),
        Field("product_category", STRING),
        *tables.FACT_ORDER_ITEMS.pick("product_price", "freight_value", "total_price"),
    ),
    key=tables.ITEM_KEY,
)

SALES_BY_CATEGORY = Table(
    "live",
    "sales_by_category",
    (
        Field("product_category", STRING),
        Field("order_count", BIGINT),
        Field("product_count", BIGINT),
        Field("product_sales", MONEY_SUM),
        Field("shipping_revenue", MONEY_SUM),
        Field("total_sales", MONEY_SUM),
    ),
)

CUSTOMER_LINES = Table(
    "live",
    "customer_lines",
    (
        *tables.ORDER_ITEMS.pick(*tables.ITEM_KEY),
        *tables.ORDERS.pick("customer_id", "order_purchase_timestamp"),
        Field("product_price", MONEY),
    ),
    key=("customer_id", *tables.ITEM_KEY),
)

CUSTOMER_TOTALS = Table(
    "live",
    "customer_totals",
    (
        Field("customer_id", STRING),
        Field("item_count", BIGINT),
        Field("order_count", BIGINT),
        Field("customer_total_sales", MONEY_SUM),
        Field("highest_price", MONEY),
        Field("last_purchase", TIMESTAMP),
    ),
    key=("customer_id",),
)


def maintain_category_sales(
    warehouse: Warehouse,
    staged_items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
) -> StreamJob:
    """Create a job that keeps ``SALES_BY_CATEGORY`` equal to the batch report over all items."""
    _, *metric_cols = SALES_BY_CATEGORY.columns
    # Persist orders with a matching customer on the first run; restarts reuse the result.
    warehouse.replace(
        PLACED_ORDERS,
        star.join_orders_to_customers(orders, customers),
        Batch("static tables"),
    )
    lookups = {
        "order_id": warehouse.read(PLACED_ORDERS),
        "product_id": products.select("product_id", "product_category_name"),
        "seller_id": sellers.select("seller_id"),
    }

    def process_batch(items_df: DataFrame, batch: Batch) -> None:
        placed_orders_df, *dimensions = (
            prune_for_lookup(df, items_df, key) for key, df in lookups.items()
        )
        enriched_df = sales_reports.with_category(
            star.with_sold_flag(placed_orders_df, items_df, *dimensions)
        )
        # If a line's current version does not count as sold, null out its category and amounts.
        lines_df = enriched_df.withColumns(
            {
                name: when(col("is_sold"), col(name))
                for name in CATEGORY_LINES.attributes
            }
        )
        signed_df = _record_lines_and_get_deltas(
            warehouse, CATEGORY_LINES, items_df, lines_df, batch
        )
        deltas_df = sales_reports.category_totals(signed_df.dropna(), "sign")
        existing_df = warehouse.read_or_empty(SALES_BY_CATEGORY).withColumn(
            "sign", lit(1)
        )
        report_df = (
            deltas_df.unionByName(existing_df)
            .groupBy("product_category")
            .agg(*_signed_sums(metric_cols))
        )
        warehouse.replace(
            SALES_BY_CATEGORY, report_df.filter("product_count > 0"), batch
        )

    deduped_df = cleaning.clean(staged_items, tables.ORDER_ITEMS)
    return create_stateful_job(
        warehouse, SALES_BY_CATEGORY.name, deduped_df, process_batch
    )


def maintain_customer_totals(
    warehouse: Warehouse, staged_items: DataFrame, orders: DataFrame
) -> StreamJob:
    """Create a job that incrementally maintains ``CUSTOMER_TOTALS``.

    A maximum cannot be retracted by subtraction. A customer's totals are recomputed from the full
    history only when the price of their highest-priced line decreases.
    """

    def process_batch(items_df: DataFrame, batch: Batch) -> None:
        lines_df = customer_sales.purchases(
            items_df, prune_for_lookup(orders, items_df, "order_id")
        )
        signed_df = _record_lines_and_get_deltas(
            warehouse, CUSTOMER_LINES, items_df, lines_df, batch
        )
        deltas_df = materialize(customer_sales.customer_totals(signed_df, "sign"))
        existing_df = filter_by_batch_keys(
            warehouse.read_or_empty(CUSTOMER_TOTALS), deltas_df, "customer_id"
        )
        totals_df = materialize(_apply_deltas_to_totals(existing_df, deltas_df))

        stale_df = totals_df.filter("price_fell")
        if not stale_df.isEmpty():
            history_df = Journal(CUSTOMER_LINES).as_of(
                warehouse, batch.number, stale_df, "customer_id"
            )
            valid_df = totals_df.filter("NOT price_fell").drop("price_fell")
            totals_df = valid_df.unionByName(customer_sales.customer_totals(history_df))
        warehouse.upsert(CUSTOMER_TOTALS, with_merge_action(totals_df), batch)

    deduped_df = cleaning.clean(staged_items, tables.ORDER_ITEMS, through="price")
    return create_stateful_job(
        warehouse, CUSTOMER_TOTALS.name, deduped_df, process_batch
    )


def _record_lines_and_get_deltas(
    warehouse: Warehouse,
    table: Table,
    items_df: DataFrame,
    lines_df: DataFrame,
    batch: Batch,
) -> DataFrame:
    """Journal ``lines_df`` and return all lines of the affected orders with a ``sign`` column.

    The sign is -1 for lines before the micro-batch and 1 for lines after it. Retracting and
    re-adding whole orders makes even distinct order counts additive.
    """
    journal = Journal(table)
    before_df = materialize(
        journal.as_of(warehouse, batch.number - 1, items_df, "order_id")
    )
    lines_df = materialize(table.conform(lines_df))
    journal.record(warehouse, lines_df, batch)
    after_df = before_df.join(lines_df, list(table.key), "left_anti").unionByName(
        lines_df
    )
    return before_df.withColumn("sign", lit(-1)).unionByName(
        after_df.withColumn("sign", lit(1))
    )


def _apply_deltas_to_totals(existing_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
    """Return updated customer totals. ``highest_price`` may be stale where ``price_fell``."""
    price = col("highest_price")
    baseline_df = existing_df.withColumns({"sign": lit(1), "stored_price": price})
    max_retracted = F.max(when(col("sign") < 0, price))
    max_added = F.max(when((col("sign") > 0) & isnull("stored_price"), price))
    price_decreased = (max_retracted == F.max("stored_price")) & (
        max_added < max_retracted
    )
    return (
        union_all([baseline_df, deltas_df])
        .groupBy("customer_id")
        .agg(
            *_signed_sums(["item_count", "order_count", "customer_total_sales"]),
            F.max(price).alias("highest_price"),
            F.max("last_purchase").alias("last_purchase"),
            coalesce(price_decreased, lit(False)).alias("price_fell"),
        )
    )


def _signed_sums(metric_cols: Sequence[str]) -> list[Column]:
    return [F.sum(col("sign") * col(name)).alias(name) for name in metric_cols]
