"""Daily order counts and per-order payment totals, computed from the raw streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct, when

from retailmart import tables
from retailmart.functions.numbers import money_sum, or_zero
from retailmart.operators.dedup import preference
from retailmart.operators.frames import union_all
from retailmart.operators.merge import with_merge_action
from retailmart.plans.cleaning import RULES
from retailmart.plans.star import purchase_day
from retailmart.schema import (
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    MONEY,
    MONEY_SUM,
    STRING,
    TIMESTAMP,
    Field,
    Table,
)
from retailmart.storage.versions import Batch
from retailmart.storage.warehouse import Warehouse
from retailmart.streaming.journal import Journal
from retailmart.streaming.runner import StreamJob, create_stateful_job

DAILY_ORDERS = Table(
    "live",
    "daily_orders",
    (
        Field("purchase_date", DATE),
        Field("row_count", BIGINT),
        Field("order_count", BIGINT),
        Field("first_purchase", TIMESTAMP),
        Field("last_purchase", TIMESTAMP),
    ),
)

# One row per order and one per payment. Quarantined orders have a null customer_id.
ORDER_LEDGER = Table(
    "live",
    "order_ledger",
    (
        Field("order_id", STRING),
        Field("is_payment", BOOLEAN),
        Field("payment_sequential", INT),
        Field("customer_id", STRING),
        Field("payment_installments", INT),
        Field("payment_value", MONEY),
    ),
    key=("order_id", "is_payment", "payment_sequential"),
)

PAID_ORDERS = Table(
    "live",
    "paid_orders",
    (
        *tables.ORDERS.pick("order_id", "customer_id"),
        Field("payment_rows", BIGINT),
        Field("paid_total", MONEY_SUM),
        Field("payment_count", BIGINT),
    ),
    key=("order_id",),
)


def maintain_daily_orders(warehouse: Warehouse, staged_orders: DataFrame) -> StreamJob:
    """Create a job that maintains ``DAILY_ORDERS``: raw rows and distinct orders per purchase day.

    The state store counts rows per order and day. An order is new for a day if all its rows so far
    arrived in this micro-batch. Unlike dropping duplicates, counting partially aggregates heavily
    duplicated input before the shuffle.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        deltas_df = batch_df.groupBy("purchase_date", "order_id").agg(
            count("moment").alias("row_count"),
            (count("moment") == F.max("copies_so_far"))
            .cast(BIGINT)
            .alias("order_count"),
            F.min("moment").alias("first_purchase"),
            F.max("moment").alias("last_purchase"),
        )
        daily_df = (
            deltas_df.drop("order_id")
            .unionByName(warehouse.read_or_empty(DAILY_ORDERS))
            .groupBy("purchase_date")
            .agg(
                F.sum("row_count").alias("row_count"),
                F.sum("order_count").alias("order_count"),
                F.min("first_purchase").alias("first_purchase"),
                F.max("last_purchase").alias("last_purchase"),
            )
        )
        warehouse.replace(DAILY_ORDERS, daily_df, batch)

    events_df = staged_orders.select(
        purchase_day().alias("purchase_date"),
        "order_id",
        col("order_purchase_timestamp").alias("moment"),
    ).dropna()
    counts_df = events_df.groupBy("purchase_date", "order_id").agg(
        count("*").alias("copies_so_far")
    )
    return create_stateful_job(
        warehouse, DAILY_ORDERS.name, union_all([events_df, counts_df]), process_batch
    )


def maintain_paid_orders(
    warehouse: Warehouse, staged_orders: DataFrame, staged_payments: DataFrame
) -> StreamJob:
    """Create a job that maintains ``PAID_ORDERS``, whether orders or payments arrive first.

    A stream-stream join cannot retract a superseded payment or a quarantined order. Instead, both
    streams feed one ledger, and the orders affected by each micro-batch are re-aggregated.
    """
    ledger = Journal(ORDER_LEDGER)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        ledger.record(warehouse, batch_df, batch)
        installments = when(col("is_payment"), col("payment_installments"))
        orders_df = (
            ledger.as_of(warehouse, batch.number, batch_df, "order_id")
            .groupBy("order_id")
            .agg(
                F.max("customer_id").alias("customer_id"),
                count_if("is_payment").alias("payment_rows"),
                or_zero(money_sum("payment_value")).alias("paid_total"),
                F.sum(installments).alias("payment_count"),
            )
        )
        warehouse.upsert(
            PAID_ORDERS, with_merge_action(orders_df, delete_when=isnull("customer_id"))
        )

    entries_df = _build_ledger_entries(staged_orders, staged_payments)
    return create_stateful_job(warehouse, PAID_ORDERS.name, entries_df, process_batch)


def _build_ledger_entries(
    staged_orders: DataFrame, staged_payments: DataFrame
) -> DataFrame:
    """Clean orders and payments in a single aggregation, since update mode allows only one."""
    order_rule = RULES[tables.ORDERS]
    payment_rule = RULES[tables.ORDER_PAYMENTS]
    orders_df = order_rule.fill(staged_orders.filter(order_rule.eligible)).select(
        "order_id",
        lit(False).alias("is_payment"),
        lit(0).alias("payment_sequential"),
        struct(tables.ORDERS.attributes).alias("placed"),
    )
    sort_key = preference(payment_rule.table, payment_rule.highest)
    payments_df = staged_payments.filter(payment_rule.eligible).select(
        "order_id",
        lit(True).alias("is_payment"),
        "payment_sequential",
        sort_key.alias("payment"),
    )
    unique_order = when(F.min("placed") == F.max("placed"), F.min("placed"))
    entries_df = (
        union_all([orders_df, payments_df])
        .groupBy(*ORDER_LEDGER.key)
        .agg(
            unique_order["customer_id"].alias("customer_id"),
            F.min("payment").alias("best"),
        )
    )
    payment_cols = "best.payment_installments", "best.payment_value"
    return payment_rule.fill(
        entries_df.select(*ORDER_LEDGER.key, "customer_id", *payment_cols)
    )
