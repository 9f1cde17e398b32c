"""Streaming job tests with hand-computed results. Jobs are stopped and restarted between batches."""

import os
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from retailmart import tables
from retailmart.sources.feeds import FEEDS
from retailmart.sources.loader import Loader
from retailmart.storage.warehouse import SMALL_FILE_SETTING, Warehouse
from retailmart.streaming import base_tables, journal, landing, orders, sales
from retailmart.streaming.runner import read_staged_stream
from tests.support import rows
from tests.support.compare import assert_same_rows, values
from tests.support.deliveries import format_as_csv, write_files
from tests.support.rows import day, make_dataframe, item, order, payment
from tests.support.shuffles import measure_shuffle_rows


class Inbox:
    """A directory-backed streaming source for one table's staged rows."""

    def __init__(self, spark, parent_dir, table):
        self.folder = parent_dir / table.name
        self.table = table
        self.folder.mkdir()
        self.stream = read_staged_stream(spark, str(self.folder), table)

    def send(self, *staged_rows):
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            rows.make_arrow_table(self.table, staged_rows),
            self.folder / f"{file_index}.parquet",
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda table: Inbox(spark, tmp_path, table)


def crash_after_writing(job):
    """Fail the job after it writes its micro-batch but before Spark commits the checkpoint."""

    def apply_then_fail(updates, batch):
        job.apply(updates, batch)
        raise RuntimeError("stopped by the test")

    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        replace(job, apply=apply_then_fail).catch_up()


def test_conflicting_version_permanently_quarantines_order(warehouse, inbox):
    orders_inbox = inbox(tables.ORDERS)
    conflicting_order = order("o1", order_status="returned")
    job = base_tables.maintain_base_table(warehouse, tables.ORDERS, orders_inbox.stream)

    orders_inbox.send(order("o1"), order("o2", order_status=None), order("o3", None))
    job.catch_up()
    assert values(warehouse.read(tables.ORDERS), "order_id") == ["o1", "o2"]

    orders_inbox.send(conflicting_order, order("o2", order_status="unknown"))
    crash_after_writing(job)
    orders_inbox.send(order("o1"))
    job.catch_up()

    assert_same_rows(
        warehouse.read(tables.ORDERS), [order("o2", order_status="unknown")]
    )
    quarantined_df = warehouse.read(tables.quarantine_table(tables.ORDERS)).drop(
        "quarantine_reason"
    )
    assert_same_rows(quarantined_df, [order("o1"), conflicting_order, order("o1")])


def test_keeps_latest_version_with_out_of_order_rows_and_nulls(warehouse, inbox):
    items_inbox = inbox(tables.ORDER_ITEMS)
    job = base_tables.maintain_base_table(
        warehouse, tables.ORDER_ITEMS, items_inbox.stream
    )

    items_inbox.send(
        item("o1", price=None), item("o2", shipping_limit_date=day(9)), item("o3")
    )
    job.catch_up()
    items_inbox.send(
        item("o1", price=-1), item("o2", price=1), item("o3", price=1), item("o4", None)
    )
    job.catch_up()

    prices = values(warehouse.read(tables.ORDER_ITEMS), "order_id", "price")
    assert prices == [("o1", 0), ("o2", 10), ("o3", 1)]
    assert values(
        warehouse.read(tables.quarantine_table(tables.ORDER_ITEMS)), "order_id"
    ) == ["o4"]


def test_daily_orders_counts_distinct_orders_and_groups_late_rows_by_event_date(
    warehouse, inbox
):
    orders_inbox = inbox(tables.ORDERS)
    job = orders.maintain_daily_orders(warehouse, orders_inbox.stream)

    future_order = order("o2", order_purchase_timestamp=day(999))
    orders_inbox.send(order("o1"), order("o1"), order(None), future_order)
    job.catch_up()
    orders_inbox.send(
        order("o1", order_purchase_timestamp=day(1, hour=23)), order("o2")
    )
    crash_after_writing(job)
    job.catch_up()

    assert values(warehouse.read(orders.DAILY_ORDERS)) == [
        (date(2024, 1, 1), 4, 2, day(1), day(1, hour=23)),
        (day(999).date(), 1, 1, day(999), day(999)),
    ]


def test_paid_orders_joins_early_and_late_payments_and_drops_conflicting_orders(
    warehouse, inbox
):
    orders_inbox = inbox(tables.ORDERS)
    payments_inbox = inbox(tables.ORDER_PAYMENTS)
    job = orders.maintain_paid_orders(
        warehouse, orders_inbox.stream, payments_inbox.stream
    )

    payments_inbox.send(payment("o1"), payment("o2"), payment("never"))
    orders_inbox.send(order("o2"), order("o3"))
    job.catch_up()
    assert values(warehouse.read(orders.PAID_ORDERS), "order_id") == ["o2", "o3"]

    orders_inbox.send(order("o1"), order("o2", "c2"))
    payments_inbox.send(
        payment("o1", payment_value=20, payment_installments=None), payment("o1", 2)
    )
    job.catch_up()

    assert values(warehouse.read(orders.PAID_ORDERS)) == [
        ("o1", "c1", 2, 32, 4),
        ("o3", "c1", 0, 0, None),
    ]


def test_correction_removes_item_from_previous_category(
    spark, warehouse, inbox, monkeypatch
):
    items_inbox = inbox(tables.ORDER_ITEMS)
    job = sales.maintain_category_sales(
        warehouse,
        items_inbox.stream,
        make_dataframe(spark, tables.ORDERS, [order()]),
        make_dataframe(spark, tables.CUSTOMERS, [rows.make_customer()]),
        make_dataframe(
            spark,
            tables.PRODUCTS,
            [rows.make_product("p1", "toys"), rows.make_product("p2", None)],
        ),
        make_dataframe(spark, tables.SELLERS, [rows.seller()]),
    )
    items_inbox.send(item("o1", 1), item("o1", 2), item("o1", 3, product_id="p2"))
    job.catch_up()
    assert values(warehouse.read(sales.SALES_BY_CATEGORY), "total_sales") == [12, 24]

    newer = {"shipping_limit_date": day(9)}
    items_inbox.send(
        item("o1", 1, product_id="p2", **newer),
        item("o1", 2, seller_id="gone", **newer),
    )
    # Fail the job after it writes the line items but before it writes the report.
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(Warehouse, "replace")
        job.catch_up()
    job.catch_up()

    assert values(warehouse.read(sales.SALES_BY_CATEGORY)) == [
        ("Unknown", 1, 2, 20, 4, 24)
    ]


def test_max_price_decreases_after_item_correction(spark, warehouse, inbox):
    items_inbox = inbox(tables.ORDER_ITEMS)
    order_rows = [
        order("o1"),
        order("o2", order_purchase_timestamp=day(2)),
        order("o3", "c2"),
    ]
    job = sales.maintain_customer_totals(
        warehouse, items_inbox.stream, make_dataframe(spark, tables.ORDERS, order_rows)
    )

    items_inbox.send(item("o1", price=99), item("o3"), item("unknown"))
    job.catch_up()
    items_inbox.send(
        item("o1", price=5, shipping_limit_date=day(9)), item("o2", 1), item("o2", 2)
    )
    job.catch_up()

    assert values(warehouse.read(sales.CUSTOMER_TOTALS)) == [
        ("c1", 3, 2, 25, 10, day(2)),
        ("c2", 1, 1, 10, 10, day(1)),
    ]


@pytest.mark.parametrize(
    "kept", ["base table", "paid orders", "categories", "customers"]
)
def test_small_batch_does_not_shuffle_existing_rows(
    spark, warehouse, inbox, configure, kept
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    order_ids = [f"o{i}" for i in range(2000)]
    orders_inbox, payments_inbox, items_inbox = map(
        inbox, (tables.ORDERS, tables.ORDER_PAYMENTS, tables.ORDER_ITEMS)
    )
    static_rows = (
        map(order, order_ids),
        [rows.make_customer()],
        [rows.make_product()],
        [rows.seller()],
    )
    static_dfs = [
        make_dataframe(spark, *pair)
        for pair in zip(tables.SALES_TABLES[1:], static_rows)
    ]
    job = {
        "base table": lambda: base_tables.maintain_base_table(
            warehouse, tables.ORDERS, orders_inbox.stream
        ),
        "paid orders": lambda: orders.maintain_paid_orders(
            warehouse, orders_inbox.stream, payments_inbox.stream
        ),
        "categories": lambda: sales.maintain_category_sales(
            warehouse, items_inbox.stream, *static_dfs
        ),
        "customers": lambda: sales.maintain_customer_totals(
            warehouse, items_inbox.stream, static_dfs[0]
        ),
    }[kept]()
    for table_inbox, make_row in (
        (orders_inbox, order),
        (payments_inbox, payment),
        (items_inbox, item),
    ):
        table_inbox.send(*map(make_row, order_ids))
    assert measure_shuffle_rows(spark, job.catch_up) > len(order_ids)

    orders_inbox.send(order("o1", order_status="returned"))
    payments_inbox.send(payment("o2", 2))
    items_inbox.send(item("o3", price=11, shipping_limit_date=day(9)))

    assert measure_shuffle_rows(spark, job.catch_up) < 50


def test_restart_with_large_batch_shuffles_static_orders_once(
    spark, warehouse, inbox, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(journal, "MAX_BROADCAST_IDS", 0)
    order_rows = [order(f"o{i}") for i in range(2000)]
    items_inbox = inbox(tables.ORDER_ITEMS)
    static_rows = (
        order_rows,
        [rows.make_customer()],
        [rows.make_product()],
        [rows.seller()],
    )
    static_dfs = [
        make_dataframe(spark, *pair)
        for pair in zip(tables.SALES_TABLES[1:], static_rows)
    ]

    def run_job():
        sales.maintain_category_sales(
            warehouse, items_inbox.stream, *static_dfs
        ).catch_up()

    items_inbox.send(item("o1"), item("unknown"))
    run_job()
    items_inbox.send(item("o2"), item("o3", seller_id="unknown"))

    assert measure_shuffle_rows(spark, run_job) < 1.1 * len(order_rows)
    assert values(warehouse.read(sales.SALES_BY_CATEGORY)) == [
        ("toys", 2, 2, 20, 4, 24)
    ]


def test_large_batch_joins_orders_without_prefiltering(
    spark, tmp_path, inbox, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    order_ids = [f"o{i}" for i in range(500)]
    items_inbox = inbox(tables.ORDER_ITEMS)
    orders_df = make_dataframe(spark, tables.ORDERS, map(order, order_ids))
    items_inbox.send(*map(item, order_ids))

    def count_shuffled_rows(broadcast_limit):
        monkeypatch.setattr(journal, "MAX_BROADCAST_IDS", broadcast_limit)
        warehouse = Warehouse(spark, str(tmp_path / f"up-to-{broadcast_limit}"))
        job = sales.maintain_customer_totals(warehouse, items_inbox.stream, orders_df)
        return measure_shuffle_rows(spark, job.catch_up)

    assert count_shuffled_rows(10) < count_shuffled_rows(len(order_ids)) + 1.5 * len(
        order_ids
    )


def test_insert_only_batch_does_not_rewrite_existing_files(warehouse, inbox, configure):
    configure({SMALL_FILE_SETTING: "1"})
    orders_inbox = inbox(tables.ORDERS)
    job = base_tables.maintain_base_table(warehouse, tables.ORDERS, orders_inbox.stream)
    orders_inbox.send(*(order(f"old{i}") for i in range(200)))
    job.catch_up()
    existing_files = set(warehouse.read(tables.ORDERS).inputFiles())

    orders_inbox.send(*(order(f"new{i}") for i in range(100)))
    job.catch_up()

    assert existing_files < set(warehouse.read(tables.ORDERS).inputFiles())
    assert warehouse.read(tables.ORDERS).count() == 300


def test_landing_files_are_loaded_exactly_once_regardless_of_age(warehouse, tmp_path):
    feed = FEEDS["order_items"]
    loader = Loader(warehouse)
    landing_dir = tmp_path / "landing"
    valid_csv = format_as_csv(feed.name, [item()])
    write_files(
        landing_dir, {"first.csv": valid_csv, "failing.csv": valid_csv + "bad\n" * 101}
    )
    job = landing.ingest_landing_files(loader, feed, str(landing_dir))

    crash_after_writing(job)
    job.catch_up()
    write_files(landing_dir, {"years_old.csv": valid_csv + "bad\n" * 100})
    os.utime(landing_dir / "years_old.csv", (10**9, 10**9))
    job.catch_up()

    assert values(warehouse.read(feed.staging), "file_name") == [
        "first.csv",
        "years_old.csv",
    ]
    assert values(loader.file_audit(), "rejected_rows") == [0, 100, 101]
