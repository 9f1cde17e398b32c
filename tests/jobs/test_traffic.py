"""Tests for job shuffle and write volume when no table is small enough to broadcast."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

from retailmart import tables
from retailmart.jobs import (
    base_layer,
    catalog,
    star_schema,
)
from retailmart.operators.bloom import bloom_semi_join
from retailmart.schema import ANY_CASE, with_collation
from retailmart.storage import parquet
from retailmart.storage.scratch import materialize
from tests.support.compare import values
from tests.support.rows import (
    make_customer,
    day,
    make_dataframe,
    item,
    order,
    payment,
    make_product,
    seller,
)
from tests.support.shuffles import measure_shuffle_bytes, measure_shuffle_rows

ROWS = 1000
# Synthetic IDs, long enough to dominate the size of any shuffle or file that includes them.
SELLER_IDS = [random.Random(seed).randbytes(500).hex() for seed in range(ROWS)]
SELLER_BYTES = sum(map(len, SELLER_IDS))

TABLE_ROWS = {
    tables.ORDER_ITEMS: [item(f"o{n}", seller_id=SELLER_IDS[n]) for n in range(ROWS)],
    tables.ORDERS: [order(f"o{n}", f"c{n}") for n in range(ROWS)],
    tables.ORDER_PAYMENTS: [payment(f"o{n}") for n in range(ROWS)],
    tables.CUSTOMERS: [make_customer(f"c{n}") for n in range(ROWS)],
    tables.PRODUCTS: [make_product()],
    tables.SELLERS: [*map(seller, SELLER_IDS)],
}


@pytest.fixture
def staged(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return {
        table: make_dataframe(spark, table, rows) for table, rows in TABLE_ROWS.items()
    }


@pytest.fixture
def built(warehouse, staged):
    base_layer.build(warehouse, staged)
    return warehouse


def test_tables_and_materialized_copies_compress_unique_ids(built):
    sellers_df = built.read(tables.SELLERS)

    for df in (sellers_df, materialize(sellers_df)):
        size_bytes = sum(
            Path(urlparse(uri).path).stat().st_size for uri in df.inputFiles()
        )
        assert size_bytes < 0.7 * SELLER_BYTES


def test_bloom_semi_join_respects_join_key_collation(spark):
    orders_df, affected_df = (
        with_collation(make_dataframe(spark, tables.ORDERS, map(order, ids)), ANY_CASE)
        for ids in (["O1 ", "o2"], ["o1"])
    )

    assert values(bloom_semi_join(orders_df, affected_df, "order_id"), "order_id") == [
        "O1 "
    ]


def test_fact_build_shuffles_natural_keys_only_for_their_dimension_join(spark, built):
    for dimension in tables.KEYED_DIMENSIONS:
        star_schema.build_dimension(built, dimension, built.read_by_key)

    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: star_schema.build_fact(built, built.read_by_key)
    )

    assert shuffle_bytes < 3 * SELLER_BYTES
    fact = tables.FACT_ORDER_ITEMS
    assert len(built.read(fact).inputFiles()) == built.version(fact).buckets
    order_sellers = values(
        star_schema.read_fact(built, tables.DIM_SELLERS), "order_id", "seller_id"
    )
    assert order_sellers == sorted((f"o{n}", SELLER_IDS[n]) for n in range(ROWS))


def test_large_table_is_cleaned_and_bucketed_in_one_shuffle(
    spark, warehouse, staged, configure, monkeypatch
):
    configure(
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism + 3)}
    )
    monkeypatch.setattr(parquet, "SMALL_INPUT_BYTES", 1000)
    staged_items = {tables.ORDER_ITEMS: materialize(staged[tables.ORDER_ITEMS])}

    assert (
        measure_shuffle_rows(spark, lambda: base_layer.build(warehouse, staged_items))
        < 1.1 * ROWS
    )

    stored_df = warehouse.read(tables.ORDER_ITEMS)
    assert len(stored_df.inputFiles()) == warehouse.version(tables.ORDER_ITEMS).buckets


def test_surrogate_keys_are_assigned_without_shuffling_dimension_rows(spark, built):
    def build_seller_dimension():
        star_schema.build_dimension(built, tables.DIM_SELLERS, built.read_by_key)

    assert measure_shuffle_rows(spark, build_seller_dimension) < 0.1 * ROWS
    assert values(built.read(tables.DIM_SELLERS), "seller_key") == list(
        range(1, ROWS + 1)
    )
