"""Tests that catalog views stay in sync with the warehouse tables."""

import pytest

from retailmart import tables
from retailmart.jobs import catalog, merging
from retailmart.queries.common import build_base_warehouse
from retailmart.storage.versions import Batch
from retailmart.storage.warehouse import Warehouse
from tests.support.compare import values
from tests.support.rows import make_dataframe, item


@pytest.fixture(scope="module")
def built(spark, odd_dir):
    return build_base_warehouse(spark.newSession(), odd_dir, None, *tables.BASE_TABLES)


def test_view_reflects_only_merges_into_its_own_warehouse(spark, empty_dir):
    registered, unregistered = (
        build_base_warehouse(spark, empty_dir, None, *tables.MEASURE_SOURCE_TABLES)
        for _ in "12"
    )
    catalog.register_views(registered)

    for order_id, root in (("ours", registered.root), ("other", unregistered.root)):
        staged_df = make_dataframe(spark, tables.ORDER_ITEMS, [item(order_id)])
        merging.merge_table(
            Warehouse(spark, root), tables.ORDER_ITEMS, staged_df, Batch("next")
        )

    assert values(spark.table("calculated_items"), "order_id", "total_price") == [
        ("ours", 12)
    ]
