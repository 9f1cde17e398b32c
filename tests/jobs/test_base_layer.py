"""Tests for building, extending and merging into the base tables."""

import pytest

from retailmart import tables
from retailmart.jobs import base_layer, merging
from retailmart.queries import increments
from retailmart.sources.extracts import Extracts
from retailmart.storage.versions import Batch
from tests.support.compare import values
from tests.support.odd_data import write_extracts
from tests.support.rows import make_dataframe, item, payment, make_product, seller


def test_strict_build_is_all_or_nothing_per_table(spark, warehouse, caplog):
    sellers = [seller("s1"), seller("s1", seller_zip_code_prefix=None), seller("s2")]
    staged_dfs = {
        tables.PRODUCTS: make_dataframe(
            spark, tables.PRODUCTS, [make_product(), make_product()]
        ),
        tables.SELLERS: make_dataframe(spark, tables.SELLERS, sellers),
    }

    report_df = base_layer.build_tables_strict(warehouse, staged_dfs)

    assert values(report_df) == [
        ("stg_products", 1, 0, 0, True, 1),
        ("stg_sellers", 3, 1, 1, False, 0),
    ]
    assert list(map(str, warehouse.tables())) == ["base.products"]
    assert "1 rows lack seller_zip_code_prefix" in caplog.text
    assert "1 values of seller_id repeat" in caplog.text


@pytest.mark.parametrize("table", [tables.ORDERS, tables.ORDER_ITEMS], ids=str)
def test_merge_is_idempotent_across_batch_names(spark, warehouse, odd_dir, table):
    extracts = Extracts(spark, odd_dir)
    base_layer.build_table(warehouse, table, extracts.staged(table))
    merging.merge_table(warehouse, table, extracts.next_batch(table), Batch("first"))
    first_merge_version = warehouse.version(table)

    merging.merge_table(warehouse, table, extracts.next_batch(table), Batch("second"))

    def get_actions(since):
        return set(values(warehouse.read_with_actions(table, since), "merge_action"))

    assert (get_actions(0), get_actions(first_merge_version.revision)) == (
        {"inserted", "updated", "kept"},
        {"kept"},
    )


def test_merge_appends_rejected_rows_to_quarantine(spark, warehouse):
    table = tables.SELLERS
    no_zip = {"seller_zip_code_prefix": None}
    staged_df = make_dataframe(spark, table, [seller(), seller("s2", **no_zip)])
    base_layer.build_table(warehouse, table, staged_df)
    batch = [seller(seller_city="A"), seller(seller_city="B"), seller("s3", **no_zip)]

    merging.merge_table(
        warehouse, table, make_dataframe(spark, table, batch), Batch("next")
    )

    assert values(warehouse.read(table), "seller_city") == ["Southtown"]
    assert values(
        warehouse.read(tables.quarantine_table(table)), "seller_id", "quarantine_reason"
    ) == [
        ("s1", "conflicting_versions"),
        ("s1", "conflicting_versions"),
        ("s2", "missing_seller_zip_code_prefix"),
        ("s3", "missing_seller_zip_code_prefix"),
    ]


# Maps each order ID to the (value, installments) of its existing and incoming payments, and the
# installments expected after the two are cleaned and deduplicated together.
PAYMENT_VERSION_CASES = {
    "null loses to a stored negative": ((-5, 3), (None, 9), 3),
    "stored null loses to a negative": ((None, 9), (-5, 3), 3),
    "stored zero beats a negative": ((0, 9), (-5, 3), 9),
    "tie goes to fewer installments": ((7, 3), (7, 2), 2),
    "tie goes to stored null installments": ((7, None), (7, 0), 1),
    "zero takes the place of null": ((None, 4), (0, 4), 4),
}


def make_payment_versions(version_index):
    versions = (
        (name, *case[version_index]) for name, case in PAYMENT_VERSION_CASES.items()
    )
    return [
        payment(name, payment_value=v, payment_installments=n)
        for name, v, n in versions
    ]


@pytest.mark.parametrize(
    "query, column",
    [
        (increments.merge_order_payments, "payment_installments"),
        (increments.update_payment_counts, "calc_payment_count"),
        (increments.refresh_calculated_items, "payment_count"),
    ],
)
def test_every_job_ranks_duplicate_payments_by_raw_values(
    spark, tmp_path, query, column
):
    extracts = {
        "stg_order_items": [item(name) for name in PAYMENT_VERSION_CASES],
        "stg_order_payments": make_payment_versions(0),
        "next_order_payments": make_payment_versions(1),
    }

    result_df = query(spark, write_extracts(tmp_path, extracts))

    expected = [
        (name, installments)
        for name, (_, _, installments) in PAYMENT_VERSION_CASES.items()
    ]
    assert values(result_df, "order_id", column) == expected


def test_zero_replacing_null_counts_as_unchanged_but_outranks_negative(
    spark, warehouse
):
    table = tables.ORDER_PAYMENTS
    initial_df, *batch_dfs = (
        make_dataframe(spark, table, [payment(payment_value=v)]) for v in (None, 0, -5)
    )
    base_layer.build_table(warehouse, table, initial_df)

    for batch_number, staged_df in enumerate(batch_dfs):
        counts_df = merging.merge_and_count(
            warehouse, {table: staged_df}, Batch("bank", batch_number)
        )
        assert values(counts_df) == [("Order Payments", 0, 0, 1, 1)]
