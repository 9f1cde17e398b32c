"""Warehouse table definitions, organized by layer.

``staging`` holds raw rows, ``base`` the cleaned rows, ``quarantine`` rows that violate a
constraint, ``derived`` the persisted item measures and ``star`` the dimension and fact tables.
"""

from __future__ import annotations

from retailmart.schema import (
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    MONEY,
    MONEY_SUM,
    SMALLINT,
    STRING,
    TIMESTAMP,
    WIDE_MONEY,
    Field,
    ForeignKey,
    Table,
)


def staging(table: Table) -> Table:
    """Return the staging table definition for a base table."""
    return table.unconstrained("staging")


def quarantine_table(table: Table, source_table: Table | None = None) -> Table:
    """Return the quarantine table definition for rows rejected by ``table``.

    It has the columns of ``source_table`` (``table`` by default) plus the rejection reason.
    """
    unconstrained_table = (source_table or table).unconstrained(
        "quarantine", table.name
    )
    return unconstrained_table.extended(Field("quarantine_reason", STRING))


def _id_field(name: str) -> Field:
    return Field(name, STRING, required=True, max_length=255)


ORDERS = Table(
    "base",
    "orders",
    (
        _id_field("order_id"),
        _id_field("customer_id"),
        Field("order_status", STRING, required=True, max_length=50),
        Field("order_purchase_timestamp", TIMESTAMP, required=True),
        Field("order_approved_at", TIMESTAMP),
        Field("order_delivered_carrier_date", TIMESTAMP),
        Field("order_delivered_customer_date", TIMESTAMP),
        Field("order_estimated_delivery_date", TIMESTAMP, required=True),
    ),
    key=("order_id",),
)

CUSTOMERS = Table(
    "base",
    "customers",
    (
        _id_field("customer_id"),
        _id_field("customer_unique_id"),
        Field("customer_zip_code_prefix", STRING, required=True, max_length=20),
        Field("customer_city", STRING, required=True, max_length=100),
        Field("customer_state", STRING, required=True, max_length=2),
    ),
    key=("customer_id",),
)

LISTING_MEASURES = (
    "product_name_length",
    "product_description_length",
    "product_photos_qty",
)
PARCEL_MEASURES = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
PRODUCT_MEASURES = LISTING_MEASURES + PARCEL_MEASURES

PRODUCTS = Table(
    "base",
    "products",
    (
        _id_field("product_id"),
        Field("product_category_name", STRING, max_length=100),
        *(Field(name, INT) for name in PRODUCT_MEASURES),
    ),
    key=("product_id",),
)

SELLERS = Table(
    "base",
    "sellers",
    (
        _id_field("seller_id"),
        Field("seller_zip_code_prefix", STRING, required=True, max_length=20),
        Field("seller_city", STRING, required=True, max_length=100),
        Field("seller_state", STRING, required=True, max_length=2),
    ),
    key=("seller_id",),
)

ITEM_KEY = ("order_id", "order_item_id")

ORDER_ITEMS = Table(
    "base",
    "order_items",
    (
        _id_field("order_id"),
        Field("order_item_id", INT, required=True),
        _id_field("product_id"),
        _id_field("seller_id"),
        Field("shipping_limit_date", TIMESTAMP, required=True),
        Field("price", MONEY, required=True),
        Field("freight_value", MONEY, required=True),
    ),
    key=ITEM_KEY,
)

ORDER_PAYMENTS = Table(
    "base",
    "order_payments",
    (
        _id_field("order_id"),
        Field("payment_sequential", INT, required=True),
        Field("payment_type", STRING, required=True, max_length=50),
        Field("payment_installments", INT, required=True),
        Field("payment_value", MONEY, required=True),
    ),
    key=("order_id", "payment_sequential"),
)

ORDER_REVIEWS = Table(
    "base",
    "order_reviews",
    (
        _id_field("review_id"),
        _id_field("order_id"),
        Field("review_score", INT, required=True),
        Field("review_comment_title", STRING, max_length=255),
        Field("review_comment_message", STRING),
        Field("review_creation_date", TIMESTAMP, required=True),
        Field("review_answer_timestamp", TIMESTAMP),
    ),
    key=("review_id",),
)

BASE_TABLES = (
    ORDERS,
    CUSTOMERS,
    PRODUCTS,
    SELLERS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
)

# The base tables that the item measures and the star schema are built from.
MEASURE_SOURCE_TABLES = (ORDER_ITEMS, ORDERS, ORDER_PAYMENTS)
SALES_TABLES = (ORDER_ITEMS, ORDERS, CUSTOMERS, PRODUCTS, SELLERS)

# Foreign keys between base tables. They are reported on but not enforced, because an order item
# may arrive before its order.
BASE_FOREIGN_KEYS = (
    (ORDERS, ForeignKey("customer_id", CUSTOMERS)),
    (ORDER_ITEMS, ForeignKey("order_id", ORDERS)),
    (ORDER_ITEMS, ForeignKey("product_id", PRODUCTS)),
    (ORDER_ITEMS, ForeignKey("seller_id", SELLERS)),
    (ORDER_PAYMENTS, ForeignKey("order_id", ORDERS)),
    (ORDER_REVIEWS, ForeignKey("order_id", ORDERS)),
)

# Calculated columns that can be added to the base order items table.
CALCULATED_FIELDS = (
    Field("calc_total_price", WIDE_MONEY),
    Field("calc_profit_margin", WIDE_MONEY),
    Field("calc_delivery_time_days", INT),
    Field("calc_payment_count", BIGINT),
)

CALCULATED_ITEMS = Table(
    "derived",
    "calculated_items",
    (
        *ORDER_ITEMS.pick(*ITEM_KEY, "product_id", "seller_id", "shipping_limit_date"),
        Field("product_price", MONEY, required=True),
        Field("freight_value", MONEY, required=True),
        Field("total_price", MONEY, required=True),
        Field("profit_margin", MONEY, required=True),
        Field("delivery_time_days", INT),
        Field("payment_count", BIGINT),
        Field("created_at", TIMESTAMP, required=True),
        Field("updated_at", TIMESTAMP, required=True),
    ),
    key=ITEM_KEY,
    sources=MEASURE_SOURCE_TABLES,
)

PRICE_VIEW = Table(
    "derived",
    "item_prices",
    (
        *ORDER_ITEMS.pick(*ITEM_KEY, "product_id", "seller_id"),
        Field("product_price", MONEY, required=True),
        Field("freight_value", MONEY, required=True),
        Field("calculated_total_price", WIDE_MONEY, required=True),
        Field("calculated_profit_margin", WIDE_MONEY, required=True),
    ),
    key=ITEM_KEY,
    sources=(ORDER_ITEMS,),
)

DIM_DATE = Table(
    "star",
    "dim_date",
    (
        Field("date_key", INT, required=True),
        Field("full_date", DATE, required=True),
        Field("day_of_week", SMALLINT, required=True),
        Field("day_name", STRING, required=True),
        Field("day_of_month", SMALLINT, required=True),
        Field("day_of_year", SMALLINT, required=True),
        Field("week_of_year", SMALLINT, required=True),
        Field("month_number", SMALLINT, required=True),
        Field("month_name", STRING, required=True),
        Field("quarter", SMALLINT, required=True),
        Field("year", SMALLINT, required=True),
        Field("is_weekend", BOOLEAN, required=True),
    ),
    key=("date_key",),
    bucketed=False,
)


def _dimension(
    name: str, surrogate_key: str, source: Table, columns: list[str]
) -> Table:
    fields = (Field(surrogate_key, BIGINT, required=True), *source.pick(*columns))
    return Table("star", name, fields, source.key, surrogate_key, sources=(source,))


DIM_CUSTOMERS = _dimension(
    "dim_customers", "customer_key", CUSTOMERS, CUSTOMERS.columns
)
DIM_SELLERS = _dimension("dim_sellers", "seller_key", SELLERS, SELLERS.columns)
DIM_PRODUCTS = _dimension(
    "dim_products",
    "product_key",
    PRODUCTS,
    ["product_id", "product_category_name", *PARCEL_MEASURES],
)
KEYED_DIMENSIONS = (DIM_CUSTOMERS, DIM_PRODUCTS, DIM_SELLERS)

FACT_ORDER_ITEMS = Table(
    "star",
    "fact_order_items",
    (
        Field("order_item_key", BIGINT, required=True),
        *ORDER_ITEMS.pick(*ITEM_KEY),
        Field("customer_key", BIGINT, required=True),
        Field("product_key", BIGINT, required=True),
        Field("seller_key", BIGINT, required=True),
        *ORDER_ITEMS.pick("product_id", "seller_id", "shipping_limit_date"),
        *CALCULATED_ITEMS.pick(
            "product_price",
            "freight_value",
            "total_price",
            "delivery_time_days",
            "profit_margin",
        ),
    ),
    key=ITEM_KEY,
    surrogate_key="order_item_key",
    foreign_keys=tuple(
        ForeignKey(table.surrogate_key, table) for table in KEYED_DIMENSIONS
    ),
    sources=(ORDER_ITEMS, ORDERS, *KEYED_DIMENSIONS),
)

STAR_TABLES = (DIM_DATE, *KEYED_DIMENSIONS, FACT_ORDER_ITEMS)

ORDER_FULFILMENT = Table(
    "star",
    "order_fulfilment",
    (
        *ORDERS.pick("order_id"),
        Field("customer_key", BIGINT, required=True),
        *ORDERS.pick("order_status"),
        Field("purchase_date_key", INT),
        Field("delivered_date_key", INT),
        Field("delivery_time_days", INT),
        Field("item_count", BIGINT, required=True),
        Field("total_sales", MONEY_SUM, required=True),
        Field("paid", MONEY_SUM),
        Field("payment_count", BIGINT),
        Field("review_score", INT),
    ),
    key=("order_id",),
    foreign_keys=(
        ForeignKey("customer_key", DIM_CUSTOMERS),
        ForeignKey("purchase_date_key", DIM_DATE, "date_key"),
        ForeignKey("delivered_date_key", DIM_DATE, "date_key"),
    ),
    sources=(
        ORDERS,
        ORDER_PAYMENTS,
        ORDER_REVIEWS,
        FACT_ORDER_ITEMS,
        DIM_CUSTOMERS,
        DIM_DATE,
    ),
    bucketed=False,
)
