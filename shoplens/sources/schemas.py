"""Declared schemas of the eight retail tables.

Every column is nullable; the promises about keys live in the docstrings of
the operators that rely on them. Money is ``decimal(12,2)``, times are
timestamps without a zone, identifiers are ``bigint``.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = _schema(("customer_id", T.LongType()), ("segment", T.StringType()))

STORES = _schema(
    ("store_id", T.LongType()),
    ("store_name", T.StringType()),
    ("city", T.StringType()),
    ("opened_at", T.DateType()),
)

PRODUCTS = _schema(
    ("product_id", T.LongType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("brand", T.StringType()),
    ("unit_price", MONEY),
    ("unit_cost", MONEY),
    ("active", T.BooleanType()),
)

ORDER_HEADERS = _schema(
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("store_id", T.LongType()),
    ("order_datetime", T.TimestampNTZType()),
    ("status", T.StringType()),
    ("sales_channel", T.StringType()),
    ("payment_method", T.StringType()),
)

ORDER_ITEMS = _schema(
    ("order_item_id", T.LongType()),
    ("order_id", T.LongType()),
    ("product_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("unit_price", MONEY),
    ("discount", MONEY),
    ("line_amount", MONEY),
)

SHIPMENTS = _schema(
    ("order_id", T.LongType()),
    ("shipped_at", T.TimestampNTZType()),
    ("delivered_at", T.TimestampNTZType()),
)

ITEM_RETURNS = _schema(
    ("return_id", T.LongType()),
    ("order_item_id", T.LongType()),
    ("quantity_returned", T.IntegerType()),
    ("refund_amount", MONEY),
    ("reason", T.StringType()),
)

INVENTORY_MOVEMENTS = _schema(
    ("movement_id", T.LongType()),
    ("store_id", T.LongType()),
    ("product_id", T.LongType()),
    ("movement_datetime", T.TimestampNTZType()),
    ("movement_type", T.StringType()),
    ("quantity_delta", T.IntegerType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "stores": STORES,
    "products": PRODUCTS,
    "order_headers": ORDER_HEADERS,
    "order_items": ORDER_ITEMS,
    "shipments": SHIPMENTS,
    "item_returns": ITEM_RETURNS,
    "inventory_movements": INVENTORY_MOVEMENTS,
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)
