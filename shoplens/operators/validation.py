"""Data checks. Each returns the offending rows, so an empty result is a pass.

Checks that compare values pass a row whose operand is null (the comparison
is unknown). Existence checks are anti joins, which report a null key as
missing. Return checks test each return row on its own, never a total per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.measures import money
from shoplens.sources.tables import RetailTables

# Statuses that must have a shipment row.
SHIPPED_STATUSES: tuple[str, ...] = ("shipped", "delivered")

# Largest allowed gap between a line amount and price × quantity − discount.
LINE_AMOUNT_TOLERANCE = 1


def orders_without_customers(t: RetailTables) -> DataFrame:
    """Orders whose customer id is null or not in customers."""
    return t.order_headers.select("order_id", "customer_id").join(
        t.customers.select("customer_id"), "customer_id", "left_anti"
    ).select("order_id", "customer_id")


ORDERS_WITHOUT_CUSTOMERS_SQL = """
SELECT o.order_id, o.customer_id FROM order_headers o
LEFT JOIN customers c ON o.customer_id = c.customer_id WHERE c.customer_id IS NULL
"""


def orders_without_items(t: RetailTables) -> DataFrame:
    """Orders with no order line at all."""
    return t.order_headers.select("order_id").join(t.order_items.select("order_id"), "order_id", "left_anti")


ORDERS_WITHOUT_ITEMS_SQL = """
SELECT o.order_id FROM order_headers o WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
"""


def items_without_products(t: RetailTables) -> DataFrame:
    """Order lines whose product id is null or not in the catalogue (inactive products count as known)."""
    return t.order_items.select("order_item_id", "product_id").join(
        t.products.select("product_id"), "product_id", "left_anti"
    ).select("order_item_id", "product_id")


ITEMS_WITHOUT_PRODUCTS_SQL = """
SELECT i.order_item_id, i.product_id FROM order_items i
LEFT JOIN products p ON i.product_id = p.product_id WHERE p.product_id IS NULL
"""


def orders_without_shipments(t: RetailTables, statuses: tuple[str, ...] = SHIPPED_STATUSES) -> DataFrame:
    """Orders in a shipped status (exact match) without any shipment row."""
    return (
        t.order_headers.where(F.col("status").isin(*statuses))
        .select("order_id", "status")
        .join(t.shipments.select("order_id"), "order_id", "left_anti")
    )


ORDERS_WITHOUT_SHIPMENTS_SQL = """
SELECT o.order_id, o.status FROM order_headers o
WHERE o.status IN ('shipped', 'delivered') AND NOT EXISTS (SELECT 1 FROM shipments s WHERE s.order_id = o.order_id)
"""


def line_amount_mismatch(t: RetailTables, tolerance: int = LINE_AMOUNT_TOLERANCE) -> DataFrame:
    """Lines whose amount is off from unit_price × quantity − discount by more than ``tolerance``."""
    expected = F.col("unit_price") * F.col("quantity") - F.col("discount")
    return (
        t.order_items.withColumn("expected_amount", expected)
        .where(F.abs(F.col("line_amount") - F.col("expected_amount")) > F.lit(tolerance))
        .select(
            "order_item_id",
            money("unit_price").alias("unit_price"),
            "quantity",
            money("discount").alias("discount"),
            money("line_amount").alias("line_amount"),
            money("expected_amount").alias("expected_amount"),
        )
    )


LINE_AMOUNT_MISMATCH_SQL = """
SELECT order_item_id, CAST(unit_price AS DECIMAL(38,2)) AS unit_price, quantity,
       CAST(discount AS DECIMAL(38,2)) AS discount, CAST(line_amount AS DECIMAL(38,2)) AS line_amount,
       CAST(unit_price * quantity - discount AS DECIMAL(38,2)) AS expected_amount
FROM order_items WHERE abs(line_amount - (unit_price * quantity - discount)) > 1
"""


def non_positive_lines(t: RetailTables) -> DataFrame:
    """Lines with a zero or negative amount."""
    cols = [money(c).alias(c) if c in ("unit_price", "discount", "line_amount") else F.col(c) for c in t.order_items.columns]
    return t.order_items.where(F.col("line_amount") <= 0).select(*cols)


NON_POSITIVE_LINES_SQL = """
SELECT order_item_id, order_id, product_id, quantity, CAST(unit_price AS DECIMAL(38,2)) AS unit_price,
       CAST(discount AS DECIMAL(38,2)) AS discount, CAST(line_amount AS DECIMAL(38,2)) AS line_amount
FROM order_items WHERE line_amount <= 0
"""


def returns_without_items(t: RetailTables) -> DataFrame:
    """Returns whose order_item_id is null or names no order line."""
    return t.item_returns.select("return_id", "order_item_id").join(
        t.order_items.select("order_item_id"), "order_item_id", "left_anti"
    ).select("return_id", "order_item_id")


RETURNS_WITHOUT_ITEMS_SQL = """
SELECT r.return_id, r.order_item_id FROM item_returns r
LEFT JOIN order_items i ON r.order_item_id = i.order_item_id WHERE i.order_item_id IS NULL
"""


def excess_return_quantity(t: RetailTables) -> DataFrame:
    """Single returns that take back more units than their line bought."""
    lines = t.order_items.select("order_item_id", F.col("quantity").alias("purchased_qty"))
    return (
        t.item_returns.select("order_item_id", "quantity_returned")
        .join(lines, "order_item_id", "inner")
        .where(F.col("quantity_returned") > F.col("purchased_qty"))
        .select("order_item_id", "purchased_qty", "quantity_returned")
    )


EXCESS_RETURN_QUANTITY_SQL = """
SELECT r.order_item_id, i.quantity AS purchased_qty, r.quantity_returned
FROM item_returns r JOIN order_items i ON r.order_item_id = i.order_item_id
WHERE r.quantity_returned > i.quantity
"""


def excess_refund(t: RetailTables) -> DataFrame:
    """Single refunds larger than the amount of their order line, without tolerance."""
    lines = t.order_items.select("order_item_id", "line_amount")
    return (
        t.item_returns.select("order_item_id", "refund_amount")
        .join(lines, "order_item_id", "inner")
        .where(F.col("refund_amount") > F.col("line_amount"))
        .select("order_item_id", money("refund_amount").alias("refund_amount"), money("line_amount").alias("line_amount"))
    )


EXCESS_REFUND_SQL = """
SELECT r.order_item_id, CAST(r.refund_amount AS DECIMAL(38,2)) AS refund_amount,
       CAST(i.line_amount AS DECIMAL(38,2)) AS line_amount
FROM item_returns r JOIN order_items i ON r.order_item_id = i.order_item_id
WHERE r.refund_amount > i.line_amount
"""


def delivered_without_timestamp(t: RetailTables) -> DataFrame:
    """One row per shipment of a 'delivered' order whose delivered_at is null."""
    delivered = t.order_headers.where(F.col("status") == "delivered").select("order_id", "status")
    return (
        t.shipments.where(F.col("delivered_at").isNull())
        .select("order_id", "delivered_at")
        .join(delivered, "order_id", "inner")
        .select("order_id", "status", "delivered_at")
    )


DELIVERED_WITHOUT_TIMESTAMP_SQL = """
SELECT o.order_id, o.status, s.delivered_at FROM order_headers o JOIN shipments s ON o.order_id = s.order_id
WHERE o.status = 'delivered' AND s.delivered_at IS NULL
"""


def shipped_before_ordered(t: RetailTables) -> DataFrame:
    """One row per shipment dated strictly before its order, any status."""
    return (
        t.shipments.select("order_id", "shipped_at")
        .join(t.order_headers.select("order_id", "order_datetime"), "order_id", "inner")
        .where(F.col("shipped_at") < F.col("order_datetime"))
        .select("order_id", "order_datetime", "shipped_at")
    )


SHIPPED_BEFORE_ORDERED_SQL = """
SELECT o.order_id, o.order_datetime, s.shipped_at FROM order_headers o JOIN shipments s ON o.order_id = s.order_id
WHERE s.shipped_at < o.order_datetime
"""


def movement_types(t: RetailTables) -> DataFrame:
    """Every distinct movement type in the stock ledger, null included, compared exactly."""
    return t.inventory_movements.select("movement_type").distinct()


MOVEMENT_TYPES_SQL = "SELECT DISTINCT movement_type FROM inventory_movements"


def invalid_movement_signs(t: RetailTables) -> DataFrame:
    """Inbound rows with a negative delta and return rows with a delta of zero or less."""
    m = t.inventory_movements
    bad = ((F.col("movement_type") == "inbound") & (F.col("quantity_delta") < 0)) | (
        (F.col("movement_type") == "return") & (F.col("quantity_delta") <= 0)
    )
    return m.where(bad)


INVALID_MOVEMENT_SIGNS_SQL = """
SELECT * FROM inventory_movements
WHERE (movement_type = 'inbound' AND quantity_delta < 0) OR (movement_type = 'return' AND quantity_delta <= 0)
"""

# The thirteen checks in report order.
CHECKS = {
    "orders_without_customers": orders_without_customers,
    "orders_without_items": orders_without_items,
    "items_without_products": items_without_products,
    "orders_without_shipments": orders_without_shipments,
    "line_amount_mismatch": line_amount_mismatch,
    "non_positive_lines": non_positive_lines,
    "returns_without_items": returns_without_items,
    "excess_return_quantity": excess_return_quantity,
    "excess_refund": excess_refund,
    "delivered_without_timestamp": delivered_without_timestamp,
    "shipped_before_ordered": shipped_before_ordered,
    "movement_types": movement_types,
    "invalid_movement_signs": invalid_movement_signs,
}
