"""Building blocks shared by several reports.

Each block aggregates the large tables *before* they meet anything else, so a
hot key (a guest account holding many orders, one product on a tenth of all
lines) collapses to one row per map partition in the partial aggregation
instead of flowing through a join or a window. The blocks rely on the stated
keys being unique: ``order_id`` in order_headers, ``order_item_id`` in
order_items, ``product_id`` in products and ``store_id`` in stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.measures import count_rows, signed_delta
from shoplens.sources.tables import RetailTables


def line_totals_per_order(t: RetailTables) -> DataFrame:
    """Per ``order_id`` of order_items: revenue, discounts, line count and units.

    ``net_revenue`` and ``total_discount`` skip nulls and are null when every
    value is null. Orphan lines (unknown order) are kept here; joins drop them.
    """
    return t.shared("line_totals_per_order", lambda: _build_line_totals_per_order(t))


def _build_line_totals_per_order(t: RetailTables) -> DataFrame:
    return t.order_items.groupBy("order_id").agg(
        F.sum("line_amount").alias("net_revenue"),
        F.sum("discount").alias("total_discount"),
        F.count("order_item_id").alias("lines"),
        F.sum("quantity").alias("units"),
    )


def order_revenue_base(t: RetailTables) -> DataFrame:
    """One row per order that has at least one line, with the order's attributes.

    The line aggregate is hash-partitioned on ``order_id`` already, so the
    join only has to shuffle the order headers.
    """
    return t.shared("order_revenue_base", lambda: t.order_headers.join(line_totals_per_order(t), "order_id", "inner"))


def order_totals(t: RetailTables) -> DataFrame:
    """Every order header with its line totals, which are null for an order without lines."""
    return t.shared("order_totals", lambda: t.order_headers.join(line_totals_per_order(t), "order_id", "left"))


def order_refunds(t: RetailTables) -> DataFrame:
    """Every order header with its return rows and refunds, which are null for an order without returns."""
    return t.shared("order_refunds", lambda: t.order_headers.join(refunds_per_order(t), "order_id", "left"))


def returned_lines(t: RetailTables) -> DataFrame:
    """Each returned line's order and product, its return rows and refunds."""
    return t.shared("returned_lines", lambda: _build_returned_lines(t))


def _build_returned_lines(t: RetailTables) -> DataFrame:
    lines = t.order_items.select("order_item_id", "order_id", "product_id")
    per_line = t.item_returns.groupBy("order_item_id").agg(
        count_rows().alias("returns"), F.sum("refund_amount").alias("refunds")
    )
    return per_line.join(lines, "order_item_id", "inner")


def refunds_per_order(t: RetailTables) -> DataFrame:
    """Per ``order_id``: return rows and refunds of returns that reach a known line."""
    return t.shared("refunds_per_order", lambda: _build_refunds_per_order(t))


def _build_refunds_per_order(t: RetailTables) -> DataFrame:
    return (
        returned_lines(t)
        .groupBy("order_id")
        .agg(F.sum("returns").alias("returns"), F.sum("refunds").alias("refunds"))
    )


def returns_per_product(t: RetailTables) -> DataFrame:
    """Per ``product_id`` of the returned line: return rows and refunds."""
    return t.shared("returns_per_product", lambda: _build_returns_per_product(t))


def _build_returns_per_product(t: RetailTables) -> DataFrame:
    return (
        returned_lines(t)
        .groupBy("product_id")
        .agg(F.sum("returns").alias("returns"), F.sum("refunds").alias("refunds"))
    )


def sales_per_product(t: RetailTables) -> DataFrame:
    """Per ``product_id`` of order_items: units (sum of quantity) and revenue (sum of line_amount)."""
    return t.shared("sales_per_product", lambda: _build_sales_per_product(t))


def _build_sales_per_product(t: RetailTables) -> DataFrame:
    return t.order_items.groupBy("product_id").agg(
        F.sum("quantity").alias("units"),
        F.sum("line_amount").alias("revenue"),
    )


def catalogue_sales(t: RetailTables) -> DataFrame:
    """Sales per catalogue product: lines with a null or unknown product drop out.

    Adds ``cost`` = units × unit_cost (null when the cost is unknown).
    """
    products = t.products.select("product_id", "product_name", "category", "brand", "unit_cost")
    return sales_per_product(t).join(products, "product_id", "inner").withColumn(
        "cost", F.col("units") * F.col("unit_cost")
    )


def store_order_revenue(t: RetailTables) -> DataFrame:
    """Per ``store_id``: orders with lines, their revenue and how many have non-null revenue."""
    return (
        order_revenue_base(t)
        .groupBy("store_id")
        .agg(
            count_rows().alias("orders"),
            F.sum("net_revenue").alias("revenue"),
            F.count("net_revenue").alias("valued_orders"),
        )
    )


def with_signed_delta(movements: DataFrame) -> DataFrame:
    """Movements with a ``signed`` column: the stock change each row stands for."""
    return movements.withColumn("signed", signed_delta())
