"""Which rows pass every data check together with the rows they depend on.

An order needs a sound line, a line needs its order, and so on, so dropping a
row can take others with it. All rows that depend on each other share an order
id, except returns, on which nothing depends. The largest consistent set can
therefore be worked out per order at once instead of dropping rows until
nothing changes. Comparisons with null pass, as in the data checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.validation import LINE_AMOUNT_TOLERANCE, SHIPPED_STATUSES
from shoplens.sources.tables import RetailTables


def _no(check: Column) -> Column:
    """True unless ``check`` finds a fault; a check without a result finds none."""
    return ~F.coalesce(check, F.lit(False))


def _with_flag(df: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """``df`` with a boolean ``flag``: whether its ``key`` is among ``keys``."""
    known = keys.select(key).distinct().withColumn(flag, F.lit(True))
    return df.join(known, key, "left").select(*df.columns, F.col(flag).isNotNull().alias(flag))


def _sound_shipment() -> Column:
    return _no(F.col("shipped_at") < F.col("ordered_at")) & _no(F.col("delivered") & F.col("delivered_at").isNull())


def _lines_with_soundness(t: RetailTables) -> DataFrame:
    expected = F.col("unit_price") * F.col("quantity") - F.col("discount")
    sound = F.col("sound") & _no(F.col("line_amount") <= 0) & _no(F.abs(F.col("line_amount") - expected) > LINE_AMOUNT_TOLERANCE)
    return _with_flag(t.order_items, t.products, "product_id", "sound").withColumn("sound", sound)


def consistent_orders(t: RetailTables) -> DataFrame:
    """Ids of the orders that stay, with ``ordered_at`` and whether they are ``delivered``.

    Order headers that share an id are judged together.
    """
    orders = (
        _with_flag(t.order_headers, t.customers, "customer_id", "known")
        .groupBy("order_id")
        .agg(
            F.bool_and("known").alias("known"),
            F.max("order_datetime").alias("ordered_at"),
            F.coalesce(F.bool_or(F.col("status") == "delivered"), F.lit(False)).alias("delivered"),
            F.coalesce(F.bool_or(F.col("status").isin(*SHIPPED_STATUSES)), F.lit(False)).alias("must_ship"),
        )
        .where("known")
    )
    sound_lines = _lines_with_soundness(t).where("sound").select("order_id")
    sound_shipments = t.shipments.join(orders, "order_id").where(_sound_shipment())
    stocked = orders.join(sound_lines, "order_id", "left_semi")
    return _with_flag(stocked, sound_shipments, "order_id", "shipped").where(~F.col("must_ship") | F.col("shipped")).select("order_id", "ordered_at", "delivered")


def judged_headers(t: RetailTables, orders: DataFrame) -> DataFrame:
    """Order headers with ``kept``."""
    return _with_flag(t.order_headers, orders, "order_id", "kept")


def judged_lines(t: RetailTables, orders: DataFrame) -> DataFrame:
    """Order lines with ``kept``."""
    lines = _with_flag(_lines_with_soundness(t), orders, "order_id", "kept")
    return lines.withColumn("kept", F.col("kept") & F.col("sound")).drop("sound")


def judged_shipments(t: RetailTables, orders: DataFrame) -> DataFrame:
    """Shipments with ``kept``."""
    return t.shipments.join(orders, "order_id", "left").select(*t.shipments.columns, (F.col("delivered").isNotNull() & _sound_shipment()).alias("kept"))


def judged_returns(t: RetailTables, kept_lines: DataFrame) -> DataFrame:
    """Returns with ``kept``, given the order lines that stay."""
    lines = kept_lines.groupBy("order_item_id").agg(F.max("quantity").alias("bought"), F.max("line_amount").alias("paid"), F.lit(True).alias("known"))
    sound = F.col("known").isNotNull() & _no(F.col("quantity_returned") > F.col("bought")) & _no(F.col("refund_amount") > F.col("paid"))
    return t.item_returns.join(lines, "order_item_id", "left").select(*t.item_returns.columns, sound.alias("kept"))


def judged_movements(t: RetailTables) -> DataFrame:
    """Stock movements with ``kept``: false where the sign contradicts the type."""
    wrong = ((F.col("movement_type") == "inbound") & (F.col("quantity_delta") < 0)) | ((F.col("movement_type") == "return") & (F.col("quantity_delta") <= 0))
    return t.inventory_movements.withColumn("kept", _no(wrong))
