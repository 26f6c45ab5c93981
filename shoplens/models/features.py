"""Feature tables for the models, built with DataFrame expressions only."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.measures import count_rows
from shoplens.operators.common import line_totals_per_order
from shoplens.sources.tables import RetailTables

# Default split point between history and the period that is predicted or scored.
DEFAULT_CUTOFF = dt.datetime(2025, 7, 1)


def cutoff_literal(cutoff: dt.datetime) -> F.Column:
    return F.lit(cutoff).cast("timestamp_ntz")


def staged(df: DataFrame, stage_dir: str | None) -> DataFrame:
    """``df`` written once to ``stage_dir`` and read back, or ``df`` itself when no folder is given.

    Fitting reads its input several times (category counts, bin bounds, one
    pass per tree level); a stored copy keeps those passes from re-running the
    feature joins and cuts the lineage, so a lost executor re-reads files
    instead of recomputing the joins.
    """
    if not stage_dir:
        return df
    df.write.mode("overwrite").parquet(stage_dir)
    return df.sparkSession.read.parquet(stage_dir)


def line_features(t: RetailTables) -> DataFrame:
    """Every line of a known order with features of the line, its order (not its status) and its product."""
    orders = t.order_headers.select(
        "order_id", "order_datetime", "sales_channel", "payment_method", F.col("store_id").cast("string").alias("store")
    )
    order_size = line_totals_per_order(t).select(
        "order_id", F.col("lines").alias("order_lines"), F.col("net_revenue").cast("double").alias("order_revenue")
    )
    products = t.products.select(
        "product_id",
        "category",
        "brand",
        F.col("unit_price").cast("double").alias("list_price"),
        F.col("unit_cost").cast("double").alias("unit_cost"),
    )
    gross = F.col("unit_price").cast("double") * F.col("quantity")
    return (
        t.order_items.join(orders, "order_id", "inner")
        .join(order_size, "order_id", "left")
        .join(products, "product_id", "left")
        .select(
            "order_item_id",
            "order_id",
            "order_datetime",
            F.col("quantity").cast("double").alias("quantity"),
            F.col("unit_price").cast("double").alias("unit_price"),
            F.coalesce(F.col("discount").cast("double"), F.lit(0.0)).alias("discount"),
            F.col("line_amount").cast("double").alias("line_amount"),
            F.coalesce(F.col("discount").cast("double") / F.when(gross != 0, gross), F.lit(0.0)).alias("discount_rate"),
            (F.col("unit_price").cast("double") / F.col("list_price")).alias("price_ratio"),
            "list_price",
            "unit_cost",
            (F.col("list_price") - F.col("unit_cost")).alias("list_margin"),
            F.col("order_lines").cast("double").alias("order_lines"),
            "order_revenue",
            F.dayofweek("order_datetime").cast("double").alias("weekday"),
            F.hour("order_datetime").cast("double").alias("hour"),
            F.month("order_datetime").cast("double").alias("month"),
            F.coalesce("category", F.lit("unknown")).alias("category"),
            F.coalesce("brand", F.lit("unknown")).alias("brand"),
            F.coalesce("sales_channel", F.lit("unknown")).alias("sales_channel"),
            F.coalesce("payment_method", F.lit("unknown")).alias("payment_method"),
            F.coalesce("store", F.lit("unknown")).alias("store"),
        )
    )


def customer_history(t: RetailTables, cutoff: dt.datetime) -> DataFrame:
    """Per customer, from orders strictly before ``cutoff`` only: recency, frequency, spend and more."""
    before = t.order_headers.where(F.col("order_datetime") < cutoff_literal(cutoff)).where(
        F.col("customer_id").isNotNull()
    )
    revenue = line_totals_per_order(t).select("order_id", "net_revenue", "units")

    def days_before(c: str) -> F.Column:
        return F.datediff(F.to_date(cutoff_literal(cutoff)), F.to_date(c)).cast("double")

    return (
        before.join(revenue, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            count_rows().cast("double").alias("orders"),
            F.max("order_datetime").alias("last_order_at"),
            F.min("order_datetime").alias("first_order_at"),
            F.coalesce(F.sum("net_revenue").cast("double"), F.lit(0.0)).alias("revenue"),
            F.coalesce(F.sum("units").cast("double"), F.lit(0.0)).alias("units"),
            F.size(F.collect_set("sales_channel")).cast("double").alias("channels"),
            F.count(F.when(F.col("order_datetime") >= cutoff_literal(cutoff - dt.timedelta(days=90)), 1))
            .cast("double")
            .alias("orders_90d"),
            F.count(F.when(F.col("order_datetime") >= cutoff_literal(cutoff - dt.timedelta(days=180)), 1))
            .cast("double")
            .alias("orders_180d"),
            F.count(F.when(F.col("order_datetime") >= cutoff_literal(cutoff - dt.timedelta(days=365)), 1))
            .cast("double")
            .alias("orders_365d"),
            F.coalesce(
                F.sum(
                    F.when(
                        F.col("order_datetime") >= cutoff_literal(cutoff - dt.timedelta(days=180)), F.col("net_revenue")
                    )
                ).cast("double"),
                F.lit(0.0),
            ).alias("revenue_180d"),
        )
        .withColumn("recency_days", days_before("last_order_at"))
        .withColumn("tenure_days", days_before("first_order_at"))
        .withColumn("avg_order_value", F.col("revenue") / F.col("orders"))
        .withColumn("mean_gap_days", F.when(F.col("orders") > 1, (F.col("tenure_days") - F.col("recency_days")) / (F.col("orders") - 1)))
        .withColumn("recency_over_gap", F.col("recency_days") / F.greatest(F.col("mean_gap_days"), F.lit(1.0)))
    )
