"""Stored daily summaries of buyers, from which any period's buyers can be estimated."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.measures import count_rows
from shoplens.plans.storage import output_dir, table_path, write_table
from shoplens.sources.tables import RetailTables

#: Each sketch has 2^14 registers: a standard error of 0.8 percent in at most 16 KB.
SKETCH_SIZE = 14


def daily_buyers(t: RetailTables) -> DataFrame:
    """One row per segment and date with an order: ``orders`` and a sketch of the customers who placed them."""
    orders = t.order_headers.select("customer_id", F.to_date("order_datetime").alias("order_date"))
    return (
        orders.join(t.customers.select("customer_id", "segment"), "customer_id")
        .groupBy("segment", "order_date")
        .agg(F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("buyers"), count_rows().alias("orders"))
    )


def buyers_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per segment, different buyers (estimated) and orders (exact) from ``first`` to ``last``, from the daily summaries alone."""
    period = summaries.where(F.col("order_date").between(first, last))
    return period.groupBy("segment").agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("active_buyers"), F.sum("orders").alias("orders"))


def rolling_active_buyers(spark: SparkSession, root: str, target: str | None = None, days: int = 30) -> DataFrame:
    """Write the daily summaries to ``target/daily_buyers``; per segment and date, count the last ``days`` days from them.

    Returns ``segment, order_date, active_buyers, orders`` for each date with an
    order. Orders of unknown customers are left out; a null segment is one of its
    own. A rerun replaces the summaries.
    """
    path = table_path(output_dir(spark, target, "rolling_active_buyers"), "daily_buyers")
    write_table(daily_buyers(RetailTables.from_parquet(spark, root)), path)
    recent = Window.partitionBy("segment").orderBy("day").rangeBetween(1 - days, 0)
    summaries = spark.read.parquet(path).withColumn("day", F.datediff("order_date", F.lit("1970-01-01").cast("date")))
    return summaries.select(
        "segment", "order_date", F.hll_sketch_estimate(F.hll_union_agg("buyers").over(recent)).alias("active_buyers"), F.sum("orders").over(recent).alias("orders")
    )
