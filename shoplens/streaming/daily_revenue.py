"""Daily revenue per store from order lines read as a stream against the order headers."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.plans.storage import batch_ids, output_dir
from shoplens.sources.schemas import ORDER_ITEMS
from shoplens.sources.tables import read_table
from shoplens.streaming.common import batch_path, read_batches, run_to_end, table_stream_path

# One row per order and batch: what its lines sum to, and the store and date of its header if that is known.
ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("revenue", T.DecimalType(38, 2)),
        T.StructField("lines", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("known", T.BooleanType()),
    ]
)


def daily_store_revenue(contributions: DataFrame) -> DataFrame:
    """Fold per-order contributions into one row per (store, order date); null store is its own group."""
    per_order = contributions.groupBy("order_id", "store_id", "order_date").agg(
        F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines")
    )
    return per_order.groupBy("store_id", "order_date").agg(
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("lines").cast("bigint").alias("lines"),
    )


def match_headers(orders: DataFrame, headers: DataFrame) -> DataFrame:
    """Add store and date to summed orders (order_id, revenue, lines); ``known`` says whether the header exists.

    Headers of other orders go first, so a small batch does not shuffle all of them.
    """
    own = headers.join(orders.select("order_id"), "order_id", "left_semi")
    dated = own.select("order_id", "store_id", F.to_date("order_datetime").alias("order_date"), F.lit(True).alias("known"))
    return orders.join(dated, "order_id", "left").withColumn("known", F.coalesce("known", F.lit(False)))


def run_store_daily_revenue(
    spark: SparkSession,
    lines_path: str,
    read_headers,
    target: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream order lines from ``lines_path`` and match each to its order header.

    ``read_headers()`` returns the order headers as they stand when it is
    called. Lines are summed per order before they meet the headers. Each
    batch stores its orders under its own id, split into those whose header
    is known and those that wait; the next batch takes over the waiting ones.
    When the source is drained, the orders that still wait are matched once
    more for the daily table alone, so a header that arrives after the last
    line counts on the next run and stays counted once. Lines of orders that
    never arrive never count.
    """
    reader = spark.readStream.schema(ORDER_ITEMS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(lines_path).select("order_id", "line_amount")

    def process(batch: DataFrame, batch_id: int) -> None:
        orders = batch.select("order_id", F.col("line_amount").alias("revenue"), F.lit(1).cast("bigint").alias("lines"))
        if batch_id > 0:
            orders = orders.unionByName(_waiting(spark, target, batch_id - 1))
        summed = orders.groupBy("order_id").agg(
            F.sum("revenue").cast("decimal(38,2)").alias("revenue"), F.sum("lines").alias("lines")
        )
        match_headers(summed, read_headers()).write.mode("overwrite").partitionBy("known").parquet(
            batch_path(target, "orders", batch_id)
        )

    query = (
        lines.writeStream.foreachBatch(process)
        .option("checkpointLocation", os.path.join(target, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    matched = read_batches(spark, target, "orders", ORDER_SCHEMA).where("known").select(*ORDER_SCHEMA.fieldNames())
    done = batch_ids(spark, os.path.join(target, "orders"))
    if done:
        late = match_headers(_waiting(spark, target, done[-1]), read_headers()).where("known")
        matched = matched.unionByName(late)
    path = os.path.join(target, "daily")
    daily_store_revenue(matched).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _waiting(spark: SparkSession, target: str, batch_id: int) -> DataFrame:
    """Summed orders that had no header when batch ``batch_id`` ended; fails if that batch's folder is gone."""
    stored = spark.read.schema(ORDER_SCHEMA).parquet(batch_path(target, "orders", batch_id))
    return stored.where("not known").select("order_id", "revenue", "lines")


def stream_store_daily_revenue(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Daily store revenue over the tables stored under ``root``, order lines read as a stream."""
    target = output_dir(spark, target, "stream_store_daily_revenue")
    return run_store_daily_revenue(
        spark,
        table_stream_path(root, "order_items"),
        lambda: read_table(spark, root, "order_headers"),
        target,
    )


STREAM_STORE_DAILY_REVENUE_SQL = """
SELECT o.store_id, CAST(o.order_datetime AS DATE) AS order_date, CAST(SUM(i.line_amount) AS DECIMAL(38,2)) AS revenue,
       COUNT(DISTINCT o.order_id) AS orders, COUNT(*) AS lines
FROM order_items i JOIN order_headers o ON i.order_id = o.order_id
GROUP BY o.store_id, order_date
"""
