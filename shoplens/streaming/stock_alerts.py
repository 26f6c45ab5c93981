"""Alerts for products that a store sold out of and didn't get back for a week, from the streamed ledger."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.measures import signed_delta
from shoplens.operators.stock import sell_outs
from shoplens.plans.storage import output_dir
from shoplens.sources.schemas import INVENTORY_MOVEMENTS
from shoplens.streaming.common import batch_path, read_batches, run_to_end, table_stream_path

#: Hours without stock after which an alert is due.
ALERT_HOURS = 168

_PAIR = (T.StructField("store_id", T.LongType()), T.StructField("product_id", T.LongType()))
_MOVES = T.StructType([T.StructField("movement_id", T.LongType()), *_PAIR, T.StructField("at", T.TimestampNTZType()), T.StructField("signed", T.LongType())])
_SELL_OUTS = T.StructType(
    [*_PAIR, T.StructField("sold_out_at", T.TimestampNTZType()), T.StructField("restocked_at", T.TimestampNTZType()), T.StructField("batch_id", T.LongType())]
)


def _follow(spark: SparkSession, target: str, batch: DataFrame, batch_id: int) -> None:
    """Store a batch of movements, then the sell-outs of every pair that it touches.

    A late movement can change all that followed it, so a touched pair is worked
    out again from its stored movements. A row without a time says that the pair
    was looked at. A batch that runs again replaces what it wrote.
    """
    moves = batch.select("movement_id", "store_id", "product_id", F.col("movement_datetime").alias("at"), signed_delta().alias("signed"))
    moves.write.mode("overwrite").parquet(batch_path(target, "ledger", batch_id))
    stored = spark.read.schema(_MOVES).parquet(batch_path(target, "ledger", batch_id))
    touched = stored.select("store_id", "product_id").distinct()
    history = read_batches(spark, target, "ledger", _MOVES).select(*_MOVES.names).join(touched, ["store_id", "product_id"], "left_semi")
    found = sell_outs(history).unionByName(touched, allowMissingColumns=True)
    found.write.mode("overwrite").parquet(batch_path(target, "sell_outs", batch_id))


def current_sell_outs(spark: SparkSession, target: str) -> DataFrame:
    """Every pair's sell-outs as the last batch that touched the pair left them."""
    rows = read_batches(spark, target, "sell_outs", _SELL_OUTS)
    newest = rows.groupBy("store_id", "product_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, ["store_id", "product_id", "batch_id"]).where("sold_out_at IS NOT NULL").drop("batch_id")


def run_stock_alerts(spark: SparkSession, source_path: str, target: str, hours: int = ALERT_HOURS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the ledger stream over every file now under ``source_path``; write and return the alerts.

    An alert is a time of at least ``hours`` in which a store had no known stock
    of a product it had sold out of; one that lasts is measured up to the latest
    movement of the whole ledger. Movements count once per id and at their own
    time, however late they arrive. Rerunning with the same ``target`` resumes
    after the last finished batch.
    """
    reader = spark.readStream.schema(INVENTORY_MOVEMENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(source_path)
        .writeStream.foreachBatch(lambda batch, batch_id: _follow(spark, target, batch, batch_id))
        .option("checkpointLocation", os.path.join(target, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    latest = read_batches(spark, target, "ledger", _MOVES).select(F.max("at")).scalar()
    due = F.col("sold_out_at") + F.expr(f"INTERVAL {hours} HOURS") <= F.coalesce("restocked_at", latest)
    path = os.path.join(target, "alerts")
    current_sell_outs(spark, target).where(due).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stream_stock_alerts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Stock alerts over the ``inventory_movements`` table stored under ``root``, read as a stream."""
    target = output_dir(spark, target, "stream_stock_alerts")
    return run_stock_alerts(spark, table_stream_path(root, "inventory_movements"), target)
