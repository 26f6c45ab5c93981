"""Shopping spells: a customer's orders without a long pause between them, from the streamed order headers."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans.storage import batch_ids, output_dir
from shoplens.sources.schemas import ORDER_HEADERS
from shoplens.streaming.common import batch_path, run_to_end, table_stream_path

#: A pause of this many hours ends a spell.
PAUSE_HOURS = 720


def spells(orders: DataFrame, pause_hours: int = PAUSE_HOURS) -> DataFrame:
    """``customer_id, spell_start, spell_end, orders`` of each spell, from a stream or a table of order headers.

    Orders without a customer are left out. A late order counts in full, however
    late, and may join two spells; so there is no watermark, and a stream keeps
    one row of state for each spell.
    """
    placed = orders.where(F.col("customer_id").isNotNull())
    # Session windows that touch are one, but a pause of the full length ends a spell.
    spell = F.session_window("order_datetime", f"{pause_hours} hours -1 microseconds")
    return placed.groupBy("customer_id", spell).agg(
        F.min("order_datetime").alias("spell_start"), F.max("order_datetime").alias("spell_end"), F.count(F.lit(1)).alias("orders")
    ).drop("session_window")


def run_shopping_spells(spark: SparkSession, source_path: str, target: str, pause_hours: int = PAUSE_HOURS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over every file now under ``source_path``; write and return the table of spells.

    Each micro-batch writes all spells as they stand under its own id, so a batch
    that runs again after a stop replaces its output; the newest one is the
    result. Rerunning with the same ``target`` resumes from its checkpoint.
    """
    reader = spark.readStream.schema(ORDER_HEADERS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        spells(reader.parquet(source_path), pause_hours)
        .writeStream.outputMode("complete")
        .foreachBatch(lambda batch, batch_id: batch.write.mode("overwrite").parquet(batch_path(target, "spells", batch_id)))
        .option("checkpointLocation", os.path.join(target, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    done = batch_ids(spark, os.path.join(target, "spells"))
    if not done:
        return spells(spark.createDataFrame([], ORDER_HEADERS), pause_hours)
    return spark.read.parquet(batch_path(target, "spells", done[-1]))


def stream_shopping_spells(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Shopping spells over the ``order_headers`` table stored under ``root``, read as a stream."""
    target = output_dir(spark, target, "stream_shopping_spells")
    return run_shopping_spells(spark, table_stream_path(root, "order_headers"), target)
