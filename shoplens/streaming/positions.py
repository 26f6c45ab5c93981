"""Stock positions per store and product, kept current from the movement ledger read as a stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.measures import signed_delta
from shoplens.plans.storage import output_dir
from shoplens.sources.schemas import INVENTORY_MOVEMENTS
from shoplens.streaming.common import batch_path, read_batches, run_to_end, table_stream_path

POSITION_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("net_quantity_change", T.LongType()),
        T.StructField("movements", T.LongType()),
        T.StructField("last_movement_at", T.TimestampNTZType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def positions_stream(movements: DataFrame) -> DataFrame:
    """Streaming positions: each movement id counts once, late rows count in full.

    The ledger is delivered at least once, so copies of a movement id are
    dropped by the stream's de-duplication state before aggregation. No
    watermark is used, because a late movement must still count.
    """
    return (
        movements.dropDuplicates(["movement_id"])
        .withColumn("signed", signed_delta())
        .groupBy("store_id", "product_id")
        .agg(
            F.sum("signed").alias("net_quantity_change"),
            F.count("movement_id").alias("movements"),
            F.max("movement_datetime").alias("last_movement_at"),
        )
    )


def current_positions(spark: SparkSession, target: str) -> DataFrame:
    """The latest position of every (store, product) from the change batches under ``target``."""
    changes = read_batches(spark, target, "changes", POSITION_SCHEMA)
    latest = changes.groupBy("store_id", "product_id").agg(
        F.max_by(F.struct("net_quantity_change", "movements", "last_movement_at"), "batch_id").alias("p")
    )
    return latest.select("store_id", "product_id", "p.net_quantity_change", "p.movements", "p.last_movement_at")


def run_inventory_positions(
    spark: SparkSession, source_path: str, target: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the positions stream over every file now under ``source_path``; write and return the table.

    Each micro-batch writes the positions it changed under ``changes/``; once
    the source is drained the latest value per key is written as the
    ``positions`` table. Rerunning with the same ``target`` resumes from its
    checkpoint.
    """
    reader = spark.readStream.schema(INVENTORY_MOVEMENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = positions_stream(reader.parquet(source_path))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(
            batch_path(target, "changes", batch_id)
        )

    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_changes)
        .option("checkpointLocation", os.path.join(target, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    path = os.path.join(target, "positions")
    current_positions(spark, target).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stream_inventory_positions(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Positions over the ``inventory_movements`` table stored under ``root``, read as a stream."""
    target = output_dir(spark, target, "stream_inventory_positions")
    return run_inventory_positions(spark, table_stream_path(root, "inventory_movements"), target)


STREAM_INVENTORY_POSITIONS_SQL = """
WITH m AS (SELECT DISTINCT ON (movement_id) * FROM inventory_movements ORDER BY movement_id)
SELECT store_id, product_id,
       SUM(CASE WHEN movement_type IN ('inbound', 'return') THEN quantity_delta ELSE -quantity_delta END) AS net_quantity_change,
       COUNT(*) AS movements, MAX(movement_datetime) AS last_movement_at
FROM m GROUP BY store_id, product_id
"""
