"""Split the streamed movement ledger into clean rows and quarantined rows with a problem code."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.plans.storage import output_dir
from shoplens.sources.schemas import INVENTORY_MOVEMENTS
from shoplens.sources.tables import read_table
from shoplens.streaming.common import batch_path, read_batches, run_to_end, table_stream_path

MOVEMENT_COLUMNS = tuple(INVENTORY_MOVEMENTS.fieldNames())

# Problem codes, in the order they are tested.
PROBLEMS: tuple[str, ...] = ("negative_inbound", "non_positive_return", "null_type", "unknown_store", "unknown_product")

QUARANTINE_SCHEMA = T.StructType([*INVENTORY_MOVEMENTS.fields, T.StructField("problem", T.StringType())])


def flag_problems(movements: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Movements with a ``problems`` array of every code that applies (empty when clean).

    The store and product lists are joined as static sides of the stream and
    only mark whether the id is known.
    """
    known_stores = stores.select("store_id", F.lit(True).alias("_store_known")).dropDuplicates(["store_id"])
    known_products = products.select("product_id", F.lit(True).alias("_product_known")).dropDuplicates(["product_id"])
    flagged = movements.join(known_stores, "store_id", "left").join(known_products, "product_id", "left")
    mtype, delta = F.col("movement_type"), F.col("quantity_delta")
    tests = {
        "negative_inbound": (mtype == "inbound") & (delta < 0),
        "non_positive_return": (mtype == "return") & (delta <= 0),
        "null_type": mtype.isNull(),
        "unknown_store": F.col("_store_known").isNull(),
        "unknown_product": F.col("_product_known").isNull(),
    }
    codes = F.array(*[F.when(tests[p], F.lit(p)) for p in PROBLEMS])
    return flagged.select(*MOVEMENT_COLUMNS, F.filter(codes, lambda c: c.isNotNull()).alias("problems"))


def run_movement_quarantine(
    spark: SparkSession,
    source_path: str,
    stores: DataFrame,
    products: DataFrame,
    target: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream movements from ``source_path``, one copy per movement id; write clean and quarantine tables.

    Returns the quarantine after the source is drained: one row per movement
    and problem.
    """
    reader = spark.readStream.schema(INVENTORY_MOVEMENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    movements = reader.parquet(source_path).dropDuplicates(["movement_id"])
    flagged = flag_problems(movements, stores, products)

    def split(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.where(F.size("problems") == 0).select(*MOVEMENT_COLUMNS).write.mode("overwrite").parquet(
                batch_path(target, "clean", batch_id)
            )
            batch.select(*MOVEMENT_COLUMNS, F.explode("problems").alias("problem")).write.mode("overwrite").parquet(
                batch_path(target, "quarantine", batch_id)
            )
        finally:
            batch.unpersist()

    query = (
        flagged.writeStream.foreachBatch(split)
        .option("checkpointLocation", os.path.join(target, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return read_batches(spark, target, "quarantine", QUARANTINE_SCHEMA).select(*QUARANTINE_SCHEMA.fieldNames())


def stream_movement_quarantine(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Quarantine over the tables stored under ``root``, the movement ledger read as a stream."""
    target = output_dir(spark, target, "stream_movement_quarantine")
    return run_movement_quarantine(
        spark,
        table_stream_path(root, "inventory_movements"),
        read_table(spark, root, "stores"),
        read_table(spark, root, "products"),
        target,
    )


STREAM_MOVEMENT_QUARANTINE_SQL = """
WITH m AS (SELECT DISTINCT ON (movement_id) * FROM inventory_movements ORDER BY movement_id),
f AS (
  SELECT m.*, s.store_id IS NULL AS no_store, p.product_id IS NULL AS no_product
  FROM m LEFT JOIN (SELECT DISTINCT store_id FROM stores) s ON m.store_id = s.store_id
  LEFT JOIN (SELECT DISTINCT product_id FROM products) p ON m.product_id = p.product_id
)
SELECT movement_id, store_id, product_id, movement_datetime, movement_type, quantity_delta, problem FROM (
  SELECT *, 'negative_inbound' AS problem FROM f WHERE movement_type = 'inbound' AND quantity_delta < 0
  UNION ALL SELECT *, 'non_positive_return' FROM f WHERE movement_type = 'return' AND quantity_delta <= 0
  UNION ALL SELECT *, 'null_type' FROM f WHERE movement_type IS NULL
  UNION ALL SELECT *, 'unknown_store' FROM f WHERE no_store
  UNION ALL SELECT *, 'unknown_product' FROM f WHERE no_product
)
"""
