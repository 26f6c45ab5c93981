"""Helpers shared by the streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplens.plans.storage import batch_ids


def table_stream_path(root: str, name: str) -> str:
    """A stream source path for the table ``name`` stored under ``root`` as ``NAME.parquet``.

    The file stream source needs a folder or a glob; the one-character class
    turns the table's own path into a glob that matches exactly that path.
    """
    return os.path.join(root, f"{name}.parque[t]")


def batch_path(root: str, kind: str, batch_id: int) -> str:
    return os.path.join(root, kind, f"batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str, kind: str, schema: T.StructType) -> DataFrame:
    """Every micro-batch folder of ``kind`` under ``root`` as one DataFrame (empty before the first)."""
    path = os.path.join(root, kind)
    if not batch_ids(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its source, re-raising its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
