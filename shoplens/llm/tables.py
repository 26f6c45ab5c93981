"""Small Spark helpers that the text operators share."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.session import checkpoint_root


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the text tables stored as ``NAME.parquet`` under ``folder``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in shared storage and read back.

    The result no longer depends on the steps that made it, and it outlives the
    executors. The folder is the one in ``spark.checkpoint.dir``, which must be
    set: any other could be local to one machine.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), "text-operators", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Two hashes that name a row by its id and text, null included, so that
#: results worked out elsewhere find their way back to it.
PLACE = ("place_id", "place_text")


def packed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns ``place_id, place_text, id, text, carried``; ``carried`` holds all but the text.

    Whatever the input calls its other columns, they can't clash with an operator's own.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    ident = F.col(f"`{id_col}`")
    return docs.select(
        F.xxhash64(ident).alias("place_id"),
        F.xxhash64(ident, F.col(f"`{text_col}`")).alias("place_text"),
        ident.cast("bigint").alias("id"),
        F.col(f"`{text_col}`").cast("string").alias("text"),
        F.struct(*others).alias("carried"),
    )


def unpacked(df: DataFrame, docs: DataFrame, text_col: str, text: str | None, results: list[str]) -> DataFrame:
    """The columns of ``docs`` in their order, then ``results``.

    ``text`` names the column that takes the text's place (None drops it). An
    input column with a result's name gives way to the result.
    """
    columns = []
    for c in docs.columns:
        if c == text_col:
            columns += [F.col(text).alias(c)] if text else []
        elif c not in results:
            columns.append(F.col("carried").getField(c).alias(c))
    return df.select(*columns, *results)


def with_fields(df: DataFrame, keep: list[str], more: str) -> T.StructType:
    """The schema of columns ``keep`` of ``df`` followed by the DDL columns ``more``."""
    return T.StructType([df.schema[c] for c in keep] + T.StructType.fromDDL(more).fields)
