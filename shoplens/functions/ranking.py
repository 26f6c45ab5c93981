"""Ranking helpers that keep large inputs spread over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def global_rank_desc(df: DataFrame, value: str, rank_col: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``rank() OVER (ORDER BY value DESC NULLS LAST)`` without a single-task window.

    A plain unpartitioned window sends every row to one task. Here rows are
    split into value ranges cut at approximate quantiles; any monotone split
    is exact, because equal values always fall in the same range. Each range
    is ranked on its own and shifted by the number of rows in higher ranges.

    The cut points are one array of ``buckets - 1`` values, taken by a scalar
    subquery of the same plan; the per-range row counts (at most
    ``buckets + 1`` rows) are broadcast. Both sizes are fixed by ``buckets``.
    Nulls rank after all values, as one tie.
    """
    as_double = F.col(value).cast("double")
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.select(F.percentile_approx(as_double, probs, 10 * buckets)).scalar()
    null_range = -1
    position = F.size(F.filter(F.col("_cuts"), lambda c: c <= as_double))
    keyed = (
        df.withColumn("_cuts", F.coalesce(cuts, F.array().cast("array<double>")))
        .withColumn("_range", F.when(F.col(value).isNull(), F.lit(null_range)).otherwise(position))
        .drop("_cuts")
    )
    counts = keyed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # Ranges in rank order: highest values first, the null range last.
    higher_first = Window.orderBy(F.when(F.col("_range") == null_range, 1).otherwise(0), F.desc("_range")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(higher_first), F.lit(0)).alias("_offset"))
    local = F.rank().over(Window.partitionBy("_range").orderBy(F.desc(value)))
    return (
        keyed.join(F.broadcast(offsets), "_range", "inner")
        .withColumn(rank_col, (local + F.col("_offset")).cast("int"))
        .drop("_range", "_offset")
    )
