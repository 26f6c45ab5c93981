"""Running totals within a key, for keys of any size.

A plain window sorts all rows of a key in one task. Here a key's rows are divided
into buckets that follow each other. Windows run within each bucket, and one row
per bucket carries the totals on, so a hot key spreads over as many tasks as it
has buckets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: How a total over earlier buckets joins the one within a bucket.
_COMBINE: dict[str, Callable[[Column, Column], Column]] = {
    "sum": lambda before, own: F.coalesce(before + own, before, own),
    "max": F.greatest,
    "min": F.least,
}


def with_running(
    df: DataFrame, keys: list[str], bucket: str, order: list[str], totals: dict[str, tuple[str, str]], later: dict[str, tuple[str, str]] | None = None, before: bool = False
) -> DataFrame:
    """``df`` with a column for each of ``totals``: the sum, max or min (``(kind, column)``) of a key's rows up to each row.

    Rows of a key follow each other by ``bucket``, then ``order``; together these
    must leave no ties that matter. The totals in ``later`` run from the last row
    instead; with ``before`` a total leaves out the row itself. Nulls are skipped; a
    total over nothing is null. Keys and buckets may not be null. ``df`` is
    worked out twice, so a caller that chains totals stores what lies between.
    """
    both = {**totals, **(later or {})}

    def running(c: Column, name: str, within: list[str], by: list[str], last: int) -> Column:
        directed = F.desc if name in (later or {}) else F.asc
        return c.over(Window.partitionBy(*within).orderBy(*map(directed, by)).rowsBetween(Window.unboundedPreceding, last))

    def total(name: str, column: str) -> Column:
        return getattr(F, both[name][0])(column)

    per_bucket = df.groupBy(*keys, bucket).agg(*(total(name, both[name][1]).alias(f"_{name}") for name in both))
    carried = per_bucket.select(*keys, bucket, *(running(total(name, f"_{name}"), name, keys, [bucket], -1).alias(f"_{name}") for name in both))
    within = df.select("*", *(running(total(name, both[name][1]), name, [*keys, bucket], order, -1 if before else 0).alias(name) for name in both))
    joined = within.join(carried, [*keys, bucket])
    return joined.select(*df.columns, *(_COMBINE[both[name][0]](F.col(f"_{name}"), F.col(name)).alias(name) for name in both))
