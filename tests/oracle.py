"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

from shoplens.sources.schemas import TABLE_NAMES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, name + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, int):
        return Decimal(v)
    if isinstance(v, (dt.datetime, dt.date, str)):
        return v
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same(spark_df, con, sql: str) -> int:
    got_rows = [tuple(r) for r in spark_df.collect()]
    res = con.sql(sql)
    want_cols = [c.lower() for c in res.columns]
    want_rows = res.fetchall()
    assert [c.lower() for c in spark_df.columns] == want_cols, (spark_df.columns, want_cols)
    got, want = normalise(got_rows), normalise(want_rows)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"rows differ: {len(got_rows)} vs {len(want_rows)}; missing {missing}; extra {extra}")
    return len(got_rows)
