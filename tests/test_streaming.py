"""Streaming jobs: results after the source is drained, across restarts and split input files."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shoplens.sources.tables import read_table
from shoplens.streaming import daily_revenue, positions, quarantine
from tests.builders import D, header, line, tables
from tests.conftest import data_dir
from tests.oracle import assert_same, duck


def _split(df, folder, parts, key):
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        df.where(F.pmod(F.xxhash64(key), F.lit(parts)) == i).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def test_positions_count_each_movement_once_across_restarts(spark, tmp_path):
    root = data_dir("odd")
    movements = read_table(spark, root, "inventory_movements")
    src = str(tmp_path / "src")
    # Deliver the ledger at least once: every row, plus a second copy of a slice of it in a later file.
    _split(movements, src, 3, "movement_id")
    target = str(tmp_path / "out")
    positions.run_inventory_positions(spark, os.path.join(src, "part[01]"), target, max_files_per_trigger=1)
    movements.where(F.pmod(F.col("movement_id"), F.lit(5)) == 0).write.parquet(os.path.join(src, "part3"))
    result = positions.run_inventory_positions(spark, os.path.join(src, "part*"), target, max_files_per_trigger=1)
    assert_same(result, duck(root), positions.STREAM_INVENTORY_POSITIONS_SQL)


def test_daily_revenue_counts_lines_that_arrive_before_their_order(spark, tmp_path):
    root = data_dir("sf0.001")
    items = read_table(spark, root, "order_items")
    headers = read_table(spark, root, "order_headers")
    src = str(tmp_path / "lines")
    _split(items, src, 2, "order_item_id")
    target = str(tmp_path / "out")
    early = headers.where(F.pmod(F.col("order_id"), F.lit(2)) == 0)
    daily_revenue.run_store_daily_revenue(spark, os.path.join(src, "part0"), lambda: early, target)
    result = daily_revenue.run_store_daily_revenue(spark, os.path.join(src, "part*"), lambda: headers, target)
    assert_same(result, duck(root), daily_revenue.STREAM_STORE_DAILY_REVENUE_SQL)


def test_daily_revenue_counts_a_header_that_arrives_after_the_last_line_once(spark, tmp_path):
    src, target = str(tmp_path / "lines"), str(tmp_path / "out")

    def arrive(part, *lines):
        tables(spark, order_items=list(lines)).order_items.coalesce(1).write.parquet(os.path.join(src, part))

    def run(*headers):
        known = tables(spark, order_headers=list(headers)).order_headers
        rows = daily_revenue.run_store_daily_revenue(spark, os.path.join(src, "*"), lambda: known, target).collect()
        return sorted((r.store_id, r.revenue, r.orders, r.lines) for r in rows)

    first, second = header(1, store_id=1), header(2, store_id=2)
    arrive("a", line(10, 1), line(20, 2), line(21, 2), line(30, 3))
    assert run(first) == [(1, D(100), 1, 1)]
    both = [(1, D(100), 1, 1), (2, D(200), 1, 2)]
    assert run(first, second) == both
    assert run(first, second) == both
    arrive("b", line(22, 2))
    assert run(first, second) == [(1, D(100), 1, 1), (2, D(300), 1, 3)]


def test_daily_revenue_fails_when_its_last_batch_is_gone(spark, tmp_path):
    src, target = str(tmp_path / "lines"), tmp_path / "out"
    made = tables(spark, order_items=[line(10, 1)], order_headers=[header(1)])
    made.order_items.coalesce(1).write.parquet(os.path.join(src, "a"))
    daily_revenue.run_store_daily_revenue(spark, os.path.join(src, "*"), lambda: made.order_headers, str(target))
    (target / "orders").rename(tmp_path / "elsewhere")
    made.order_items.coalesce(1).write.parquet(os.path.join(src, "b"))
    with pytest.raises(StreamingQueryException):
        daily_revenue.run_store_daily_revenue(spark, os.path.join(src, "*"), lambda: made.order_headers, str(target))


def test_quarantine_keeps_one_copy_per_movement(spark, tmp_path):
    root = data_dir("odd")
    movements = read_table(spark, root, "inventory_movements")
    src = str(tmp_path / "src")
    _split(movements, src, 2, "movement_id")
    target = str(tmp_path / "out")
    stores, products = read_table(spark, root, "stores"), read_table(spark, root, "products")
    quarantine.run_movement_quarantine(spark, os.path.join(src, "part0"), stores, products, target)
    movements.write.parquet(os.path.join(src, "replay"))
    result = quarantine.run_movement_quarantine(spark, os.path.join(src, "*"), stores, products, target)
    assert_same(result, duck(root), quarantine.STREAM_MOVEMENT_QUARANTINE_SQL)
    clean = spark.read.parquet(os.path.join(target, "clean")).count()
    flagged = result.select("movement_id").distinct().count()
    assert clean + flagged == movements.select("movement_id").distinct().count()
