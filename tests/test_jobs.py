"""Jobs that write tables: loading, the quality report, the fact table and the incremental merge."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplens.operators import facts
from shoplens.operators.validation import CHECKS
from shoplens.plans import load, quality, tables
from shoplens.plans.merge import OrderFactsStore
from shoplens.sources.schemas import TABLE_NAMES
from shoplens.sources.tables import RetailTables, SchemaMismatchError, read_table
from tests.conftest import data_dir
from tests.oracle import normalise


def test_load_counts_and_rerun_replaces(spark, tmp_path):
    src = data_dir("sf0.001")
    first = {r.table_name: (r.rows_read, r.rows_written) for r in load.load_retail_tables(spark, src, str(tmp_path)).collect()}
    assert set(first) == set(TABLE_NAMES)
    assert all(a == b for a, b in first.values())
    again = {r.table_name: (r.rows_read, r.rows_written) for r in load.load_retail_tables(spark, src, str(tmp_path)).collect()}
    assert again == first


def test_load_fails_on_a_type_change(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    for name in TABLE_NAMES:
        table = pq.read_table(os.path.join(data_dir("sf0.001"), f"{name}.parquet"))
        if name == "stores":
            table = table.set_column(0, "store_id", table.column("store_id").cast(pa.string()))
        pq.write_table(table, str(src / f"{name}.parquet"))
    with pytest.raises(SchemaMismatchError):
        load.load_retail_tables(spark, str(src), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_quality_report_writes_every_check(spark, tmp_path):
    summary = {r.check_name: r.offending_rows for r in quality.data_quality_report(spark, data_dir("odd"), str(tmp_path)).collect()}
    assert set(summary) == set(CHECKS)
    t = RetailTables.from_parquet(spark, data_dir("odd"))
    for name, check in CHECKS.items():
        stored = spark.read.parquet(str(tmp_path / "quarantine" / name))
        assert stored.count() == summary[name] == check(t).count()


def test_order_facts_job_writes_the_table(spark, tmp_path):
    df = tables.order_facts(spark, data_dir("sf0.001"), str(tmp_path))
    assert os.path.isdir(tmp_path / "order_facts")
    assert df.count() == read_table(spark, data_dir("sf0.001"), "order_headers").count()


def _batches(t, n, salt):
    keys = {"order_headers": ["order_id"], "order_items": ["order_item_id"], "item_returns": ["return_id"], "shipments": ["order_id", "shipped_at"]}
    return [
        RetailTables(**{name: t.table(name).where(F.pmod(F.xxhash64(*k, F.lit(salt)), F.lit(n)) == b) for name, k in keys.items()})
        for b in range(n)
    ]


@pytest.mark.parametrize("salt", ["a", "b"])
def test_merge_in_any_split_equals_one_shot(spark, tmp_path, salt):
    t = RetailTables.from_parquet(spark, data_dir("odd"))
    store = OrderFactsStore(spark, str(tmp_path))
    parts = _batches(t, 3, salt)
    for i, part in enumerate(parts):
        store.merge(i, part)
    # An older batch that comes again changes nothing.
    store.merge(1, parts[1])
    want = normalise(tuple(r) for r in facts.order_facts(t).collect())
    got = normalise(tuple(r) for r in store.current().collect())
    assert got == want


def test_merge_restart_after_a_stop_rebuilds_the_same_version(spark, tmp_path):
    t = RetailTables.from_parquet(spark, data_dir("sf0.001"))
    parts = _batches(t, 2, "c")
    store = OrderFactsStore(spark, str(tmp_path))
    store.merge(0, parts[0])
    before = normalise(tuple(r) for r in store.current().collect())
    # A stop after some inputs of batch 1 were stored.
    store._store_batch("order_headers", 1, parts[1].order_headers)
    store._store_batch("order_items", 1, parts[1].order_items)
    assert normalise(tuple(r) for r in store.current().collect()) == before
    store.merge(1, parts[1])
    want = normalise(tuple(r) for r in facts.order_facts(t).collect())
    assert normalise(tuple(r) for r in store.current().collect()) == want


def test_refresh_writes_every_report_equal_to_the_lazy_report(spark, tmp_path):
    from shoplens.plans import refresh

    counts = {r.table_name: r.rows for r in refresh.refresh_reporting_tables(spark, data_dir("odd"), str(tmp_path)).collect()}
    assert set(counts) == set(refresh.REPORTS)
    t = RetailTables.from_parquet(spark, data_dir("odd"))
    for name in ("executive_kpis", "order_facts", "product_return_risk", "store_scorecard", "monthly_kpi_trend"):
        stored = normalise(tuple(r) for r in spark.read.parquet(str(tmp_path / name)).collect())
        assert stored == normalise(tuple(r) for r in refresh.REPORTS[name](t).collect()), name


def test_merge_rewrites_only_touched_months(spark, tmp_path):
    t = RetailTables.from_parquet(spark, data_dir("sf0.001"))
    h = t.order_headers
    early, late = h.where(F.col("order_datetime") < "2024-01-01"), h.where(F.col("order_datetime") >= "2024-01-01")
    items = t.order_items.join(early.select("order_id"), "order_id", "left_semi")
    empty = {n: t.table(n).where(F.lit(False)) for n in ("order_items", "item_returns", "shipments")}
    store = OrderFactsStore(spark, str(tmp_path))
    store.merge(0, RetailTables(order_headers=early, **{**empty, "order_items": items}))
    files = sorted((tmp_path / "facts").glob("order_month=2023*/*.parquet"))
    store.merge(1, RetailTables(order_headers=late, **empty))
    assert files and files == sorted((tmp_path / "facts").glob("order_month=2023*/*.parquet"))
    want = facts.order_facts(RetailTables(order_headers=h, order_items=items, **{n: empty[n] for n in ("item_returns", "shipments")}))
    assert normalise(tuple(r) for r in store.current().collect()) == normalise(tuple(r) for r in want.collect())
