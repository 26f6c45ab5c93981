"""Merging changed rows into the order fact table."""

from shoplens.operators.facts import order_facts
from shoplens.plans import merge
from shoplens.plans.merge import OrderFactsStore
from tests.builders import D, header, line, ret, tables


def _facts(store):
    return sorted(
        (r.order_id, str(r.order_datetime)[:7], r.status, r.net_revenue, r.lines, r.refunded_amount)
        for r in store.current().collect()
    )


def test_a_changed_header_replaces_the_old_one_also_in_another_month(spark, tmp_path):
    store = OrderFactsStore(spark, str(tmp_path))
    store.merge(0, tables(spark, order_headers=[header(1), header(2, when="2024-02-01")], order_items=[line(10, 1)]))
    store.merge(1, tables(spark, order_headers=[header(1, when="2024-03-05", status="shipped")]))
    assert _facts(store) == [
        (1, "2024-03", "shipped", D(100), 1, D(0)),
        (2, "2024-02", "paid", None, 0, D(0)),
    ]
    store.merge(2, tables(spark, order_headers=[header(1, when="2024-03-05", status="cancelled")]))
    assert _facts(store)[0][2] == "cancelled"


def test_a_corrected_line_counts_once_and_leaves_the_order_it_moved_from(spark, tmp_path):
    store = OrderFactsStore(spark, str(tmp_path))
    store.merge(0, tables(spark, order_headers=[header(1), header(2)], order_items=[line(10, 1), line(11, 1)], item_returns=[ret(5, 10)]))
    store.merge(1, tables(spark, order_items=[line(10, 1, quantity=2)]))
    assert _facts(store) == [(1, "2024-01", "paid", D(300), 2, D(10)), (2, "2024-01", "paid", None, 0, D(0))]
    store.merge(2, tables(spark, order_items=[line(10, 2)]))
    moved = [(1, "2024-01", "paid", D(100), 1, D(0)), (2, "2024-01", "paid", D(100), 1, D(10))]
    assert _facts(store) == moved
    # Touching only the order that the line left doesn't bring it back.
    store.merge(3, tables(spark, order_headers=[header(1)]))
    assert _facts(store) == moved
    store.merge(4, tables(spark, item_returns=[ret(5, 11, refund=7)]))
    assert [row[-1] for row in _facts(store)] == [D(7), D(0)]


def test_an_empty_store_has_the_columns_of_the_fact_table(spark, tmp_path):
    store = OrderFactsStore(spark, str(tmp_path))
    assert store.current().columns == order_facts(tables(spark)).columns
    store.merge(0, tables(spark))
    assert store.current().count() == 0


def test_an_unfinished_batch_and_a_month_that_empties(spark, tmp_path):
    store = OrderFactsStore(spark, str(tmp_path / "store"))
    store.merge(0, tables(spark, order_headers=[header(1)]))
    store._store_batch("order_headers", 1, tables(spark, order_headers=[header(1, when="2024-05-05")]).order_headers)
    store.merge(2, tables(spark, order_headers=[header(2)]))
    assert [row[:2] for row in _facts(store)] == [(1, "2024-01"), (2, "2024-01")]
    store.merge(1, tables(spark, order_headers=[header(1, when="2024-05-05")]))
    store.merge(3, tables(spark, order_headers=[header(2, when="2024-06-05")]))
    assert [row[:2] for row in _facts(store)] == [(1, "2024-05"), (2, "2024-06")]


def _moved_between_tasks(df, column):
    """Whether a shuffle in the plan of ``df`` moves rows of a stored table that are read with ``column``."""
    depth = None
    for row in df._jdf.queryExecution().executedPlan().toString().splitlines():
        at = len(row) - len(row.lstrip(" :+-"))
        if depth is not None and at <= depth:
            depth = None
        if depth is None and row[at:].startswith("Exchange"):
            depth = at
        if depth is not None and "FileScan" in row and f"{column}#" in row:
            return True
    return False


def test_a_merge_leaves_the_stored_rows_where_they_are(spark, tmp_path, monkeypatch):
    recomputed = []
    monkeypatch.setattr(merge, "order_facts", lambda t: recomputed.append(order_facts(t)) or recomputed[-1])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        store = OrderFactsStore(spark, str(tmp_path))
        store.merge(0, tables(spark, order_headers=[header(1), header(2)], order_items=[line(10, 1), line(11, 2)], item_returns=[ret(5, 10)]))
        assert [c for c in ("sales_channel", "line_amount", "shipped_at") if any(_moved_between_tasks(df, c) for df in recomputed)] == []
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert _facts(store) == [(1, "2024-01", "paid", D(100), 1, D(10)), (2, "2024-01", "paid", D(100), 1, D(0))]


def test_a_store_opened_by_another_session_goes_on_with_its_buckets(spark, tmp_path):
    first = OrderFactsStore(spark, str(tmp_path), parts=3)
    first.merge(0, tables(spark, order_headers=[header(n) for n in range(20)], order_items=[line(n, n) for n in range(20)]))
    for table in spark.catalog.listTables():
        if table.name.startswith(first._prefix):
            spark.sql(f"DROP TABLE {table.name}")
    second = OrderFactsStore(spark, str(tmp_path), parts=5)
    second.merge(1, tables(spark, order_items=[line(100 + n, n) for n in range(20)]))
    assert _facts(second) == [(n, "2024-01", "paid", D(200), 2, D(0)) for n in range(20)]
