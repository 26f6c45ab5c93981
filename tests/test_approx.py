"""Approximate reports stay within their error budgets against exact DuckDB answers."""

import pytest

from shoplens.operators import approx
from shoplens.sources.tables import RetailTables
from tests.conftest import data_dir
from tests.oracle import duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_monthly_buyers_within_five_percent(spark, scale):
    got = {r.order_month: (r.buyers, r.orders) for r in approx.approx_monthly_buyers(RetailTables.from_parquet(spark, data_dir(scale))).collect()}
    exact = duck(data_dir(scale)).sql(
        "SELECT strftime(order_datetime, '%Y-%m') m, COUNT(DISTINCT customer_id), COUNT(*) FROM order_headers GROUP BY m"
    ).fetchall()
    assert set(got) == {m for m, _, _ in exact}
    for month, buyers, orders in exact:
        est, n = got[month]
        assert n == orders
        assert abs(est - buyers) <= 0.05 * buyers


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_order_value_quantiles_rank_error(spark, scale):
    rows = approx.approx_order_value_quantiles(RetailTables.from_parquet(spark, data_dir(scale))).collect()
    con = duck(data_dir(scale))
    values = con.sql(
        "SELECT o.sales_channel, SUM(i.line_amount)::DOUBLE v FROM order_headers o JOIN order_items i USING (order_id) "
        "GROUP BY o.order_id, o.sales_channel HAVING v IS NOT NULL"
    ).fetchall()
    by_channel: dict = {}
    for channel, v in values:
        by_channel.setdefault(channel, []).append(v)
    assert {r.sales_channel for r in rows} == set(by_channel)
    for r in rows:
        vals = sorted(by_channel[r.sales_channel])
        n = len(vals)
        assert r.orders == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(v < est for v in vals)
            at_most = sum(v <= est for v in vals)
            # Some rank of the estimate among the sorted values lies within 0.01 n of q n.
            assert below - 0.01 * n <= q * n <= at_most + 0.01 * n + 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_products_threshold(spark, scale):
    got = {r.product_id: (r.lines, r.share_pct) for r in approx.approx_top_products(RetailTables.from_parquet(spark, data_dir(scale))).collect()}
    con = duck(data_dir(scale))
    total = con.sql("SELECT COUNT(*) FROM order_items WHERE product_id IS NOT NULL").fetchall()[0][0]
    counts = dict(con.sql("SELECT product_id, COUNT(*) FROM order_items WHERE product_id IS NOT NULL GROUP BY 1").fetchall())
    must = {p for p, c in counts.items() if c >= 0.01 * total}
    must_not = {p for p, c in counts.items() if c < 0.009 * total}
    assert must <= set(got)
    assert not (must_not & set(got))
    for p, (lines, share) in got.items():
        assert abs(lines - counts[p]) <= 0.001 * total
        assert abs(share - 100.0 * lines / total) < 1e-9
