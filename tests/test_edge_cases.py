"""Hand-built tables with answers worked out by hand, covering the easy-to-get-wrong rules."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.functions.measures import pct, rounded_ratio
from shoplens.operators import  performance, validation
from tests.builders import D, header, line, move, product, ret, tables, ts


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_ratio_rounding_is_exact_half_away_from_zero(spark):
    cases = [(1, 8, "12.50"), (12345, 100000, "12.35"), (-12345, 100000, "-12.35"), (2, 3, "66.67"), (1, 0, None), (5, None, None)]
    df = spark.createDataFrame([(a, b) for a, b, _ in cases], "a bigint, b bigint")
    got = [r[0] for r in df.select(pct("a", "b")).collect()]
    assert got == [None if e is None else Decimal(e) for _, _, e in cases]
    money = spark.createDataFrame([(D("2.01"), 2)], "s decimal(22,2), n bigint")
    assert money.select(rounded_ratio("s", "n")).collect()[0][0] == Decimal("1.01")


def test_orders_without_customers_reports_null_customer(spark):
    t = tables(spark, order_headers=[header(1, customer_id=None), header(2, customer_id=7)], customers=[(7, "Consumer")])
    assert rows(validation.orders_without_customers(t)) == [(1, None)]


def test_line_amount_mismatch_tolerance_and_nulls(spark):
    t = tables(
        spark,
        order_items=[
            line(1, 1, quantity=2, unit_price=10, discount=1, line_amount="20.00"),
            line(2, 1, quantity=2, unit_price=10, discount=1, line_amount="20.01"),
            (3, 1, 1, 2, D(10), D(1), None),
        ],
    )
    got = rows(validation.line_amount_mismatch(t))
    assert got == [(2, D("10.00"), 2, D("1.00"), D("20.01"), D("19.00"))]


def test_excess_return_quantity_tests_each_return_alone(spark):
    t = tables(spark, order_items=[line(1, 1, quantity=3)], item_returns=[ret(1, 1, quantity=2), ret(2, 1, quantity=2)])
    assert rows(validation.excess_return_quantity(t)) == []


def test_missing_shipments_and_missing_delivery_times(spark):
    t = tables(
        spark,
        order_headers=[header(1, status="delivered"), header(2, status="delivered"), header(3, status="returned")],
        shipments=[(2, ts("2024-01-11"), None), (2, ts("2024-01-12"), None)],
    )
    assert rows(validation.orders_without_shipments(t)) == [(1, "delivered")]
    assert sorted(rows(validation.delivered_without_timestamp(t))) == [(2, "delivered", None)] * 2


def test_invalid_movement_signs(spark):
    t = tables(
        spark,
        inventory_movements=[move(1, "inbound", 0), move(2, "inbound", -1), move(3, "return", 0), move(4, "sale", -1)],
    )
    assert sorted(r[0] for r in rows(validation.invalid_movement_signs(t))) == [2, 3]


def test_ranks_with_ties_and_top_levels(spark):
    revenues = [50, 50, 40, 30, 20]
    t = tables(
        spark,
        products=[product(i, name=f"N{i}") for i in range(5)],
        order_items=[line(i, 1, product_id=i, unit_price=v) for i, v in enumerate(revenues)],
    )
    ranks = sorted(r.revenue_rank for r in performance.product_revenue_rank(t).collect())
    assert ranks == [1, 1, 3, 4, 5]
    assert len(performance.top_products_per_category(t).collect()) == 4


def test_namesakes_merge_by_name_not_by_id(spark):
    t = tables(
        spark,
        products=[product(1, name="Same"), product(2, name="Same")],
        order_items=[line(1, 1, product_id=1), line(2, 1, product_id=2)],
    )
    assert len(performance.product_revenue(t).collect()) == 2
    assert rows(performance.product_revenue_rank(t)) == [("Same", D("200.00"), 1)]


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_global_rank_matches_plain_rank(spark, buckets):
    from pyspark.sql import Window

    from shoplens.functions.ranking import global_rank_desc

    values = [5, 5, 3, None, 9, 9, 9, 1, 0, -2, None, 3, 7] * 3
    df = spark.createDataFrame([(i, None if v is None else D(v)) for i, v in enumerate(values)], "k int, v decimal(38,2)")
    want = {r.k: r.r for r in df.select("k", F.rank().over(Window.orderBy(F.desc("v"))).alias("r")).collect()}
    got = {r.k: r.r for r in global_rank_desc(df, "v", "r", buckets=buckets).collect()}
    assert got == want
