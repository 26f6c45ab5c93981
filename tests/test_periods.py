"""Subtotals, waits, discounts and daily buyer summaries, each against a plain computation."""

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from shoplens.plans import buyers
from shoplens.sources.tables import RetailTables, read_table
from tests.builders import  product
from tests.conftest import data_dir


def rounded(x, places="0.01"):
    return x.quantize(Decimal(places), ROUND_HALF_UP)


def test_buyers_of_any_period_from_daily_summaries(spark, tmp_path):
    root = data_dir("sf0.1")
    found = buyers.rolling_active_buyers(spark, root, str(tmp_path)).collect()
    again = buyers.rolling_active_buyers(spark, root, str(tmp_path)).collect()
    assert sorted(found, key=str) == sorted(again, key=str)
    t = RetailTables.from_parquet(spark, root)
    per_day = defaultdict(list)
    for r in t.order_headers.join(t.customers, "customer_id").selectExpr("segment", "to_date(order_datetime) as day", "customer_id").collect():
        per_day[r.segment, r.day].append(r.customer_id)

    def exact(segment, first, last):
        own = [c for k in range((last - first).days + 1) for c in per_day.get((segment, first + dt.timedelta(days=k)), [])]
        return len(set(own)), len(own)

    assert {(r.segment, r.order_date) for r in found} == set(per_day)
    for r in found:
        people, orders = exact(r.segment, r.order_date - dt.timedelta(days=29), r.order_date)
        assert r.orders == orders and abs(r.active_buyers - people) <= max(1, 0.05 * people)
    first, last = dt.date(2024, 3, 5), dt.date(2025, 2, 1)
    for r in buyers.buyers_between(spark.read.parquet(str(tmp_path / "daily_buyers")), first, last).collect():
        people, orders = exact(r.segment, first, last)
        assert r.orders == orders and abs(r.active_buyers - people) <= max(1, 0.05 * people)
