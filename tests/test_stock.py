import datetime as dt
import random
import re
from collections import defaultdict, deque

import pytest

from shoplens.functions.running import with_running
from shoplens.operators import stock
from tests.builders import header, line, tables

START = dt.datetime(2025, 3, 28)


def random_moves(seed, n=900):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        kind = rng.choice(["inbound", "sale", "sale", "sale", "return", "adjustment", None, "transfer_out"])
        when = START + dt.timedelta(hours=rng.randint(0, 200), microseconds=rng.choice([0, 0, 1, 999_999]))
        # Most movements concern one pair.
        pair = (1, 1) if rng.random() < 0.7 else (rng.randint(1, 3), rng.randint(1, 2))
        rows.append((i, *pair, when, kind, rng.choice([-2, 0, 1, 2, 3, 40 if kind == "inbound" else 5])))
    return rows


def signed(row):
    return row[5] if row[4] in ("inbound", "return") else -row[5]


def first_in_first_out(rows):
    shelves, found = defaultdict(deque), {}
    for row in sorted(set(rows), key=lambda r: (r[3], r[0])):
        shelf, units = shelves[row[1:3]], signed(row)
        if units > 0:
            found[row[0]] = [*row[:4], units, units, []]
            shelf.append(found[row[0]])
        while units < 0 and shelf:
            taken = min(-units, shelf[0][5])
            shelf[0][5] -= taken
            shelf[0][6].append((taken, (row[3] - shelf[0][3]) / dt.timedelta(days=1)))
            units += taken
            if not shelf[0][5]:
                shelf.popleft()
    return {k: (*v[1:6], sum(a * b for a, b in v[6]) / sum(a for a, _ in v[6]) if v[6] else None) for k, v in found.items()}


@pytest.mark.parametrize("seed, bucket", [(1, 20_000), (2, 7)])
def test_stock_age_equals_first_in_first_out(spark, monkeypatch, seed, bucket):
    monkeypatch.setattr(stock, "UNITS_PER_BUCKET", bucket)
    rows = random_moves(seed)
    t = tables(spark, inventory_movements=rows + rows[::9])
    got = {r.movement_id: tuple(r)[1:] for r in stock.stock_age_report(t).collect()}
    want = first_in_first_out(rows)
    assert got.keys() == want.keys() and any(v[4] for v in want.values()) and any(v[5] for v in want.values())
    for k, v in want.items():
        assert got[k][:5] == v[:5] and (got[k][5] is v[5] is None or got[k][5] == pytest.approx(v[5], abs=1e-9)), (k, got[k], v)


def test_no_step_of_the_stock_age_report_repeats_another(spark):
    steps = []

    def keep(name, df):
        steps.append(df)
        return df.localCheckpoint()

    steps.append(stock.stock_age_report(tables(spark, inventory_movements=random_moves(3, 50)), keep))
    windows = [len(re.findall(r"\bWindow \[", df._jdf.queryExecution().optimizedPlan().toString())) for df in steps]
    # A running total takes a few windows; a step that worked out earlier totals again would have dozens.
    assert len(steps) > 3 and max(windows) <= 8, windows


def test_the_stock_age_report_reads_known_stock_once_and_adds_up_by_time_and_by_unit(spark, monkeypatch):
    passes, kept = [], []
    monkeypatch.setattr(stock, "with_running", lambda df, keys, bucket, *rest, **more: passes.append(bucket) or with_running(df, keys, bucket, *rest, **more))

    def keep(name, df):
        kept.append(name)
        return df.localCheckpoint()

    stock.stock_age_report(tables(spark, inventory_movements=random_moves(3, 50)), keep)
    # Balances and their lowest point by time, then receipts and outflows by unit.
    assert passes == ["day", "day", "stretch"] and kept == ["movements", "balances", "events"]


def test_stock_age_of_odd_rows_and_of_moments_before_1970(spark):
    old = dt.datetime(1969, 12, 1)
    day = dt.timedelta(days=1)
    rows = [(1, 1, 1, old, "inbound", 4), (2, 1, 1, old + day, "sale", 1), (3, 1, 1, old + 3 * day, "sale", 2)]
    odd = [(4, None, 1, old, "inbound", 5), (5, 1, None, old, "inbound", 5), (6, 1, 1, None, "inbound", 1), (7, 1, 1, old + day, "inbound", None), (8, 2, 1, old, "inbound", 0)]
    got = stock.stock_age_report(tables(spark, inventory_movements=rows + odd + rows)).collect()
    # The unit that came at an unknown time has no row of its own, but leaves first.
    assert [tuple(r) for r in got] == [(1, 1, 1, old, 4, 2, pytest.approx(3))]


def test_stock_change_at_sale_equals_a_plain_search(spark):
    rng = random.Random(3)
    rows = random_moves(4)
    rows += rows[::7]
    headers = [(*header(i)[:2], rng.choice([None, 1, 1, 1, 2, 9]), rng.choice([START, *(r[3] for r in rows)]), *header(i)[4:]) for i in range(150)]
    lines = [line(i, rng.randint(0, 160), rng.choice([None, 1, 1, 2, 8])) for i in range(300)]
    got = {r.order_item_id: tuple(r)[1:] for r in stock.stock_change_at_sale(tables(spark, inventory_movements=rows, order_headers=headers, order_items=lines)).collect()}
    want = {}
    for item, order, product, quantity, *_ in lines:
        if order < 150:
            store, at = headers[order][2:4]
            before = [r for r in rows if r[1:3] == (store, product) and r[3] < at]
            want[item] = (store, product, at, quantity, sum(map(signed, before)), max((r[3] for r in before), default=None))
    assert got == want and len({v[4] for v in want.values()}) > 50
