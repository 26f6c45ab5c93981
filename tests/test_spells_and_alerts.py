"""Spells and stock alerts, read as streams in any order and across stops."""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from shoplens.sources.schemas import INVENTORY_MOVEMENTS, ORDER_HEADERS
from shoplens.streaming import spells, stock_alerts
from tests.builders import header
from tests.test_stock import signed

START = dt.datetime(2025, 1, 1)


def arrive(spark, folder, rows, schema, parts):
    """Write ``rows`` as ``parts`` files in random order."""
    rows = random.Random(5).sample(rows, len(rows))
    for i in range(parts):
        spark.createDataFrame(rows[i::parts], schema).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def order_spells(rows):
    found = []
    for customer, at in sorted((r[1], r[3]) for r in rows if r[1] is not None):
        if found and found[-1][0] == customer and at - found[-1][2] < dt.timedelta(days=30):
            found[-1][2:] = [at, found[-1][3] + 1]
        else:
            found.append([customer, at, at, 1])
    return [tuple(f) for f in found]


def test_spells_join_up_whatever_order_the_rows_arrive_in(spark, tmp_path):
    rng = random.Random(1)
    rows = [header(i, rng.choice([None, 1, 1, 1, 2, 3, 77]), when=START + dt.timedelta(days=rng.randint(0, 700), microseconds=rng.choice([0, 0, 1]))) for i in range(150)]
    rows += [header(1000 + i, 5, when=START + i * dt.timedelta(days=30)) for i in range(4)]
    rows += [header(2000 + i, 6, when=START + i * dt.timedelta(days=30, microseconds=-1)) for i in range(4)]
    source, target = str(tmp_path / "in"), str(tmp_path / "out")
    arrive(spark, source, rows, ORDER_HEADERS, 4)
    first = spells.run_shopping_spells(spark, os.path.join(source, "part[01]"), target, max_files_per_trigger=1)
    assert sum(r.orders for r in first.collect()) < len(rows)
    for _ in range(2):
        found = spells.run_shopping_spells(spark, os.path.join(source, "part*"), target, max_files_per_trigger=1)
        assert sorted(tuple(r) for r in found.collect()) == order_spells(rows)


def weeks_without_stock(rows):
    stock, open_since, found = defaultdict(int), {}, []
    latest = max(r[3] for r in rows)
    for row in sorted(set(rows), key=lambda r: (r[3], r[0])):
        pair, before = row[1:3], stock[row[1:3]]
        stock[pair] = max(0, before + signed(row))
        if before and not stock[pair]:
            open_since[pair] = row[3]
        elif stock[pair] and pair in open_since:
            found.append((*pair, open_since.pop(pair), row[3]))
    found += [(*pair, since, None) for pair, since in open_since.items()]
    return sorted((f for f in found if (f[3] or latest) - f[2] >= dt.timedelta(days=7)), key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_alerts_equal_a_plain_walk_across_stops_and_late_rows(spark, tmp_path, seed):
    rng = random.Random(seed)
    rows = [
        (i, rng.randint(1, 3), rng.randint(1, 5), START + dt.timedelta(hours=6 * rng.randint(0, 500)), rng.choice(["inbound", "sale", "sale", "return", None, "adjustment"]), rng.choice([-1, 0, 1, 2, 3]))
        for i in range(400)
    ]
    source, target = str(tmp_path / "in"), str(tmp_path / "out")
    arrive(spark, source, rows + rows[::7], INVENTORY_MOVEMENTS, 3)
    stock_alerts.run_stock_alerts(spark, os.path.join(source, "part0"), target)
    want = weeks_without_stock(rows)
    for _ in range(2):
        found = stock_alerts.run_stock_alerts(spark, os.path.join(source, "part*"), target, max_files_per_trigger=1)
        assert sorted((tuple(r) for r in found.collect()), key=str) == want
    assert any(r[3] for r in want) and any(not r[3] for r in want)


def test_a_batch_that_stopped_half_way_runs_again(spark, tmp_path, monkeypatch):
    rows = [(1, 1, 1, START, "inbound", 2), (2, 1, 1, START + dt.timedelta(days=1), "sale", 2), (3, 2, 2, START + dt.timedelta(days=8), "sale", 1)]
    source, target = str(tmp_path / "in"), str(tmp_path / "out")
    arrive(spark, source, rows, INVENTORY_MOVEMENTS, 1)
    with monkeypatch.context() as broken:
        broken.setattr(stock_alerts, "sell_outs", lambda moves: 1 / 0)
        with pytest.raises(Exception, match="division"):
            stock_alerts.run_stock_alerts(spark, os.path.join(source, "part*"), target)
    found = stock_alerts.run_stock_alerts(spark, os.path.join(source, "part*"), target)
    assert [tuple(r) for r in found.collect()] == [(1, 1, START + dt.timedelta(days=1), None)]
