import itertools
import random
from collections import Counter

import pytest

from shoplens.plans.consistent import consistent_retail_tables, read_judged
from shoplens.sources.schemas import SCHEMAS, TABLE_NAMES
from shoplens.sources.tables import read_table
from tests.builders import D, header, line, move, product, ret, store, ts
from tests.conftest import data_dir


def fall_until_stable(rows):
    """Drop rows that break a rule until none does, one table after the other."""
    t = {name: [dict(zip((f.name for f in SCHEMAS[name]), row)) for row in rows.get(name, [])] for name in TABLE_NAMES}
    customers, products = {r["customer_id"] for r in t["customers"]}, {r["product_id"] for r in t["products"]}

    def more(a, b):
        return a is not None and b is not None and a > b

    def order_stays(o):
        lines = any(i["order_id"] == o["order_id"] for i in t["order_items"])
        shipped = o["status"] not in ("shipped", "delivered") or any(s["order_id"] == o["order_id"] for s in t["shipments"])
        return o["customer_id"] in customers and lines and shipped

    def line_stays(i):
        price, off = i["unit_price"], i["discount"]
        gap = None if None in (i["line_amount"], off) else abs(i["line_amount"] - (price * i["quantity"] - off))
        known = i["product_id"] in products and any(o["order_id"] == i["order_id"] for o in t["order_headers"])
        return known and not more(gap, 1) and (i["line_amount"] is None or i["line_amount"] > 0)

    def shipment_stays(s):
        order = [o for o in t["order_headers"] if o["order_id"] == s["order_id"]]
        return bool(order) and not more(order[0]["order_datetime"], s["shipped_at"]) and not (order[0]["status"] == "delivered" and s["delivered_at"] is None)

    def return_stays(r):
        bought = [i for i in t["order_items"] if i["order_item_id"] == r["order_item_id"]]
        return bool(bought) and not more(r["quantity_returned"], bought[0]["quantity"]) and not more(r["refund_amount"], bought[0]["line_amount"])

    def movement_stays(m):
        return not (m["movement_type"] == "inbound" and m["quantity_delta"] < 0 or m["movement_type"] == "return" and m["quantity_delta"] <= 0)

    rules = {"order_headers": order_stays, "order_items": line_stays, "shipments": shipment_stays, "item_returns": return_stays, "inventory_movements": movement_stays}
    size = None
    while size != (size := sum(map(len, t.values()))):
        for name, stays in rules.items():
            t[name] = [r for r in t[name] if stays(r)]
    return {name: [tuple(r.values()) for r in t[name]] for name in TABLE_NAMES}


def random_tables(seed):
    rng = random.Random(seed)
    ids = range(1, 60)
    out = {
        "customers": [(i, "s") for i in range(1, 9)],
        "stores": [store(1)],
        "products": [product(i) for i in range(1, 9)],
        "order_headers": [header(i, rng.choice([None, *range(1, 11)]), status=rng.choice(["paid", "shipped", "delivered", "Shipped", None]), when="2024-01-10") for i in ids],
        "order_items": [
            line(i, rng.choice(ids) if i % 9 else 99, rng.choice([None, *range(1, 10)]), rng.randint(0, 3), 10, rng.choice([0, 1]), rng.choice([None, None, None, 0, 9, 20]))
            for i in range(1, 150)
        ],
        "shipments": [(rng.choice([99, *ids]), rng.choice([None, ts("2024-01-09"), ts("2024-01-11"), ts("2024-01-10")]), rng.choice([None, ts("2024-01-12")])) for _ in range(90)],
        "item_returns": [ret(i, rng.choice([None, *range(1, 155)]), rng.randint(1, 3), rng.choice([None, 5, 10, 25])) for i in range(80)],
        "inventory_movements": [move(i, kind, delta) for i, (kind, delta) in enumerate(itertools.product(["inbound", "return", "sale", None, "Inbound"], [-1, 0, 1]))],
    }
    nulls = [(*r[:5], None if r[0] % 7 == 0 else r[5], D(1) if r[0] % 11 == 0 else r[6]) for r in out["order_items"]]
    return out | {"order_items": nulls, "shipments": out["shipments"] + out["shipments"][:5]}


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_dropping_rows_until_nothing_changes(spark, tmp_path, seed):
    rows = random_tables(seed)
    for name in TABLE_NAMES:
        spark.createDataFrame(rows[name], SCHEMAS[name]).write.parquet(str(tmp_path / "in" / f"{name}.parquet"))
    want, out = fall_until_stable(rows), str(tmp_path / "out")
    for _ in range(2):
        counts = {r.table_name: (r.rows_kept, r.rows_rejected) for r in consistent_retail_tables(spark, str(tmp_path / "in"), out).collect()}
        assert counts == {name: (len(want[name]), len(rows[name]) - len(want[name])) for name in TABLE_NAMES}
    assert all(a and b for name, (a, b) in counts.items() if name not in ("customers", "stores", "products"))
    for name in TABLE_NAMES:
        judged = read_judged(spark, out, name)
        assert Counter(want[name]) == Counter(tuple(r) for r in judged.where("kept").drop("kept").collect())
        assert Counter(rows[name]) == Counter(tuple(r) for r in judged.drop("kept").collect())


def test_a_consistent_result_stays_as_it_is(spark, tmp_path):
    source, first, second = data_dir("odd"), str(tmp_path / "a"), str(tmp_path / "b")
    counts = consistent_retail_tables(spark, source, first).collect()
    assert {r.table_name: r.rows_kept + r.rows_rejected for r in counts} == {name: read_table(spark, source, name).count() for name in TABLE_NAMES}
    for name in TABLE_NAMES:
        read_judged(spark, first, name).where("kept").drop("kept").write.parquet(f"{second}/{name}.parquet")
    again = consistent_retail_tables(spark, second, str(tmp_path / "c")).collect()
    assert {r.table_name: (r.rows_kept, r.rows_rejected) for r in again} == {r.table_name: (r.rows_kept, 0) for r in counts}
