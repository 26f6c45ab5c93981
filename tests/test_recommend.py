import random
import re
from collections import Counter

import duckdb
import pytest

from shoplens.models.recommend import product_recommendations, purchases_before, taste_weight
from shoplens.plans import models
from tests.builders import header, line, product, tables, ts
from tests.conftest import data_dir


def shop(spark, baskets, products):
    """One order per customer; the customers' ids count from 1."""
    return tables(
        spark,
        customers=[(c, "s") for c in [1000, *range(1, len(baskets) + 1)]],
        products=products,
        order_headers=[header(c, c, when="2025-01-05") for c in range(1, len(baskets) + 1)] + [header(5000, 1000), header(5001, 4444), header(5002, 1, when="2025-07-01")],
        order_items=[line(c * 1000 + i, c, p) for c, basket in enumerate(baskets, 1) for i, p in enumerate(basket)] + [line(1, 5000, 1), line(2, 5001, 1), line(3, 5002, 4)],
    )


def test_purchases_leave_out_guests_strangers_and_later_orders(spark):
    t = shop(spark, [[1, 2, 2, 99, None], [3]], [product(i, category=None if i == 3 else "C") for i in range(1, 5)])
    got = {tuple(r) for r in purchases_before(t, ts("2025-07-01", "00:00:00")).select("customer_id", "product_id", "category").collect()}
    assert got == {(1, 1, "C"), (1, 2, "C"), (2, 3, "")}


@pytest.mark.parametrize("tastes", [True, False])
def test_equals_scoring_every_product(spark, tastes):
    rng = random.Random(tastes)
    products = [product(i, category="ABCD"[i % 4] if i % 13 else None, active=i % 7 > 0) for i in range(1, 81)]
    kinds = {p[0]: p[2] or "" for p in products}
    baskets = []
    for c in range(150):
        liked = [i for i in kinds if not tastes or kinds[i] == "ABCD"[c % 4]]
        baskets.append({min(rng.choice(liked), rng.choice(liked)) for _ in range(rng.randint(1, 12))} | ({*range(1, 70)} if c == 3 else set()))
    t = shop(spark, [sorted(b) for b in baskets], products)
    purchases = purchases_before(t, ts("2025-07-01", "00:00:00"))
    mixed = taste_weight(purchases.groupBy("customer_id", "category").agg({"*": "count"}).withColumnRenamed("count(1)", "bought"))
    assert mixed < 20 if tastes else mixed > 20

    buyers = Counter(p for b in baskets for p in b)
    total = Counter(kinds[p] for b in baskets for p in b)
    want = []
    for c, basket in enumerate(baskets, 1):
        own = Counter(kinds[p] for p in basket)

        def score(p):
            share = total[kinds[p]] / sum(total.values())
            return buyers[p] * (own[kinds[p]] / share + mixed) / (len(basket) + mixed)

        new = sorted((p[0] for p in products if p[6] and p[0] not in basket), key=lambda p: (-round(score(p), 9), p))
        want += [(c, p, i + 1) for i, p in enumerate(new[:10])]
    assert sorted(tuple(r) for r in product_recommendations(t, purchases).selectExpr("customer_id", "product_id", "rank").collect()) == sorted(want)


def test_only_purchases_move_between_tasks_and_no_candidates(spark):
    t = shop(spark, [[1, 2], [3]], [product(i) for i in range(1, 5)])
    purchases = purchases_before(t, ts("2025-07-01", "00:00:00"))
    plan = product_recommendations(t, purchases.localCheckpoint())._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(customer_id" in plan
    assert not re.search(r"hashpartitioning\(customer_id#\w+, product_id", plan)


def test_hits_on_later_purchases(spark, tmp_path):
    """Of what customers bought in the following half year, the recommendations hit as much as the general favourites."""
    root = data_dir("sf0.1")
    models.product_recommendations(spark, root, str(tmp_path))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW found AS SELECT * FROM '{tmp_path}/recommendations/*.parquet'")
    for name in ("customers", "products", "order_headers", "order_items"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    con.execute("""CREATE TABLE bought AS SELECT DISTINCT customer_id, product_id, order_datetime < TIMESTAMP '2025-07-01' AS before
        FROM order_headers JOIN order_items USING (order_id) SEMI JOIN customers USING (customer_id) SEMI JOIN products USING (product_id) WHERE customer_id <> 1000""")
    con.execute("CREATE TABLE shoppers AS SELECT customer_id, count(*) AS n FROM bought WHERE before GROUP BY ALL")
    rows, people, least, most = con.sql("SELECT sum(n), count(*), min(n), max(n) FROM (SELECT count(DISTINCT product_id) AS n FROM found GROUP BY customer_id)").fetchall()[0]
    assert (least, most) == (10, 10) and rows == 10 * people and people == con.sql("SELECT count(*) FROM shoppers").fetchall()[0][0]
    assert con.sql("SELECT count(*) FROM found SEMI JOIN (FROM bought WHERE before) b USING (customer_id, product_id)").fetchall()[0][0] == 0
    assert con.sql("SELECT count(*) FROM found JOIN products USING (product_id) WHERE NOT active").fetchall()[0][0] == 0
    hits = con.sql("SELECT count(*) FROM found SEMI JOIN (FROM bought WHERE NOT before) USING (customer_id, product_id)").fetchall()[0][0]
    usual = con.sql("""WITH liked AS (SELECT product_id, row_number() OVER (ORDER BY count(*) DESC, product_id) AS place FROM bought JOIN products USING (product_id) WHERE before AND active GROUP BY product_id),
        offered AS (SELECT customer_id, product_id, place FROM shoppers JOIN liked ON place <= n + 10 ANTI JOIN (FROM bought WHERE before) b USING (customer_id, product_id)
            QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY place) <= 10)
        SELECT count(*) FROM offered SEMI JOIN (FROM bought WHERE NOT before) USING (customer_id, product_id)""").fetchall()[0][0]
    assert hits >= 0.95 * usual > 0
