"""Market-basket affinity: products bought together, with support, confidence and lift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.measures import count_rows
from shoplens.sources.tables import RetailTables

# Fewest baskets a pair must share to be reported.
MIN_ORDERS = 20


def product_pair_affinity(t: RetailTables, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Ordered product pairs sharing at least ``min_orders`` baskets, with confidence and lift.

    A basket is the set of distinct non-null products of one order id in
    order_items (orphan lines included); ``N`` counts every order id there.
    A pair can only reach ``min_orders`` if each product alone does, so
    baskets are first cut down to frequent products (the Apriori bound)
    before they are joined with themselves on ``order_id``; the number of
    candidate pairs a basket yields is bounded by its frequent products, not by
    the data, and the pairs are summed per task before they shuffle. A basket
    far larger than the rest is a skewed join partition, which adaptive
    execution splits over several tasks. Each unordered pair is counted once
    (``a < b``) and then mirrored. ``N`` is a scalar subquery, so the report stays one job.
    """
    items = t.order_items
    n_baskets = items.select(F.count_distinct("order_id").cast("double")).scalar()
    baskets = items.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    support = baskets.groupBy("product_id").agg(count_rows().alias("baskets"))
    frequent = support.where(F.col("baskets") >= min_orders).select("product_id")
    kept = baskets.join(frequent, "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (
        a.join(b, "order_id", "inner")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(count_rows().alias("orders_both"))
        .where(F.col("orders_both") >= min_orders)
    )
    # Both orientations of each counted pair from one pass over the counts.
    both_ways = pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("product_a"), F.col("product_b"), F.col("orders_both")),
                F.struct(
                    F.col("product_b").alias("product_a"), F.col("product_a").alias("product_b"), F.col("orders_both")
                ),
            )
        ).alias("pair")
    ).select("pair.*")
    sup_a = support.select(F.col("product_id").alias("product_a"), F.col("baskets").alias("baskets_a"))
    sup_b = support.select(F.col("product_id").alias("product_b"), F.col("baskets").alias("baskets_b"))
    confidence = F.col("orders_both").cast("double") / F.col("baskets_a")
    return (
        both_ways.join(sup_a, "product_a", "inner")
        .join(sup_b, "product_b", "inner")
        .select(
            "product_a",
            "product_b",
            "orders_both",
            confidence.alias("confidence"),
            (confidence / (F.col("baskets_b").cast("double") / n_baskets)).alias("lift"),
        )
    )


PRODUCT_PAIR_AFFINITY_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL),
n AS (SELECT COUNT(DISTINCT order_id) AS n FROM order_items),
s AS (SELECT product_id, COUNT(*) AS baskets FROM b GROUP BY product_id),
p AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders_both
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id
  GROUP BY x.product_id, y.product_id HAVING COUNT(*) >= 20
)
SELECT p.product_a, p.product_b, p.orders_both, p.orders_both / sa.baskets AS confidence,
       (p.orders_both / sa.baskets) / (sb.baskets / n.n) AS lift
FROM p JOIN s sa ON p.product_a = sa.product_id JOIN s sb ON p.product_b = sb.product_id, n
"""
