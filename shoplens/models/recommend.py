"""Products to recommend: popular ones, weighed by what a customer has shown a taste for.

A customer's share of purchases in a category is estimated from their own
purchases and, as far as those are few, from everybody's. How much everybody's
count is learned from the data: if two purchases of one customer fall into the
same category no more often than two purchases of anyone, tastes don't differ
and popularity decides. Work and memory grow with the number of purchases, never
with pairs of customers or products.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.measures import count_rows
from shoplens.models.features import cutoff_literal
from shoplens.sources.tables import RetailTables

GUEST_ACCOUNT = 1000
#: Purchases of everybody that weigh as much as all that a customer could make: tastes then don't count.
_NO_TASTE = 1e9


def purchases_before(t: RetailTables, cutoff: dt.datetime, guest: int | None = GUEST_ACCOUNT) -> DataFrame:
    """Each known customer's distinct products (customer_id, product_id, category) bought before ``cutoff``, without the guest account."""
    orders = t.order_headers.where(F.col("order_datetime") < cutoff_literal(cutoff)).select("order_id", "customer_id")
    if guest is not None:
        orders = orders.where(F.col("customer_id") != guest)
    return (
        t.order_items.select("order_id", "product_id")
        .join(orders, "order_id")
        .join(t.customers.select("customer_id"), "customer_id", "left_semi")
        .select("customer_id", "product_id")
        .distinct()
        .join(t.products.select("product_id", F.coalesce("category", F.lit("")).alias("category")), "product_id")
    )


def taste_weight(per_category: DataFrame) -> float:
    """How many of everybody's purchases a customer's own are mixed with, from rows (customer_id, category, bought).

    Fits a Dirichlet distribution of tastes by how often two purchases of one
    customer share a category (``same``) and two of anyone do (``chance``).
    """
    own = per_category.groupBy("customer_id").agg(F.sum("bought").alias("n"), F.sum(F.col("bought") * (F.col("bought") - 1)).alias("same"))
    same = own.agg((F.sum("same") / F.nullif(F.sum(F.col("n") * (F.col("n") - 1)), F.lit(0))).alias("same"))
    totals = per_category.groupBy("category").agg(F.sum("bought").cast("double").alias("n"))
    chance = totals.agg((F.sum(F.col("n") * F.col("n")) / F.sum("n") / F.sum("n")).alias("chance"))
    same, chance = same.crossJoin(chance).first()
    if same is None or same <= chance:
        return _NO_TASTE
    return min((1 - same) / (same - chance), _NO_TASTE)


def product_recommendations(t: RetailTables, purchases: DataFrame, number: int = 10) -> DataFrame:
    """``customer_id, product_id, rank``: the ``number`` best active products that each customer hasn't bought.

    ``purchases`` comes from :func:`purchases_before`; it is read several times,
    so a job stores it first. A product scores its number of buyers times the
    customer's taste for its category, relative to everybody's; ties go to the
    smaller id. Customers get fewer only if fewer products exist. The catalogue
    goes to every task; purchases are brought together by customer, and what
    follows for a customer stays where their purchases are.
    """
    by_customer = purchases.repartition("customer_id")
    mixed = taste_weight(by_customer.groupBy("customer_id", "category").agg(count_rows().alias("bought")))
    shares = purchases.groupBy("category").agg(count_rows().alias("in_category")).withColumn("share", F.col("in_category") / F.sum("in_category").over(Window.partitionBy()))

    buyers = purchases.groupBy("product_id").agg(count_rows().alias("buyers"))
    active = t.products.where("active").select("product_id", F.coalesce("category", F.lit("")).alias("list")).join(buyers, "product_id", "left").fillna(0, "buyers")
    # The catalogue is ranked within each category and, in a list without a name, as a whole.
    listed = active.unionByName(active.withColumn("list", F.lit(None).cast("string"))).withColumn("everything", F.col("list").isNull()).fillna("", "list")
    best = Window.partitionBy("everything", "list").orderBy(F.desc("buyers"), "product_id")
    lists = listed.withColumn("position", F.row_number().over(best))
    places = lists.groupBy("product_id").agg(*(F.min(F.when(F.col("everything") == whole, F.col("position"))).alias(name) for name, whole in (("place", False), ("overall", True))))

    # Outside their own categories all products weigh alike for a customer, so the common list covers those.
    own, common = (F.struct(F.lit(whole).alias("everything"), name.alias("list"), F.col(place).alias("position")) for whole, name, place in ((False, F.col("category"), "place"), (True, F.lit(""), "overall")))
    entries = by_customer.join(F.broadcast(places), "product_id", "left").select("customer_id", F.explode(F.array(own, common)).alias("entry")).select("customer_id", "entry.*")
    seen = entries.groupBy("customer_id", "everything", "list").agg(count_rows().alias("bought"), F.collect_list("position").alias("taken"))
    seen = seen.withColumn("n", F.max(F.when(F.col("everything"), F.col("bought"))).over(Window.partitionBy("customer_id")))
    # No list can add more than its first ``number`` products that are new to the customer.
    free = F.slice(F.array_except(F.sequence(F.lit(1), F.size("taken") + number), "taken"), 1, number)
    weight = F.when(F.col("everything"), mixed / (F.col("n") + mixed)).otherwise((F.col("bought") / F.col("share") + mixed) / (F.col("n") + mixed))
    ranked = lists.join(shares.select(F.col("category").alias("list"), "share"), "list", "left")
    candidates = seen.select("customer_id", "everything", "list", "bought", "n", F.explode(free).alias("position")).join(F.broadcast(ranked), ["everything", "list", "position"])
    scored = candidates.groupBy("customer_id", "product_id").agg(F.max(F.col("buyers") * weight).alias("score"))
    order = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= number).select("customer_id", "product_id", "rank")
