"""Product, category and store performance.

Product reports read order_items and products only; orders are never
consulted. Lines with a null or unknown product drop out. Reports keyed by
*name* merge namesakes (two products or stores sharing a name), while
``product_revenue`` stays per id. Lines are reduced to one row per product or
per store id before they meet the catalogue, so a best-selling product costs
one row per map task, not a hot join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.measures import money, month_label, pct, r2
from shoplens.functions.ranking import global_rank_desc
from shoplens.functions.sqltext import sql_money, sql_pct
from shoplens.operators.common import catalogue_sales, order_revenue_base
from shoplens.sources.tables import RetailTables

# How many revenue levels per category the top-products report keeps.
TOP_LEVELS = 3


def product_revenue(t: RetailTables) -> DataFrame:
    """Units sold and revenue per product id; unsold products are absent, inactive ones kept."""
    return catalogue_sales(t).select(
        "product_id",
        "product_name",
        "category",
        "brand",
        F.col("units").alias("total_units_sold"),
        r2("revenue").alias("net_revenue"),
    )


PRODUCT_REVENUE_SQL = f"""
SELECT p.product_id, p.product_name, p.category, p.brand, SUM(i.quantity) AS total_units_sold,
       {sql_money('round(SUM(i.line_amount), 2)')} AS net_revenue
FROM order_items i JOIN products p ON i.product_id = p.product_id
GROUP BY p.product_id, p.product_name, p.category, p.brand
"""


def _revenue_per_name(t: RetailTables) -> DataFrame:
    return catalogue_sales(t).groupBy("product_name").agg(F.sum("revenue").alias("revenue"))


def product_revenue_rank(t: RetailTables) -> DataFrame:
    """Every sold product name ranked by revenue, ties sharing a rank with gaps after them."""
    named = _revenue_per_name(t).select("product_name", money("revenue").alias("revenue"))
    return global_rank_desc(named, "revenue", "revenue_rank").select("product_name", "revenue", "revenue_rank")


PRODUCT_REVENUE_RANK_SQL = """
WITH n AS (
  SELECT p.product_name, SUM(i.line_amount) AS revenue
  FROM order_items i JOIN products p ON i.product_id = p.product_id GROUP BY p.product_name
)
SELECT product_name, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(RANK() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM n
"""


def top_products_per_category(t: RetailTables, levels: int = TOP_LEVELS) -> DataFrame:
    """Product names at the ``levels`` highest revenue levels of each category; ties can add rows."""
    per_name = catalogue_sales(t).groupBy("category", "product_name").agg(F.sum("revenue").alias("revenue"))
    w = Window.partitionBy("category").orderBy(F.desc("revenue"))
    return (
        per_name.withColumn("category_rank", F.dense_rank().over(w))
        .where(F.col("category_rank") <= levels)
        .select("category", "product_name", money("revenue").alias("revenue"), F.col("category_rank").cast("int"))
    )


TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH n AS (
  SELECT p.category, p.product_name, SUM(i.line_amount) AS revenue
  FROM order_items i JOIN products p ON i.product_id = p.product_id GROUP BY p.category, p.product_name
), r AS (
  SELECT category, product_name, revenue,
         DENSE_RANK() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST) AS category_rank FROM n
)
SELECT category, product_name, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(category_rank AS INTEGER) AS category_rank
FROM r WHERE category_rank <= 3
"""


def category_revenue_share(t: RetailTables) -> DataFrame:
    """Revenue per category (null its own row) and its share of all category revenue."""
    per_cat = catalogue_sales(t).groupBy("category").agg(F.sum("revenue").alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy())
    return per_cat.select(
        "category", money("revenue").alias("revenue"), pct("revenue", total).alias("revenue_share_pct")
    ).orderBy(F.desc("revenue"))


CATEGORY_REVENUE_SHARE_SQL = f"""
WITH c AS (
  SELECT p.category, SUM(i.line_amount) AS revenue
  FROM order_items i JOIN products p ON i.product_id = p.product_id GROUP BY p.category
)
SELECT category, CAST(revenue AS DECIMAL(38,2)) AS revenue, {sql_pct('revenue', 'SUM(revenue) OVER ()')} AS revenue_share_pct
FROM c
"""


def _store_lines(t: RetailTables, *keys: str) -> DataFrame:
    """Line revenue of orders with a known store, reduced per store id and ``keys``."""
    joined = order_revenue_base(t).select("store_id", "order_datetime", F.col("net_revenue").alias("revenue"))
    if "order_month" in keys:
        joined = joined.withColumn("order_month", month_label("order_datetime"))
    per_store = joined.groupBy("store_id", *keys).agg(F.sum("revenue").alias("revenue"))
    return per_store.join(t.stores.select("store_id", "store_name"), "store_id", "inner")


def _revenue_per_store_name(t: RetailTables) -> DataFrame:
    return _store_lines(t).groupBy("store_name").agg(F.sum("revenue").alias("revenue"))


def store_revenue_rank(t: RetailTables) -> DataFrame:
    """Store names ranked by revenue; stores sharing a name are merged."""
    named = _revenue_per_store_name(t).select("store_name", money("revenue").alias("revenue"))
    return global_rank_desc(named, "revenue", "store_rank", buckets=4).select("store_name", "revenue", "store_rank")


_STORE_LINES_SQL = """
  SELECT s.store_name, o.order_datetime, i.line_amount
  FROM order_headers o JOIN stores s ON o.store_id = s.store_id JOIN order_items i ON o.order_id = i.order_id
"""

STORE_REVENUE_RANK_SQL = f"""
WITH l AS ({_STORE_LINES_SQL}), n AS (SELECT store_name, SUM(line_amount) AS revenue FROM l GROUP BY store_name)
SELECT store_name, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(RANK() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS store_rank
FROM n
"""


def store_revenue_share(t: RetailTables) -> DataFrame:
    """Revenue per store name and its share of the revenue of all known stores."""
    named = _revenue_per_store_name(t)
    total = F.sum("revenue").over(Window.partitionBy())
    return named.select(
        "store_name", money("revenue").alias("revenue"), pct("revenue", total).alias("revenue_contribution_pct")
    ).orderBy(F.desc("revenue"))


STORE_REVENUE_SHARE_SQL = f"""
WITH l AS ({_STORE_LINES_SQL}), n AS (SELECT store_name, SUM(line_amount) AS revenue FROM l GROUP BY store_name)
SELECT store_name, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       {sql_pct('revenue', 'SUM(revenue) OVER ()')} AS revenue_contribution_pct
FROM n
"""


def store_running_revenue(t: RetailTables) -> DataFrame:
    """Monthly revenue per store name with a running total that never resets."""
    monthly = _store_lines(t, "order_month").groupBy("store_name", "order_month").agg(F.sum("revenue").alias("revenue"))
    w = Window.partitionBy("store_name").orderBy("order_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "store_name",
        "order_month",
        money("revenue").alias("revenue"),
        money(F.sum("revenue").over(w)).alias("running_revenue"),
    ).orderBy("store_name", "order_month")


STORE_RUNNING_REVENUE_SQL = f"""
WITH l AS ({_STORE_LINES_SQL}), m AS (
  SELECT store_name, strftime(order_datetime, '%Y-%m') AS order_month, SUM(line_amount) AS revenue
  FROM l GROUP BY store_name, order_month
)
SELECT store_name, order_month, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(SUM(revenue) OVER (PARTITION BY store_name ORDER BY order_month) AS DECIMAL(38,2)) AS running_revenue
FROM m
"""


def product_profitability(t: RetailTables) -> DataFrame:
    """Profit and margin per product name from the catalogue's unit cost, highest profit first."""
    per_name = catalogue_sales(t).groupBy("product_name").agg(
        F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost")
    )
    margin = F.col("revenue") - F.col("cost")
    return per_name.select(
        "product_name", r2(margin).alias("profit"), pct(margin, "revenue").alias("profit_margin_pct")
    ).orderBy(F.desc("profit"))


PRODUCT_PROFITABILITY_SQL = f"""
WITH n AS (
  SELECT p.product_name, SUM(i.line_amount) AS revenue, SUM(i.quantity * p.unit_cost) AS cost
  FROM order_items i JOIN products p ON i.product_id = p.product_id GROUP BY p.product_name
)
SELECT product_name, {sql_money('round(revenue - cost, 2)')} AS profit, {sql_pct('revenue - cost', 'revenue')} AS profit_margin_pct
FROM n
"""
