"""Approximate reports: distinct buyers, order value quantiles and frequent products.

These trade a bounded error for plans without a global distinct or sort:
HyperLogLog++ sketches and quantile sketches are merged map-side, so each
task ships a fixed-size sketch instead of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.measures import count_rows, month_label
from shoplens.operators.common import order_revenue_base
from shoplens.sources.tables import RetailTables

# Relative standard deviation of the distinct-buyer sketch (1 %: well inside a 5 % budget).
BUYERS_RSD = 0.01

# Quantiles of order value, and the quantile sketch accuracy (rank error about 1/accuracy).
QUANTILES: tuple[float, ...] = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10000

# Share of all order lines, in percent, from which a product is reported.
TOP_PRODUCT_MIN_SHARE_PCT = 1.0


def approx_monthly_buyers(t: RetailTables, rsd: float = BUYERS_RSD) -> DataFrame:
    """Approximate distinct buyers and exact order rows per order month."""
    return t.order_headers.groupBy(month_label("order_datetime").alias("order_month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("buyers"), count_rows().alias("orders")
    )


def approx_order_value_quantiles(
    t: RetailTables, quantiles: tuple[float, ...] = QUANTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate quantiles of order revenue per sales channel, in columns named like ``p50`` or ``p99_9``."""
    valued = order_revenue_base(t).where(F.col("net_revenue").isNotNull())
    q = F.percentile_approx(F.col("net_revenue").cast("double"), list(quantiles), accuracy)
    per = valued.groupBy("sales_channel").agg(count_rows().alias("orders"), q.alias("q"))
    return per.select(
        "sales_channel",
        "orders",
        *[F.col("q")[i].alias(f"p{share * 100:g}".replace(".", "_")) for i, share in enumerate(quantiles)],
    )


def approx_top_products(t: RetailTables, min_share_pct: float = TOP_PRODUCT_MIN_SHARE_PCT) -> DataFrame:
    """Products on at least ``min_share_pct`` percent of order lines, with their line counts.

    The counts are exact: a count per product is combined map-side down to one
    row per product and task, which is cheaper than any sketch here and
    needs no error budget. The grand total is a scalar subquery over the same
    per-product counts, so no task ever holds all products at once.
    """
    per_product = (
        t.order_items.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(count_rows().alias("lines"))
    )
    total = per_product.select(F.sum("lines")).scalar()
    return (
        per_product.withColumn("_total", total)
        .where(F.col("lines") * F.lit(100.0) >= F.col("_total") * F.lit(min_share_pct))
        .select("product_id", "lines", (F.col("lines") * F.lit(100.0) / F.col("_total")).alias("share_pct"))
    )
