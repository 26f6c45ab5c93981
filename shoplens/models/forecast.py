"""Weekly demand per store and product: a share of all units, times the units expected in all.

Most pairs sell too little to show a season of their own. The season and the
level therefore come from all units together, and each pair gets its share of
the past year. That share leans towards what its store and product sell on
their own, the more so the fewer units the pair has sold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.sources.tables import RetailTables

HORIZON_WEEKS = 4
#: Weeks that shares and the level are taken from.
SHARE_WEEKS, LEVEL_WEEKS = 52, 8
#: A pair's own units weigh as much as this many expected from its store and product.
EXPECTED_UNITS = 10.0
_WEEK = dt.timedelta(days=7)
_YEAR = 52 * _WEEK


def weekly_units(t: RetailTables) -> DataFrame:
    """Units sold per (known store, catalogue product, week starting Monday)."""
    orders = t.order_headers.select("order_id", "store_id", F.date_trunc("week", "order_datetime").cast("date").alias("week"))
    return (
        t.order_items.select("order_id", "product_id", "quantity")
        .join(orders, "order_id", "inner")
        .join(t.stores.select("store_id"), "store_id", "left_semi")
        .join(t.products.select("product_id"), "product_id", "left_semi")
        .groupBy("store_id", "product_id", "week")
        .agg(F.sum("quantity").alias("units"))
    )


def last_full_week(t: RetailTables) -> dt.date | None:
    """Monday of the latest week that the orders cover up to its Sunday; None without orders."""
    latest = t.order_headers.agg(F.max(F.to_date("order_datetime"))).first()[0]
    return latest and latest - dt.timedelta(days=(latest.weekday() + 1) % 7 + 6)


def expected_totals(totals: dict[dt.date, float], first: dt.date, weeks: int = HORIZON_WEEKS) -> list[float]:
    """Units expected in all in each week from ``first`` on, from the weeks before it.

    That is the level of the last weeks, times how far the same weeks of last
    year stood above theirs. Without a year of history the level stays.
    """

    def mean(start: dt.date, count: int) -> float:
        return sum(totals.get(start + k * _WEEK, 0) for k in range(count)) / count

    level, before = mean(first - LEVEL_WEEKS * _WEEK, LEVEL_WEEKS), mean(first - _YEAR - LEVEL_WEEKS * _WEEK, LEVEL_WEEKS)
    known = totals and min(totals) <= first - _YEAR - LEVEL_WEEKS * _WEEK and before > 0
    # Three weeks around the same one last year, all of them before ``first``.
    return [max(level * (mean(first - _YEAR + (k - 1) * _WEEK, 3) / before if known else 1.0), 0.0) for k in range(weeks)]


def _shares(pairs: DataFrame, own: str) -> DataFrame:
    """``pairs`` with ``own``, units of the past year, turned into each pair's share of all units."""
    sold = F.greatest(F.col(own), F.lit(0)).cast("double")
    per_store = pairs.groupBy("store_id").agg(F.sum(sold).alias("of_store"))
    per_product = pairs.groupBy("product_id").agg(F.sum(sold).alias("of_product"))
    total = per_store.agg(F.sum("of_store")).first()[0] or 0.0
    if not total:
        return pairs.withColumn(own, F.lit(0.0))
    expected = F.col("of_store") * F.col("of_product") / total
    leaning = expected * (sold + EXPECTED_UNITS) / (expected + EXPECTED_UNITS)
    leant = pairs.join(per_store, "store_id").join(per_product, "product_id").withColumn(own, leaning).drop("of_store", "of_product")
    return leant.withColumn(own, F.col(own) / leant.agg(F.sum(own)).first()[0])


def store_product_demand_forecast(weekly: DataFrame, last_week: dt.date | None, horizon: int = HORIZON_WEEKS) -> DataFrame:
    """Forecast units per store, product and week: the last ``horizon`` full weeks, held out, and as many after them.

    ``weekly`` comes from :func:`weekly_units`; it is read several times, so a job
    stores it first. ``last_week`` is the Monday of the last full week. Held-out
    weeks are forecast from the weeks before the first of them, and
    ``actual_units`` holds what they sold; it is null for later weeks. Every pair
    that sold anything up to the last full week has a row for each week.
    """
    if last_week is None:
        return weekly.limit(0).selectExpr("store_id", "product_id", "week AS week_start", "0D AS forecast_units", "units AS actual_units")
    weekly = weekly.where(F.col("week") <= last_week)
    # One number per week, however many orders there are.
    totals = {row.week: float(row.units) for row in weekly.groupBy("week").agg(F.sum("units").alias("units")).collect()}
    held_out, later = last_week - (horizon - 1) * _WEEK, last_week + _WEEK

    def year_before(first: dt.date) -> F.Column:
        inside = (F.col("week") >= first - SHARE_WEEKS * _WEEK) & (F.col("week") < first)
        return F.coalesce(F.sum(F.when(inside, F.col("units"))), F.lit(0))

    sold = [F.coalesce(F.sum(F.when(F.col("week") == held_out + k * _WEEK, F.col("units"))), F.lit(0)) for k in range(horizon)]
    pairs = weekly.groupBy("store_id", "product_id").agg(year_before(held_out).alias("then"), year_before(later).alias("now"), F.array(*sold).alias("sold"))
    pairs = _shares(_shares(pairs, "then"), "now")

    def week(first: dt.date, share: str, k: int, units: float) -> F.Column:
        actual = F.col("sold")[k] if first == held_out else F.lit(None)
        return F.struct(F.lit(first + k * _WEEK).alias("week_start"), (F.col(share) * units).alias("forecast_units"), actual.cast("bigint").alias("actual_units"))

    weeks = [week(first, share, k, units) for first, share in ((held_out, "then"), (later, "now")) for k, units in enumerate(expected_totals({w: u for w, u in totals.items() if w < first}, first, horizon))]
    return pairs.select("store_id", "product_id", F.inline(F.array(*weeks)))
