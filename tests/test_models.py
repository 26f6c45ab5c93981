"""Models: quality on held-out data, the rows they score, and the forecast against a brute-force version."""

import datetime as dt
from collections import Counter

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shoplens.models import classifiers, forecast, segments
from shoplens.plans import models as jobs
from shoplens.sources.tables import RetailTables
from tests.builders import header, line, product, store, tables
from tests.conftest import data_dir
from tests.oracle import duck


def _auc(df, score):
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="label").evaluate(df)


def test_churn_model_quality_on_held_out_customers(spark, tmp_path):
    t = RetailTables.from_parquet(spark, data_dir("sf0.01"))
    # Fitted from a stored copy of the features, as the scoring job does.
    scores = classifiers.customer_churn_model(t, stage_dir=str(tmp_path / "features"))
    population = classifiers.churn_population(t).select("customer_id", "label", "held_out")
    joined = scores.join(population, "customer_id", "inner")
    assert scores.count() == population.count() == joined.count()
    assert joined.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    assert joined.where(F.col("customer_id") == classifiers.GUEST_CUSTOMER_ID).count() == 0
    held_out = joined.where("held_out")
    assert held_out.count() >= 400
    assert _auc(held_out, "churn_probability") >= 0.58


def test_return_risk_model_scores_every_later_line(spark, tmp_path):
    root = data_dir("sf0.1")
    t = RetailTables.from_parquet(spark, root)
    # Fitted on a third of the earlier lines.
    scored = jobs.return_risk_model(spark, root, str(tmp_path))
    expected = duck(root).sql(
        "SELECT COUNT(*) FROM order_items i JOIN order_headers o USING (order_id) WHERE o.order_datetime >= TIMESTAMP '2025-07-01'"
    ).fetchall()[0][0]
    assert scored.count() == scored.select("order_item_id").distinct().count() == expected
    labels = t.item_returns.select("order_item_id").distinct().withColumn("label", F.lit(1.0))
    joined = scored.join(labels, "order_item_id", "left").fillna({"label": 0.0})
    assert joined.where((F.col("return_probability") < 0) | (F.col("return_probability") > 1)).count() == 0
    assert joined.count() > 10_000 and _auc(joined, "return_probability") >= 0.64


def test_rfm_clusters_cover_every_known_buyer_with_exact_measures(spark):
    root = data_dir("odd")
    got = {r.customer_id: r for r in segments.customer_rfm_clusters(RetailTables.from_parquet(spark, root), k=4).collect()}
    want = duck(root).sql(
        """
        WITH l AS (SELECT order_id, SUM(line_amount) AS net FROM order_items GROUP BY order_id),
        m AS (SELECT MAX(order_datetime) + INTERVAL 1 DAY AS as_of FROM order_headers)
        SELECT o.customer_id, date_diff('day', CAST(MAX(o.order_datetime) AS DATE), CAST(ANY_VALUE(m.as_of) AS DATE)) AS recency,
               COUNT(*) AS frequency, COALESCE(SUM(l.net), 0) AS monetary
        FROM order_headers o LEFT JOIN l ON o.order_id = l.order_id, m
        WHERE o.customer_id IN (SELECT customer_id FROM customers) AND o.customer_id <> 1000 GROUP BY o.customer_id
        """
    ).fetchall()
    assert set(got) == {w[0] for w in want}
    for cid, recency, frequency, monetary in want:
        r = got[cid]
        assert (r.recency_days, r.frequency, r.monetary) == (recency, frequency, monetary)
        assert 0 <= r.cluster < 4


WEEK = dt.timedelta(days=7)


def plain_forecast(weekly, first, weeks):
    """``weekly`` maps (store, product, week) to units; only weeks before ``first`` are looked at."""
    past = {k: u for k, u in weekly.items() if k[2] < first}
    total = Counter()
    for (_, _, week), units in past.items():
        total[week] += units
    year = {}
    for (s, p, week), units in past.items():
        year[s, p] = year.get((s, p), 0) + (units if week >= first - 52 * WEEK else 0)
    everything = sum(year.values())
    of_store, of_product = Counter(), Counter()
    for (s, p), units in year.items():
        of_store[s] += units
        of_product[p] += units
    expected = {(s, p): of_store[s] * of_product[p] / everything for s, p, _ in weekly}
    leaning = {k: e * (year.get(k, 0) + 10) / (e + 10) for k, e in expected.items()}

    def mean(start, count):
        return sum(total[start + k * WEEK] for k in range(count)) / count

    season = [mean(first + (k - 53) * WEEK, 3) / mean(first - 60 * WEEK, 8) for k in range(weeks)]
    return {(*k, first + i * WEEK): v / sum(leaning.values()) * mean(first - 8 * WEEK, 8) * season[i] for k, v in leaning.items() for i in range(weeks)}


def test_demand_forecast_equals_a_plain_one(spark):
    root = data_dir("sf0.001")
    t = RetailTables.from_parquet(spark, root)
    last = forecast.last_full_week(t)
    assert last + WEEK > t.order_headers.agg(F.max("order_datetime")).first()[0].date() - dt.timedelta(days=6) >= last
    weekly = {(r.store_id, r.product_id, r.week): r.units for r in forecast.weekly_units(t).collect() if r.week <= last}
    got = {(r.store_id, r.product_id, r.week_start): (r.forecast_units, r.actual_units) for r in forecast.store_product_demand_forecast(forecast.weekly_units(t), last).collect()}
    held_out = last - 3 * WEEK
    want = plain_forecast(weekly, held_out, 4) | plain_forecast(weekly, last + WEEK, 4)
    assert got.keys() == want.keys() and len({k[2] for k in got}) == 8
    for k, (units, actual) in got.items():
        assert abs(units - want[k]) < 1e-9 and actual == (weekly.get(k, 0) if k[2] <= last else None)


def test_demand_forecast_beats_recent_averages(spark, tmp_path):
    root = data_dir("sf0.1")
    found = jobs.store_product_demand_forecast(spark, root, str(tmp_path)).where("actual_units IS NOT NULL")
    first = found.agg(F.min("week_start")).first()[0]
    recent = spark.read.parquet(str(tmp_path / "_weekly_units")).where(F.col("week").between(first - 13 * WEEK, first - WEEK))
    recent = recent.groupBy("store_id", "product_id").agg((F.sum("units") / 13).alias("usual"))
    row = found.join(recent, ["store_id", "product_id"], "left").fillna(0.0, "usual").selectExpr(
        "sum(pow(forecast_units - actual_units, 2)) AS own", "sum(pow(usual - actual_units, 2)) AS usual", "sum(actual_units) AS units", "min(forecast_units) AS least"
    ).first()
    assert row.units > 10_000 and row.least >= 0 and row.own <= 0.8 * row.usual


def test_demand_forecast_without_a_year_of_history_or_any_order(spark):
    t = tables(
        spark,
        stores=[store(1)],
        products=[product(1), product(2)],
        order_headers=[header(i, when=f"2024-01-{d:02}") for i, d in enumerate([1, 9, 16, 23, 30, 31])],
        order_items=[line(i, i, 1 + i % 2, 2) for i in range(6)],
    )
    last = forecast.last_full_week(t)
    rows = forecast.store_product_demand_forecast(forecast.weekly_units(t), last).collect()
    assert last == dt.date(2024, 1, 22) and len(rows) == 16
    # All that was known before the held-out weeks is one week with one order of two units.
    assert sum(r.forecast_units for r in rows if r.week_start == dt.date(2024, 1, 1)) == 0 and sum(r.actual_units or 0 for r in rows) == 8
    empty = t.replace(order_headers=t.order_headers.limit(0))
    assert forecast.store_product_demand_forecast(forecast.weekly_units(empty), forecast.last_full_week(empty)).collect() == []
