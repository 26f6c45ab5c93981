"""What each customer will spend in the next half year, by linear regression on their orders so far."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.models.features import DEFAULT_CUTOFF, customer_history, cutoff_literal
from shoplens.operators.common import line_totals_per_order
from shoplens.sources.tables import RetailTables

GUEST_ACCOUNT = 1000
HORIZON_DAYS = 184
_FEATURES = ["usual_spend", "revenue_180d", "orders", "orders_365d", "recency_days", "tenure_days", "small_spend"]
#: Spend up to this much tells occasional customers apart better than it tells large ones.
_SMALL = 500.0


def _measures(t: RetailTables, cutoff: dt.datetime) -> DataFrame:
    """Features of every known customer with an order before ``cutoff``, from orders before it alone."""
    history = customer_history(t, cutoff).where(F.col("customer_id") != GUEST_ACCOUNT).join(t.customers.select("customer_id"), "customer_id", "left_semi")
    first = t.order_headers.select(F.min("order_datetime")).scalar()
    days = F.greatest(F.datediff(F.to_date(cutoff_literal(cutoff)), F.to_date(first)), F.lit(1))
    return history.select(
        "customer_id",
        (F.col("revenue") / days * HORIZON_DAYS).alias("usual_spend"),
        F.least("revenue", F.lit(_SMALL)).alias("small_spend"),
        *(F.col(c).cast("double").alias(c) for c in _FEATURES if c not in ("usual_spend", "small_spend")),
    )


def customer_spend_forecast(t: RetailTables, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """``customer_id, forecast_spend``: spend expected in the 184 days from ``cutoff`` on, at least 0.

    The regression is fitted on the same measures taken 184 days earlier and on
    what customers then spent up to ``cutoff``, so nothing after it is used. Every
    customer with an order before ``cutoff`` is fitted on and scored; the guest
    account is left out.
    """
    earlier = cutoff - dt.timedelta(days=HORIZON_DAYS)
    recent = t.order_headers.where((F.col("order_datetime") >= cutoff_literal(earlier)) & (F.col("order_datetime") < cutoff_literal(cutoff)))
    spent = recent.join(line_totals_per_order(t), "order_id").groupBy("customer_id").agg(F.sum("net_revenue").cast("double").alias("spent"))
    known = _measures(t, earlier).join(spent, "customer_id", "left").fillna(0.0, "spent")
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features", handleInvalid="keep")
    now = _measures(t, cutoff)
    if known.isEmpty():
        # Without an earlier half year to learn from, customers go on as they did.
        return now.select("customer_id", F.greatest("usual_spend", F.lit(0.0)).alias("forecast_spend"))
    model = LinearRegression(featuresCol="features", labelCol="spent", regParam=1e-3).fit(assembler.transform(known))
    scored = model.transform(assembler.transform(now))
    return scored.select("customer_id", F.greatest("prediction", F.lit(0.0)).alias("forecast_spend"))
