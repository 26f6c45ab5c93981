"""Return risk per order line and churn risk per customer, learned with gradient-boosted trees."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.models.features import DEFAULT_CUTOFF, customer_history, cutoff_literal, line_features, staged
from shoplens.sources.tables import RetailTables

# The shared guest account; its orders belong to many people, so it is not scored for churn.
GUEST_CUSTOMER_ID = 1000

# Most lines that the return model is fitted on. More lines sharpen the trees little, and each level of each
# tree reads them all.
RETURN_FIT_LINES = 100_000

# Share of customers held out from fitting, chosen by a fixed hash of the id.
HOLDOUT_BUCKETS = 5

LINE_NUMERIC = (
    "quantity",
    "unit_price",
    "discount",
    "line_amount",
    "discount_rate",
    "price_ratio",
    "list_price",
    "unit_cost",
    "list_margin",
    "order_lines",
    "order_revenue",
    "weekday",
    "hour",
    "month",
)
LINE_CATEGORICAL = ("category", "brand", "sales_channel", "payment_method", "store")

CUSTOMER_NUMERIC = (
    "orders",
    "revenue",
    "units",
    "channels",
    "orders_90d",
    "orders_180d",
    "recency_days",
    "tenure_days",
    "avg_order_value",
    "orders_365d",
    "revenue_180d",
    "mean_gap_days",
    "recency_over_gap",
)
CUSTOMER_CATEGORICAL = ("segment",)


def _fitted(train: DataFrame, numeric: tuple[str, ...], categorical: tuple[str, ...], seed: int, depth: int = 5) -> PipelineModel:
    """Boosted trees over ``train``; they get a bin for each value of the widest category, and one for unseen values."""
    widest = max(train.agg(*[F.count_distinct(c) for c in categorical]).first())
    # One indexer over all category columns counts their values in a single pass.
    indexer = StringIndexer(
        inputCols=list(categorical),
        outputCols=[f"{c}_idx" for c in categorical],
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )
    assembler = VectorAssembler(
        inputCols=[*numeric, *[f"{c}_idx" for c in categorical]], outputCol="features", handleInvalid="keep"
    )
    gbt = GBTClassifier(
        labelCol="label", featuresCol="features", maxIter=40, maxDepth=depth, stepSize=0.1, maxBins=max(64, widest + 2), seed=seed
    )
    return Pipeline(stages=[indexer, assembler, gbt]).fit(train)


def _probability(scored: DataFrame) -> F.Column:
    return vector_to_array(scored["probability"])[1]


def return_risk_model(
    t: RetailTables, cutoff: dt.datetime = DEFAULT_CUTOFF, seed: int = 7, stage_dir: str | None = None, fit_lines: int = RETURN_FIT_LINES
) -> DataFrame:
    """Return probability of every line of a known order placed on or after ``cutoff``.

    The label of a line is whether any return names it. The model is fitted
    on lines of orders before ``cutoff`` with features of the line, its order
    (not its status) and its product; returns data never enters a feature.
    Of those lines about ``fit_lines`` are used, picked by a hash of their id;
    all lines from ``cutoff`` on are scored.
    With ``stage_dir`` the labelled lines are stored there once before fitting.
    """
    returned = t.item_returns.select("order_item_id").distinct().withColumn("label", F.lit(1.0))
    lines = staged(line_features(t).join(returned, "order_item_id", "left").fillna({"label": 0.0}), stage_dir)
    train = lines.where(F.col("order_datetime") < cutoff_literal(cutoff))
    score = lines.where(F.col("order_datetime") >= cutoff_literal(cutoff))
    share = min(fit_lines / max(train.count(), 1), 1.0)
    train = train.where(F.pmod(F.xxhash64("order_item_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # Trees take no missing values; -1 stands for unknown (no valid value here is negative but the amounts,
    # and those are never missing together with a valid line).
    train, score = train.fillna(-1.0, subset=list(LINE_NUMERIC)), score.fillna(-1.0, subset=list(LINE_NUMERIC))
    model = _fitted(train, LINE_NUMERIC, LINE_CATEGORICAL, seed)
    scored = model.transform(score)
    return scored.select("order_item_id", _probability(scored).alias("return_probability"))


def churn_population(t: RetailTables, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Customers scored for churn with their features, label and hold-out flag.

    Customers: a known id other than the guest account, with an order before
    ``cutoff``. Label 1 when they have no order on or after ``cutoff``. The
    hold-out fifth is fixed by a hash of the customer id.
    """
    later = (
        t.order_headers.where(F.col("order_datetime") >= cutoff_literal(cutoff))
        .select("customer_id")
        .distinct()
        .withColumn("active_later", F.lit(True))
    )
    history = customer_history(t, cutoff).where(F.col("customer_id") != GUEST_CUSTOMER_ID)
    return (
        history.join(t.customers.select("customer_id", F.coalesce("segment", F.lit("unknown")).alias("segment")), "customer_id", "left")
        .fillna({"segment": "unknown"})
        .join(later, "customer_id", "left")
        .withColumn("label", F.when(F.col("active_later"), F.lit(0.0)).otherwise(F.lit(1.0)))
        .withColumn("held_out", F.pmod(F.xxhash64("customer_id"), F.lit(HOLDOUT_BUCKETS)) == 0)
    )


def customer_churn_model(
    t: RetailTables, cutoff: dt.datetime = DEFAULT_CUTOFF, seed: int = 11, stage_dir: str | None = None
) -> DataFrame:
    """Churn probability of every customer who ordered before ``cutoff`` (guest account excluded).

    Features use only orders and lines before ``cutoff`` and the customers row.
    The model is fitted on four fifths of the customers; every customer is
    scored, and the held-out fifth gives an honest quality estimate. With
    ``stage_dir`` the customer features are stored there once before fitting.
    """
    population = staged(churn_population(t, cutoff), stage_dir).fillna(-1.0, subset=list(CUSTOMER_NUMERIC))
    model = _fitted(population.where(~F.col("held_out")), CUSTOMER_NUMERIC, CUSTOMER_CATEGORICAL, seed, depth=3)
    scored = model.transform(population)
    return scored.select("customer_id", _probability(scored).alias("churn_probability"))
