"""Customer segments by recency, frequency and spend, found with k-means clustering."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.models.features import customer_history, staged
from shoplens.sources.tables import RetailTables

# Number of segments.
CLUSTERS = 5
# Accounts that many people share, so that their orders tell nothing about one customer.
SHARED_ACCOUNTS = (1000,)


def customer_rfm_clusters(
    t: RetailTables, as_of: dt.datetime | None = None, k: int = CLUSTERS, seed: int = 3, stage_dir: str | None = None
) -> DataFrame:
    """One row per known buying customer, shared accounts left out: recency, frequency and spend, and the k-means segment they fall in.

    Features are log-scaled and standardised so no single measure dominates
    the distance. ``as_of`` defaults to the day after the latest order. Each
    k-means iteration is a distributed pass over the customer table. With
    ``stage_dir`` the measures are stored there once, so that those passes and the
    scoring don't repeat the joins behind them.
    """
    if as_of is None:
        latest = t.order_headers.agg(F.max("order_datetime")).head()[0]
        as_of = (latest or dt.datetime(1970, 1, 1)) + dt.timedelta(days=1)
    history = customer_history(t, as_of).join(t.customers.select("customer_id"), "customer_id", "left_semi")
    history = history.where(~F.col("customer_id").isin(*SHARED_ACCOUNTS))
    logged = history.select(
        "customer_id",
        F.col("recency_days").cast("bigint").alias("recency_days"),
        F.col("orders").cast("bigint").alias("frequency"),
        F.col("revenue").cast("decimal(38,2)").alias("monetary"),
        F.log1p(F.greatest(F.col("recency_days"), F.lit(0.0))).alias("r"),
        F.log1p("orders").alias("f"),
        F.log1p(F.greatest(F.col("revenue"), F.lit(0.0))).alias("m"),
    )
    logged = staged(logged, stage_dir)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=30),
        ]
    )
    clustered = pipeline.fit(logged).transform(logged)
    return clustered.select("customer_id", "recency_days", "frequency", "monetary", F.col("cluster").cast("int"))
