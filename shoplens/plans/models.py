"""Model jobs over a folder of stored tables; the scoring jobs write their scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.models import classifiers, forecast, recommend, segments, spend
from shoplens.models.features import DEFAULT_CUTOFF
from shoplens.plans.storage import output_dir, table_path, write_table
from shoplens.sources.tables import RetailTables


def return_risk_model(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the labelled lines, train on those before the cut-off, write the scored later lines and return them."""
    target = output_dir(spark, target, "return_risk_model")
    path = table_path(target, "scored_lines")
    stage = table_path(target, "_labelled_lines")
    write_table(classifiers.return_risk_model(RetailTables.from_parquet(spark, root), stage_dir=stage), path)
    return spark.read.parquet(path)


def customer_churn_model(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Train the churn model, write every customer's churn probability and return it as stored."""
    target = output_dir(spark, target, "customer_churn_model")
    path = table_path(target, "churn_scores")
    stage = table_path(target, "_customer_features")
    write_table(classifiers.customer_churn_model(RetailTables.from_parquet(spark, root), stage_dir=stage), path)
    return spark.read.parquet(path)


def customer_rfm_clusters(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store every buying customer's recency, frequency and spend, and group the customers by them."""
    stage = table_path(output_dir(spark, target, "customer_rfm_clusters"), "_measures")
    return segments.customer_rfm_clusters(RetailTables.from_parquet(spark, root), stage_dir=stage)


def store_product_demand_forecast(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the weekly units, then forecast the last four full weeks and the four after them from that copy."""
    stage = table_path(output_dir(spark, target, "store_product_demand_forecast"), "_weekly_units")
    t = RetailTables.from_parquet(spark, root)
    write_table(forecast.weekly_units(t), stage)
    return forecast.store_product_demand_forecast(spark.read.parquet(stage), forecast.last_full_week(t))


def product_recommendations(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store who bought what before the cut-off, write ten new products for each customer and return them as stored."""
    target = output_dir(spark, target, "product_recommendations")
    path, stage = table_path(target, "recommendations"), table_path(target, "_purchases")
    t = RetailTables.from_parquet(spark, root)
    write_table(recommend.purchases_before(t, DEFAULT_CUTOFF), stage)
    write_table(recommend.product_recommendations(t, spark.read.parquet(stage)), path)
    return spark.read.parquet(path)


def customer_spend_forecast(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write what each customer is expected to spend in the half year from the cut-off on, and return it as stored."""
    path = table_path(output_dir(spark, target, "customer_spend_forecast"), "spend")
    write_table(spend.customer_spend_forecast(RetailTables.from_parquet(spark, root)), path)
    return spark.read.parquet(path)
