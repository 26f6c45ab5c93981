"""Jobs that write one fact table and hand it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import facts
from shoplens.plans.storage import output_dir, table_path, write_table
from shoplens.sources.tables import RetailTables


def order_facts(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write the order fact table (one wide row per order header) and return it as stored."""
    target = output_dir(spark, target, "order_facts")
    path = table_path(target, "order_facts")
    write_table(facts.order_facts(RetailTables.from_parquet(spark, source)), path)
    return spark.read.parquet(path)
