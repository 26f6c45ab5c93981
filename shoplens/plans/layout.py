"""Order tables stored by order id, so that joins on it need no exchange."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans.storage import output_dir, table_path
from shoplens.sources.tables import RetailTables

ORDER_TABLES = ("order_headers", "order_items", "shipments")


def lay_out_order_tables(spark: SparkSession, root: str, target: str | None = None, parts: int | None = None, prefix: str = "by_order_") -> DataFrame:
    """Store order headers, lines and shipments in ``parts`` buckets by order id; count their rows and orders.

    The tables are registered in the session's catalogue as ``prefix`` + name, which
    is how Spark knows of the buckets; :func:`laid_out_tables` reads them. All
    rows are stored unchanged. Without ``parts`` there are as many as the session
    has shuffle partitions. A rerun replaces the tables. Returns ``table_name,
    rows_written, orders``.
    """
    target = output_dir(spark, target, "lay_out_order_tables")
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    source = RetailTables.from_parquet(spark, root)
    report = None
    for name in ORDER_TABLES:
        # One task per bucket writes one file; its hash is the one that buckets use.
        rows = source.table(name).repartition(parts, "order_id")
        rows.write.mode("overwrite").bucketBy(parts, "order_id").sortBy("order_id").option("path", table_path(target, name)).saveAsTable(f"{prefix}{name}")
        one = spark.table(f"{prefix}{name}").agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_written"), F.count_distinct("order_id").alias("orders"))
        report = one if report is None else report.unionByName(one)
    return report


def laid_out_tables(spark: SparkSession, root: str, prefix: str = "by_order_") -> RetailTables:
    """The tables under ``root``, with order headers, lines and shipments as laid out by order id."""
    return RetailTables.from_parquet(spark, root).replace(**{name: spark.table(f"{prefix}{name}") for name in ORDER_TABLES})
