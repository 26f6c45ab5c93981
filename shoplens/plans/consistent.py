"""Write the consistent part of the retail tables apart from the rows that break a rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators import consistency
from shoplens.plans.storage import PARALLEL_WRITES, output_dir, table_path, write_table, write_tables
from shoplens.sources.schemas import SCHEMAS, TABLE_NAMES
from shoplens.sources.tables import RetailTables


def read_judged(spark: SparkSession, target: str, name: str) -> DataFrame:
    """One written table with all rows and the boolean ``kept``; a filter on ``kept`` reads only those files."""
    return spark.read.schema(T.StructType([*SCHEMAS[name].fields, T.StructField("kept", T.BooleanType())])).parquet(table_path(target, name))


def consistent_retail_tables(spark: SparkSession, source: str, target: str | None = None, parallel_writes: int = PARALLEL_WRITES) -> DataFrame:
    """Write each table to ``target/NAME`` with kept and rejected rows in folders of their own; count both.

    Kept is the largest set of rows in which an order has a known customer, a
    kept line and, once shipped, a kept shipment; a line has a kept order, a
    known product and a sound amount; a shipment has a kept order and possible
    times; a return has a kept line and exceeds neither its quantity nor its
    amount; and no movement's sign contradicts its type. Customers, stores and
    products all stay. Rows are written unchanged, repeated ones too; a rerun
    replaces earlier output. Returns ``table_name, rows_kept, rows_rejected``.
    """
    target = output_dir(spark, target, "consistent_retail_tables")
    t = RetailTables.from_parquet(spark, source).resolve_all()
    ids = table_path(target, "_kept_orders")
    write_table(consistency.consistent_orders(t), ids)
    orders = spark.read.parquet(ids)
    builds = {
        **{name: (lambda name=name: t.table(name).withColumn("kept", F.lit(True))) for name in ("customers", "stores", "products")},
        "order_headers": lambda: consistency.judged_headers(t, orders),
        "order_items": lambda: consistency.judged_lines(t, orders),
        "shipments": lambda: consistency.judged_shipments(t, orders),
        "inventory_movements": lambda: consistency.judged_movements(t),
    }
    paths = {name: table_path(target, name) for name in TABLE_NAMES}
    write_tables(builds, paths, parallel_writes, partition_by="kept")
    kept_lines = read_judged(spark, target, "order_items").where("kept")
    write_table(consistency.judged_returns(t, kept_lines), paths["item_returns"], partition_by="kept")

    counts = None
    for name in TABLE_NAMES:
        one = read_judged(spark, target, name).agg(F.lit(name).alias("table_name"), F.count_if("kept").alias("rows_kept"), F.count_if(~F.col("kept")).alias("rows_rejected"))
        counts = one if counts is None else counts.unionByName(one)
    return counts
