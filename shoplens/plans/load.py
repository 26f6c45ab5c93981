"""Load the eight raw retail tables, from Parquet or comma-separated files, into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans.storage import PARALLEL_WRITES, output_dir, row_counts, table_path, write_tables
from shoplens.sources.schemas import SCHEMAS, TABLE_NAMES
from shoplens.sources.tables import csv_ingest, read_table


def load_retail_tables(
    spark: SparkSession, source: str, target: str | None = None, parallel_writes: int = PARALLEL_WRITES
) -> DataFrame:
    """Copy every table under ``source`` to ``target`` with its declared schema; report row counts.

    Each source file's schema is checked against the declared one first, and
    any difference in a column name or type fails the job before anything is
    written. Values are carried unchanged (no trimming, case change,
    deduplication or null filling). Each table is written with overwrite, so
    a rerun, also after a stop part-way, replaces earlier output instead of
    appending. Up to ``parallel_writes`` tables are written at the same time. Returns ``table_name, rows_read, rows_written``.
    """
    target = output_dir(spark, target, "load_retail_tables")
    frames = {name: read_table(spark, source, name, verify=True) for name in TABLE_NAMES}
    written = {name: table_path(target, name) for name in frames}
    write_tables({name: (lambda df=df: df) for name, df in frames.items()}, written, parallel_writes)
    read = row_counts(spark, {n: f"{source}/{n}.parquet" for n in TABLE_NAMES}, "rows_read")
    wrote = row_counts(spark, written, "rows_written")
    return read.join(wrote, "table_name", "inner").select("table_name", "rows_read", "rows_written").orderBy(
        F.col("table_name")
    )


LOAD_RETAIL_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS rows_read, COUNT(*) AS rows_written FROM {name}" for name in TABLE_NAMES
)


def load_retail_csv(spark: SparkSession, source: str, target: str | None = None, parallel_writes: int = PARALLEL_WRITES) -> DataFrame:
    """Load ``source/NAME.csv`` (a file or a folder of files) for all eight tables and say what arrived in each column.

    See :func:`csv_ingest` for the form of the files; quoted values may hold line
    breaks, so large tables should come as several files. Values keep their white
    space, case and accents. A wrong header or a value that doesn't fit fails
    the job. Each table is written with overwrite, so a rerun replaces earlier
    output. Returns ``table_name, column_name, data_type, rows_loaded,
    null_values``, counted in the written tables.
    """
    target = output_dir(spark, target, "load_retail_csv")
    written = {name: table_path(target, name) for name in TABLE_NAMES}
    builds = {name: (lambda name=name: csv_ingest(spark, table_path(source, f"{name}.csv"), name, multi_line=True)) for name in TABLE_NAMES}
    write_tables(builds, written, parallel_writes)
    report = None
    for name, path in written.items():
        columns = [
            F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), F.count_if(F.col(f.name).isNull()).alias("null_values"))
            for f in SCHEMAS[name]
        ]
        counted = spark.read.schema(SCHEMAS[name]).parquet(path).agg(F.count(F.lit(1)).alias("rows_loaded"), F.array(*columns).alias("columns"))
        counted = counted.select(F.lit(name).alias("table_name"), "rows_loaded", F.inline("columns"))
        report = counted if report is None else report.unionByName(counted)
    return report.select("table_name", "column_name", "data_type", "rows_loaded", "null_values")
