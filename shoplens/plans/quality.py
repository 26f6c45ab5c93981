"""Run the thirteen data checks, keep their offending rows and summarise them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import validation
from shoplens.operators.validation import CHECKS
from shoplens.plans.storage import output_dir, row_counts, table_path, write_table
from shoplens.sources.tables import RetailTables


def data_quality_report(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write each check's offending rows to its own quarantine table and a summary table.

    The summary has one row per check, ``check_name, offending_rows``, zero
    included; for ``movement_types`` the count is the number of distinct
    types. A check that fails to run raises and fails the whole job, so a
    summary is never written over missing quarantine tables.
    """
    target = output_dir(spark, target, "data_quality_report")
    tables = RetailTables.from_parquet(spark, source)
    quarantine = {}
    for name, check in CHECKS.items():
        quarantine[name] = table_path(target, f"quarantine/{name}")
        write_table(check(tables), quarantine[name])
    summary = row_counts(spark, quarantine, "offending_rows").withColumnRenamed("table_name", "check_name")
    summary_path = table_path(target, "summary")
    write_table(summary.coalesce(1), summary_path)
    return spark.read.parquet(summary_path)


DATA_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, COUNT(*) AS offending_rows FROM ({getattr(validation, name.upper() + '_SQL')})"
    for name in CHECKS
)
