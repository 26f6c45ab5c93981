"""One spelling for each text value and one copy of each row, in all eight tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.measures import count_rows
from shoplens.plans.storage import output_dir, table_path, write_table
from shoplens.sources.schemas import SCHEMAS, TABLE_NAMES
from shoplens.sources.tables import RetailTables

_OUTER = " \t\n\r"


def changed_spellings(df: DataFrame) -> DataFrame:
    """``column_name, old_value, new_value, rows_changed`` for every stored text that another spelling replaces.

    Texts that are equal apart from case and outer white space are one value. Of
    their forms without outer white space the one on most rows stays, the first
    in code point order if several are equally common.
    """
    texts = [f.name for f in df.schema if f.dataType.simpleString() == "string"]
    each = df.select(F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value")) for c in texts))))
    stored = each.where("old_value IS NOT NULL").groupBy("column_name", "old_value").agg(count_rows().alias("rows_changed"))
    stored = stored.withColumn("form", F.trim("old_value", F.lit(_OUTER))).withColumn("value", F.lower("form"))
    forms = stored.groupBy("column_name", "value", "form").agg(F.sum("rows_changed").alias("n"))
    best = forms.groupBy("column_name", "value").agg(F.min(F.struct(-F.col("n"), "form")).getField("form").alias("new_value"))
    changed = stored.join(best, ["column_name", "value"]).where(F.col("old_value") != F.col("new_value"))
    return changed.select("column_name", "old_value", "new_value", "rows_changed")


def standardise_retail_tables(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write all eight tables with one spelling per text value and without repeated rows; list what changed.

    Nulls, empty texts, inner white space and all other columns stay as they are. A
    rerun replaces earlier output, and the job changes nothing in its own output.
    Returns ``table_name, column_name, old_value, new_value, rows_changed``.
    """
    target = output_dir(spark, target, "standardise_retail_tables")
    t = RetailTables.from_parquet(spark, source)
    report = None
    for name in TABLE_NAMES:
        path, rows = table_path(target, f"_changed/{name}"), t.table(name)
        if any(f.dataType.simpleString() == "string" for f in SCHEMAS[name]):
            write_table(changed_spellings(rows), path)
            changed = spark.read.parquet(path)
            for column in [f.name for f in SCHEMAS[name] if f.dataType.simpleString() == "string"]:
                own = changed.where(F.col("column_name") == column).select(F.col("old_value").alias(column), "new_value")
                rows = rows.join(own, column, "left").withColumn(column, F.coalesce("new_value", column)).drop("new_value")
            one = changed.select(F.lit(name).alias("table_name"), "*")
            report = one if report is None else report.unionByName(one)
        write_table(rows.select(*SCHEMAS[name].fieldNames()).distinct(), table_path(target, name))
    return report
