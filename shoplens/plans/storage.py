"""Writing report tables and counting what was written."""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import fresh_output_dir


def output_dir(spark: SparkSession, target: str | None, job: str) -> str:
    """``target`` if given, else a fresh folder for ``job`` under the shared checkpoint folder."""
    return target if target else fresh_output_dir(spark, job)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing whatever an earlier run left there.

    With ``partition_by`` each value of that column gets a folder of its own.
    """
    df.write.mode("overwrite").parquet(path, partitionBy=partition_by)


# Tables a job writes at the same time. Each write is its own Spark job; running a few together keeps the
# executors busy while a small table's job waits on its last tasks.
PARALLEL_WRITES = 4


def write_tables(
    builds: dict[str, Callable[[], DataFrame]], paths: dict[str, str], workers: int = PARALLEL_WRITES, partition_by: str | None = None
) -> None:
    """Write ``builds[name]()`` to ``paths[name]`` for every name, ``workers`` jobs at a time."""
    if workers <= 1:
        for name, build in builds.items():
            write_table(build(), paths[name], partition_by)
        return
    with ThreadPoolExecutor(max_workers=workers) as pool:
        pending = [pool.submit(lambda n=name, b=build: write_table(b(), paths[n], partition_by)) for name, build in builds.items()]
        for done in pending:
            done.result()


def row_counts(spark: SparkSession, paths: dict[str, str], column: str = "rows") -> DataFrame:
    """One row per named table: its name and the number of rows stored at its path.

    The counts come from one Spark job over the stored tables (Parquet keeps
    row counts in its footers), not from the driver.
    """
    parts = [spark.read.parquet(p).select(F.lit(name).alias("table_name")) for name, p in paths.items()]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    counted = stacked.groupBy("table_name").agg(F.count(F.lit(1)).alias(column))
    names = spark.createDataFrame([(n,) for n in paths], "table_name string")
    return names.join(counted, "table_name", "left").select(
        "table_name", F.coalesce(F.col(column), F.lit(0)).cast("bigint").alias(column)
    )


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its storage and, if it was relative, the folder that it starts from."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).makeQualified(folder).toString()


def folder_names(spark: SparkSession, path: str) -> list[str] | None:
    """Names of what lies directly in the folder ``path``, on any storage Spark can reach; None if it doesn't exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not files.exists(folder):
        return None
    return [entry.getPath().getName() for entry in files.listStatus(folder)]


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Ids of the ``batch_id=N`` folders under ``path``, smallest first; none if ``path`` doesn't exist."""
    prefix = "batch_id="
    return sorted(int(n.removeprefix(prefix)) for n in folder_names(spark, path) or [] if n.startswith(prefix))


def table_path(root: str, name: str) -> str:
    return os.path.join(root, name)
