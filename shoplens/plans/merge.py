"""Keep the order fact table current by merging batches of new and late rows.

A batch holds new rows of order_headers, order_items, item_returns and
shipments, in any split: orders can arrive weeks late, and lines or returns
can arrive before their order. A row delivered again under its key replaces
the older version, also when it moved to another order; shipments have no key,
so theirs only add up. Every batch is first stored under its own number. Then
the facts of the orders it touches are recomputed from the newest versions of
their rows and stored as their new facts.

Everything is stored in buckets by the id that it is looked up by, so a merge
moves the rows of its batch between tasks, but not those stored before.
Everything is worked out from the stored batches, so merging a batch again, after
a stop or by mistake, leaves the table as it should be.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.measures import month_label
from shoplens.operators.facts import order_facts
from shoplens.plans.storage import folder_names, full_path
from shoplens.sources.schemas import SCHEMAS
from shoplens.sources.tables import RetailTables

# Tables a batch may carry, with the column that decides the bucket of a row.
MERGED_TABLES: dict[str, str] = {
    "order_headers": "order_id",
    "order_items": "order_id",
    "item_returns": "return_id",
    "shipments": "order_id",
}
# Tables worked out from them: the order that each line named, the orders that a batch touches, and their facts.
BUCKETS_BY = MERGED_TABLES | {"line_orders": "order_item_id", "touched": "order_id", "facts": "order_id"}


class OrderFactsStore:
    """An order fact table under ``root`` that accepts batches with :meth:`merge`.

    A new store has ``parts`` buckets, or as many as the session has shuffle
    partitions; it keeps that number. Its tables are registered in the session's
    catalogue, which is how Spark knows of the buckets.
    """

    def __init__(self, spark: SparkSession, root: str, parts: int | None = None):
        self.spark = spark
        self.root = full_path(spark, root)
        self.parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _open(self) -> None:
        """Register the tables with all that is stored of them, also by other sessions."""
        prefix = "buckets="
        found = [n for n in folder_names(self.spark, self.root) or [] if n.startswith(prefix)]
        self.parts = int(found[0].removeprefix(prefix)) if found else self.parts
        self._folder = os.path.join(self.root, f"{prefix}{self.parts}")
        self._prefix = f"order_facts_{hashlib.sha256(self._folder.encode()).hexdigest()[:16]}_"
        empty = order_facts(RetailTables(**{n: self.spark.createDataFrame([], SCHEMAS[n]) for n in MERGED_TABLES}))
        columns = {n: ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[n]) for n in MERGED_TABLES} | {
            "line_orders": "order_item_id bigint, order_id bigint",
            "touched": "order_id bigint, lines_gone array<bigint>",
            "facts": ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in empty.schema),
        }
        stored = (folder_names(self.spark, self._folder) or []) + (folder_names(self.spark, self.root) or [])
        for name, by in BUCKETS_BY.items():
            # Facts lie by month, so a merge leaves the files of other months alone.
            month, part = (", order_month string", "order_month") if name == "facts" else ("", "version")
            location = os.path.join(self.root if name == "facts" else self._folder, name).replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self._prefix}{name} ({columns[name]}, version bigint{month}) USING parquet OPTIONS (compression 'zstd') "
                f"PARTITIONED BY ({part}) CLUSTERED BY ({by}) INTO {self.parts} BUCKETS LOCATION '{location}'"
            )
            if name in stored:
                self.spark.catalog.recoverPartitions(f"{self._prefix}{name}")

    def _stored(self, name: str) -> DataFrame:
        """All stored rows of ``name`` with their ``version``: the batch that brought them or, for facts, the number of the merge."""
        return self.spark.table(f"{self._prefix}{name}")

    def _store(self, name: str, version: int, rows: DataFrame) -> None:
        """Store ``rows`` as that version of ``name``, replacing what an earlier try left of it."""
        self.spark.sql(f"INSERT OVERWRITE {self._prefix}{name} PARTITION (version = {version}) SELECT * FROM {{rows}}", rows=rows)

    def _newest(self, rows: DataFrame, *key: str) -> DataFrame:
        """The newest version for each ``key``. Of two within one batch the greater row wins, which keeps reruns equal."""
        rest = [c for c in rows.columns if c not in (*key, "version")]
        return rows.groupBy(*key).agg(F.max(F.struct("version", *rest)).alias("row")).select(*key, *(F.col("row")[c].alias(c) for c in rest))

    def current(self) -> DataFrame:
        """The current order fact table."""
        self._open()
        return self._newest(self._stored("facts").drop("order_month"), "order_id")

    def merge(self, batch_id: int, batch: RetailTables) -> None:
        """Merge one batch. Of two versions of a row that of the greater ``batch_id`` counts, whichever is merged first."""
        self._open()
        for name in MERGED_TABLES:
            self._store_batch(name, batch_id, batch.table(name))
        stored_lines = self._stored("order_items").where(F.col("version") == batch_id)
        self._store("line_orders", batch_id, self._in_buckets("line_orders", stored_lines.select("order_item_id", "order_id")))
        self._store("touched", batch_id, self._touched_orders(batch_id))
        touched = self._stored("touched").where(F.col("version") == batch_id).drop("version")
        ids = touched.select("order_id")
        items = self._stored("order_items").where(F.col("order_item_id").isNotNull()).join(touched, "order_id")
        stayed = F.col("lines_gone").isNull() | ~F.array_contains("lines_gone", F.col("order_item_id"))
        tables = RetailTables(
            order_headers=self._newest(self._stored("order_headers").join(ids, "order_id", "left_semi"), "order_id"),
            order_items=self._newest(items.where(stayed).drop("lines_gone"), "order_id", "order_item_id"),
            shipments=self._stored("shipments").join(ids, "order_id", "left_semi"),
        )
        recomputed = order_facts(tables.with_shared(refunds_per_order=self._refunds(ids)))
        last = self._stored("facts").agg(F.max("version")).first()[0]
        numbered = recomputed.withColumn("version", F.lit(0 if last is None else last + 1).cast("bigint"))
        numbered.withColumn("order_month", month_label("order_datetime")).write.insertInto(f"{self._prefix}facts")

    def _in_buckets(self, name: str, rows: DataFrame) -> DataFrame:
        """``rows`` dealt out so that one task writes each bucket of ``name``."""
        return rows.repartition(self.parts, BUCKETS_BY[name])

    def _store_batch(self, name: str, batch_id: int, df: DataFrame) -> None:
        self._store(name, batch_id, self._in_buckets(name, df.select(*SCHEMAS[name].fieldNames())))

    def _refunds(self, ids: DataFrame) -> DataFrame:
        """Return rows and refunds per order in ``ids``; a return counts for the order that its line belongs to now."""
        returns = self._newest(self._stored("item_returns").where(F.col("return_id").isNotNull()), "return_id")
        lines = self._newest(self._stored("line_orders"), "order_item_id")
        found = returns.select("order_item_id", "refund_amount").join(lines, "order_item_id").join(ids, "order_id", "left_semi")
        return found.groupBy("order_id").agg(F.count(F.lit(1)).alias("returns"), F.sum("refund_amount").alias("refunds"))

    def _touched_orders(self, batch_id: int) -> DataFrame:
        """Order ids whose facts this batch can change, each with the lines that once named it and now name another order.

        A line or return that moved touches the order that it left as well.
        """
        new = {name: self._stored(name).where(F.col("version") == batch_id) for name in MERGED_TABLES}
        returned = self._stored("item_returns").join(new["item_returns"].select("return_id"), "return_id", "left_semi")
        lines = new["order_items"].select("order_item_id").unionByName(returned.select("order_item_id"))
        ids = (
            self._stored("line_orders").join(lines, "order_item_id", "left_semi").select("order_id")
            .unionByName(new["order_headers"].select("order_id"))
            .unionByName(new["shipments"].select("order_id"))
        )
        named = self._stored("line_orders").where(F.col("order_item_id").isNotNull()).groupBy("order_item_id")
        orders = named.agg(F.max(F.struct("version", "order_id")).alias("now"), F.collect_set("order_id").alias("ever"))
        left = orders.select("order_item_id", F.explode(F.array_except("ever", F.array("now.order_id"))).alias("order_id"))
        gone = left.groupBy("order_id").agg(F.collect_list("order_item_id").alias("lines_gone"))
        return self._in_buckets("touched", ids.where(F.col("order_id").isNotNull())).distinct().join(gone, "order_id", "left")
