"""Connected components of a graph of links, by label spreading and pointer jumping in Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """Rows (node, label) for the nodes of ``links`` (a, b); nodes that links join share their smallest node as label."""
    both = stored(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("label")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        spread = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("to"))
        jumps = labels.select(F.col("node").alias("to"), F.col("label").alias("beyond"))
        moved = stored(spread.join(jumps, "to").select("node", F.least("to", "beyond").alias("label"), "old"), "labels")
        labels = moved.select("node", "label")
        if moved.where("label != old").isEmpty():
            return labels
