"""Approximate nearest neighbours by inner product, from a neighbour graph built by NN-descent.

A few random trees put similar vectors into common leaves, and each leaf
compares its vectors with each other. Then rounds of joins introduce every
node's neighbours to one another until few lists improve. A query walks the
graph greedily: it keeps the best nodes seen and looks at their neighbours.

Equal vectors are one node, so copies neither crowd a node's list nor a task.
Vectors get one more component that makes them equally long; largest inner
product and nearest point are then the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import read_table, stored

TREES, LEAF, DEGREE, BEAM, EXPAND = 8, 500, 24, 256, 32
#: Vectors that the trees' splits are fitted on.
SAMPLE = 8192
MOST_ROUNDS = 12
_NEAR = "array<struct<likeness: double, id: bigint>>"


def _vectors(column: pa.Array, kind: type = np.float64) -> np.ndarray:
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), kind).reshape(len(values), -1).astype(np.float64)


def _points(column: pa.Array, kind: type) -> np.ndarray:
    """Equally long vectors. Their last component is stored as a sum of two, so it is also exact enough in single precision."""
    v = _vectors(column, kind)
    v[:, -2] += v[:, -1]
    return v[:, :-1]


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows (id, vector, digest) whose vector is finite, not zero and of the commonest length; doubles as bytes."""
    found = table.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{vector_col}`").cast("array<double>").alias("v")).where("id is not null and size(v) > 0")
    length = found.agg(F.mode(F.size("v"), deterministic=True)).first()[0] or 0

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = batch["v"].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(batch), -1)
            good = np.isfinite(v).all(1) & (v != 0).any(1)
            yield pa.record_batch([batch["id"].filter(pa.array(good)), pa.array([x.tobytes() for x in v[good] + 0.0], pa.binary())], names=["id", "vector"])

    return found.where(F.size("v") == length).mapInArrow(clean, "id bigint, vector binary").withColumn("digest", F.md5("vector"))


class Trees(NamedTuple):
    """Random trees of equal depth: each inner node has a direction and a cut."""

    directions: np.ndarray
    cuts: np.ndarray

    def leaves(self, v: np.ndarray) -> np.ndarray:
        """The leaf of each vector (first axis) in each tree."""
        out = np.zeros((len(v), len(self.cuts)), np.int64)
        for t in range(len(self.cuts)):
            at = np.zeros(len(v), np.int64)
            while at.size and self.cuts.shape[1] > at[0]:
                at = 2 * at + 1 + (np.einsum("ij,ij->i", v, self.directions[t][at]) > self.cuts[t][at])
            out[:, t] = at
        return out


def _fit_trees(sample: np.ndarray, nodes: int) -> Trees:
    rng = np.random.default_rng(0)
    depth = max(0, int(np.ceil(np.log2(max(min(nodes / LEAF, len(sample) / 16), 1)))))
    inner, width = 2**depth - 1, sample.shape[1]
    trees = Trees(np.zeros((TREES, inner, width)), np.zeros((TREES, inner)))
    for t in range(TREES):
        own = np.zeros(len(sample), np.int64)
        for node in range(inner):
            here = np.flatnonzero(own == node)
            ends = sample[rng.choice(here, 2)] if len(here) else rng.normal(size=(2, width))
            trees.directions[t, node] = ends[0] - ends[1]
            side = sample[here] @ trees.directions[t, node]
            trees.cuts[t, node] = np.median(side) if len(here) else 0
            own[here] = 2 * node + 1 + (side > trees.cuts[t, node])
    return trees


def _best(lists: DataFrame, most: int) -> DataFrame:
    """The ``most`` likest of all lists of a node."""
    joined = lists.groupBy("node").agg(F.flatten(F.collect_list("near")).alias("near"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["near"]
            owner = np.repeat(np.arange(len(rows)), rows.value_lengths().to_numpy())
            likeness, ids = (rows.flatten().field(c).to_numpy() for c in ("likeness", "id"))
            order = np.lexsort((-likeness, ids, owner))
            first = np.ones(len(order), bool)
            first[1:] = (ids[order[1:]] != ids[order[:-1]]) | (owner[order[1:]] != owner[order[:-1]])
            order = order[first]
            order = order[np.lexsort((ids[order], -likeness[order], owner[order]))]
            starts = np.searchsorted(owner[order], np.arange(len(rows) + 1))
            order = order[np.arange(len(order)) - starts[owner[order]] < most]
            offsets = np.searchsorted(owner[order], np.arange(len(rows) + 1)).astype(np.int32)
            near = pa.StructArray.from_arrays([pa.array(likeness[order]), pa.array(ids[order])], names=["likeness", "id"])
            yield pa.record_batch([batch["node"], pa.ListArray.from_arrays(pa.array(offsets), near)], names=["node", "near"])

    return joined.mapInArrow(merge, f"node bigint, near {_NEAR}")


def _introduced(groups: DataFrame, kind: type, most: int, bounded: bool) -> DataFrame:
    """Lists from comparing the members (id, vector and, if ``bounded``, the likeness to beat) of each group with each other."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch["members"]:
                members = members.values
                ids, v = members.field("id").to_numpy(), _points(members.field("vector"), kind)
                likeness = v @ v.T
                np.fill_diagonal(likeness, -np.inf)
                if bounded:
                    likeness[likeness <= members.field("beat").to_numpy()[:, None]] = -np.inf
                width = min(most, len(ids) - 1)
                if width < 1:
                    continue
                top = np.argpartition(-likeness, width - 1, axis=1)[:, :width]
                value = np.take_along_axis(likeness, top, 1)
                rows, columns = np.nonzero(value > -np.inf)
                near = pa.StructArray.from_arrays([pa.array(value[rows, columns]), pa.array(ids[top[rows, columns]])], names=["likeness", "id"])
                offsets = np.searchsorted(rows, np.arange(len(ids) + 1)).astype(np.int32)
                some = np.diff(offsets) > 0
                lists = pa.ListArray.from_arrays(pa.array(offsets), near)
                yield pa.record_batch([pa.array(ids), lists], names=["node", "near"]).filter(pa.array(some))

    return groups.select("members").mapInArrow(compare, f"node bigint, near {_NEAR}")


def _links(graph: DataFrame, most: int) -> DataFrame:
    """Edges (node, id) in both directions; of the nodes that list another, its ``most`` likest count, so no node has many."""
    edges = graph.select("node", F.explode("near").alias("e")).select("node", "e.id", "e.likeness")
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("likeness"), "node"))
    edges = edges.withColumn("rank", rank).where(F.col("rank") <= most).select("node", "id")
    return edges.unionByName(edges.select(F.col("id").alias("node"), F.col("node").alias("id"))).distinct()


def build_graph(nodes: DataFrame, kind: type, trees: Trees, count: int, settled: float = 0.05) -> DataFrame:
    """Each node's likest others (``near``), for ``nodes`` (node, vector): tree leaves first, then NN-descent.

    Rounds end when fewer than ``settled`` of the list entries are new.
    """
    chunks = int(np.ceil(count / max(len(trees.cuts[0]) + 1, 1) / (2 * LEAF)))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaves", pa.array(list(trees.leaves(_points(batch["vector"], kind))), pa.list_(pa.int64())))

    leaves = nodes.mapInArrow(placed, "node bigint, vector binary, leaves array<bigint>").select("node", "vector", F.posexplode("leaves").alias("tree", "leaf"))
    member = F.struct(F.col("node").alias("id"), "vector")
    groups = leaves.groupBy("tree", "leaf", F.pmod(F.xxhash64("node", "tree"), F.lit(chunks)).alias("chunk")).agg(F.collect_list(member).alias("members"))
    graph = stored(_best(_introduced(groups, kind, DEGREE, False), DEGREE), "neighbour-graph")
    for _ in range(MOST_ROUNDS):
        beat = F.when(F.size("near") < DEGREE, F.lit(float("-inf"))).otherwise(F.element_at("near", -1)["likeness"])
        known = nodes.join(graph.select("node", beat.alias("beat")), "node", "left").select(F.col("node").alias("id"), "vector", F.coalesce("beat", F.lit(float("-inf"))).alias("beat"))
        groups = _links(graph, DEGREE).join(known, "id").groupBy("node").agg(F.collect_list(F.struct("id", "vector", "beat")).alias("members"))
        better = stored(_best(graph.unionByName(_introduced(groups, kind, 8, True)), DEGREE), "neighbour-graph")
        old = graph.select("node", F.col("near.id").alias("old"))
        fresh = better.join(old, "node", "left").agg(F.sum(F.size(F.array_except("near.id", F.coalesce("old", F.array().cast("array<bigint>"))))), F.sum(F.size("near"))).first()
        graph = better
        if (fresh[0] or 0) <= settled * (fresh[1] or 0):
            break
    return graph


def _walk(queries: DataFrame, nodes: DataFrame, kind: type, graph: DataFrame, starts: DataFrame) -> DataFrame:
    """The best nodes (``beam``) that a greedy search finds for each query (query, vector), from ``starts`` (query, id).

    ``likeness`` is the inner product of the two original vectors in double precision.
    """
    around = stored(_links(graph, 2 * DEGREE).groupBy("node").agg(F.collect_list("id").alias("others")), "links")
    beam_type = "array<struct<likeness: double, id: bigint, done: boolean>>"

    def advance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = []
            for query, beam, found in zip(_points(batch["vector"], kind) if len(batch) else [], batch["beam"], batch["found"], strict=True):
                seen = [(np.zeros(0), np.zeros(0, np.int64), np.zeros(0, bool))]
                if beam.is_valid:
                    seen.append(tuple(beam.values.field(c).to_numpy(zero_copy_only=False) for c in ("likeness", "id", "done")))
                if found.is_valid and len(found.values):
                    # Without the added component; summed row by row, so a pair's value never depends on the others.
                    likeness = (_points(found.values.field("vector"), kind)[:, :-1] * query[:-1]).sum(1)
                    seen.append((likeness, found.values.field("id").to_numpy(), np.zeros(len(likeness), bool)))
                likeness, ids, done = map(np.concatenate, zip(*seen, strict=True))
                order = np.lexsort((ids, -likeness))[:BEAM]
                best.append((likeness[order], ids[order], done[order]))
            offsets = np.cumsum([0, *(len(ids) for _, ids, _ in best)]).astype(np.int32)
            columns = [pa.array(np.concatenate(c)) for c in zip(*best, strict=True)] or [pa.array([], t) for t in (pa.float64(), pa.int64(), pa.bool_())]
            beams = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, names=["likeness", "id", "done"]))
            yield pa.record_batch([batch["query"], batch["vector"], beams], names=["query", "vector", "beam"])

    state, asked = queries.withColumn("beam", F.lit(None).cast(beam_type)), starts
    vectors = nodes.select(F.col("node").alias("id"), "vector")
    for _ in range(4 * MOST_ROUNDS):
        found = asked.join(vectors, "id").groupBy("query").agg(F.collect_list(F.struct("id", "vector")).alias("found"))
        state = stored(state.join(found, "query", "left").mapInArrow(advance, f"query bigint, vector binary, beam {beam_type}"), "beams")
        turn = F.slice(F.filter("beam", lambda b: ~b["done"]), 1, EXPAND)["id"]
        opened = state.select("query", F.explode(turn).alias("node"), F.col("beam.id").alias("held"))
        if opened.isEmpty():
            break
        others = opened.join(around, "node").select("query", F.explode(F.array_except("others", "held")).alias("id"))
        asked = others.distinct()
        marked = F.transform("beam", lambda b: F.struct(b["likeness"].alias("likeness"), b["id"].alias("id"), (b["done"] | F.array_contains("turn", b["id"])).alias("done")))
        state = state.withColumn("turn", turn).withColumn("beam", marked).drop("turn")
    return state.select("query", "beam")


def nearest(table: DataFrame, is_query: F.Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product with each query row, as found by the graph search.

    Returns ``query_id``, ``rank`` (from 1, ties to the smaller id), ``vec_id``
    and ``score`` (the inner product in double precision). ``is_query`` is a
    condition on the column ``id``. A row is no neighbour of its own; other rows
    with its vector are. Rows without an id, and vectors that are null, zero,
    not finite, with a null component or not of the commonest length take no
    part. Repeated ids count as one row for each of their vectors.
    """
    rows = stored(usable_vectors(table, id_col, vector_col), "vectors")
    distinct = rows.groupBy("digest").agg(F.min_by("vector", "id").alias("exact"))
    numbered = distinct.select("digest", F.xxhash64("digest").alias("node"), "exact")
    longest = rows.mapInArrow(_longest, "most double").agg(F.max("most")).first()[0] or 1.0
    # Single precision holds what a column of floats has; any other column keeps double precision.
    single = table.schema[vector_col].dataType.simpleString() == "array<float>" and longest < 1e38
    kind = np.float32 if single else np.float64

    def level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Vectors with the component that makes them equally long, in two parts."""
        for batch in batches:
            v = _vectors(batch["exact"]) if len(batch) else np.zeros((0, 1))
            rest = np.sqrt(np.maximum(longest**2 - (v**2).sum(1), 0))
            most = rest.astype(kind)
            own = np.column_stack((v, most, rest - most)).astype(kind)
            yield pa.record_batch([batch["digest"], batch["node"], pa.array([x.tobytes() for x in own], pa.binary())], names=["digest", "node", "vector"])

    distinct = stored(numbered.mapInArrow(level, "digest string, node bigint, vector binary"), "distinct-vectors")
    nodes = distinct.select("node", "vector")
    count = nodes.count()
    sample = nodes.orderBy("node").limit(SAMPLE).toArrow()["vector"].combine_chunks()
    trees = _fit_trees(_points(sample, kind) if len(sample) else np.zeros((1, 1)), count)
    graph = build_graph(nodes, kind, trees, count)

    asking = rows.where(is_query).select(F.col("id").alias("query_id"), "digest").distinct().join(distinct.select("digest", "node"), "digest")
    queries = stored(asking.select("node").distinct().join(nodes, "node").select(F.col("node").alias("query"), "vector"), "queries")
    starts = queries.select("query", F.col("query").alias("id"))
    beams = _walk(queries, nodes, kind, graph, starts)

    # The query's own vector may be one of the best k + 1; nodes that tie with the last of them count too.
    last = F.element_at("beam", F.least(F.lit(k + 1), F.size("beam")))["likeness"]
    best = beams.withColumn("last", last).select("query", F.explode(F.filter("beam", lambda b: b["likeness"] >= F.col("last"))).alias("b"))
    scored = best.select("query", F.col("b.id").alias("node"), F.col("b.likeness").alias("score"))
    # Of equal vectors no more than k + 1 can be in a result, the query's own row included.
    copies = rows.select("id", "digest").distinct().withColumn("copy", F.row_number().over(Window.partitionBy("digest").orderBy("id"))).where(F.col("copy") <= k + 1)
    copies = copies.join(distinct.select("digest", "node"), "digest").select("node", F.col("id").alias("vec_id"))
    listed = scored.join(copies, "node").join(asking.select("query_id", F.col("node").alias("query")), "query").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return listed.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _longest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            yield pa.record_batch({"most": [float(np.sqrt((_vectors(batch["vector"]) ** 2).sum(1).max()))]})


def neighbour_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("id") % 20 == 0)
