"""Link documents whose sets of word shingles nearly agree, and group the linked ones.

A document's shingles are hashed into groups, and the number in each group is
its point. Two sets share at most the sum of the smaller counts, so a tree of
points packed into boxes rules most pairs out, and only the rest are compared
shingle by shingle. No tree separates the points of unrelated long texts, which
all look alike, so points are first brought together by content: several random
parts of each set are hashed whole, and similar sets agree in some part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import seen_filter
from shoplens.llm import textbytes as tb
from shoplens.llm.components import components
from shoplens.llm.tables import PLACE, packed, read_table, stored, unpacked, with_fields

GROUPS = 256
#: A pair that just reaches the threshold agrees in each part with probability 0.35 or more, so fewer than one in 10^8 such pairs agree in none.
PARTS = 48
_MULTIPLIERS = tb.scramble(np.arange(1, PARTS + 1, dtype=np.uint64)) | np.uint64(1)
#: Rows of the tree's boxes, and of each side that one task compares.
_BOX, _BLOCK = 32, 2000


def _shingle_sets(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle keys of each row, ascending, and each row's bounds among them."""
    starts, ends, bounds = tb.find_words(data, offsets, tb.NOT_SPACE)
    words = tb.span_keys(tb.running_sums(tb.FOLDED[data]), starts, ends)
    rows = tb.row_of(bounds)
    inside = np.flatnonzero(np.arange(len(words)) + length <= bounds[rows + 1])
    counts = np.diff(bounds)
    short = np.flatnonzero((counts > 0) & (counts < length))
    whole = tb.span_keys(tb.running_sums(words), bounds[short], bounds[short + 1])
    keys, owner = np.concatenate((tb.window_keys(words, length)[inside], whole)), np.concatenate((rows[inside], short))
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    return keys[fresh], np.searchsorted(owner[fresh], np.arange(len(offsets)))


def _row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate((np.zeros(1, values.dtype), np.cumsum(values)))
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _part_keys(keys: np.ndarray, bounds: np.ndarray, percent: int) -> list[np.ndarray]:
    """Per row the keys of its random parts; rows that can only link with equal sets have none.

    Parts are drawn at a rate that suits the row's class of sizes. Sizes of
    linked sets differ little, so a row near its class's top also joins the next.
    """
    sizes = np.diff(bounds)
    apart = (100 - percent) / percent
    able = sizes * apart >= 1 - 1e-9
    grade = np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)
    out: list[list[np.ndarray]] = [[] for _ in sizes]
    content = tb.scramble(keys + np.uint64(1))
    for step in (0, 1):
        rows = np.flatnonzero(able if step == 0 else able & (sizes * 100 >= 2.0**grade * percent - 1e-6))
        if not len(rows):
            continue
        lengths = sizes[rows]
        own = np.concatenate(([0], np.cumsum(lengths)))
        index = np.arange(own[-1]) + np.repeat(bounds[rows] - own[:-1], lengths)
        top = 2.0 ** (grade[rows] + step)
        rate = 1 - np.exp(-1 / np.maximum(top * apart, 1))
        limit = np.repeat((rate * 2.0**32).astype(np.uint64), lengths)
        k, c = keys[index], content[index]
        for part, multiplier in enumerate(_MULTIPLIERS):
            sums = _row_sums(np.where((k * multiplier) >> np.uint64(32) < limit, c, np.uint64(0)), own)
            named = tb.scramble(sums + ((grade[rows] + step) * PARTS + part).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            for at in np.flatnonzero(sums):
                out[rows[at]].append(named[at])
    return [np.array(x, np.uint64).view(np.int64) for x in out]


def _scan(source: DataFrame, length: int, percent: int) -> DataFrame:
    """Each row with its set's size, digest (``node``, null if empty), parts and point."""
    kept = [*PLACE, "id", "carried"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in tb.sliced_texts(batch["text"]):
                keys, bounds = _shingle_sets(data, offsets, length)
                sizes = np.diff(bounds)
                place = np.repeat(np.arange(b - a), sizes) * GROUPS + (keys % np.uint64(GROUPS)).astype(np.int64)
                points = np.bincount(place, minlength=(b - a) * GROUPS).astype(np.int32).reshape(-1, GROUPS)
                node = pa.array(_row_sums(tb.scramble(keys ^ np.uint64(0x5555)), bounds).view(np.int64), mask=sizes == 0)
                parts = pa.array(_part_keys(keys, bounds, percent), pa.list_(pa.int64()))
                own = batch.slice(a, b - a)
                columns = [*(own[c] for c in kept), pa.array(sizes), node, parts, pa.array([p.tobytes() for p in points], pa.binary())]
                yield pa.record_batch(columns, names=[*kept, "n_shingles", "node", "parts", "point"])

    more = "n_shingles bigint, node bigint, parts array<bigint>, point binary"
    return source.select(*kept, "text").mapInArrow(scan, with_fields(source, kept, more))


def near_points(left: np.ndarray, right: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index pairs (left, right) whose counts leave room for a link, and the share of counts they have in common.

    They are found through boxes of similar right points.

    A set inside a box shares at most the summed minima with its upper corner,
    and a link needs ``percent`` of the left set shared.
    """
    order = np.lexsort((*right.T[:4], right.sum(1)))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    sizes = left.sum(1, dtype=np.int64)
    for start in range(0, len(order), _BOX):
        inside = order[start : start + _BOX]
        corner = right[inside].max(0)
        hits = np.flatnonzero(np.minimum(left, corner).sum(1, dtype=np.int64) * 100 >= percent * sizes)
        if len(hits):
            a, b = left[hits][:, None], right[inside][None]
            shared = np.minimum(a, b).sum(2, dtype=np.int64)
            both = sizes[hits][:, None] + right[inside].sum(1, dtype=np.int64)[None]
            x, y = np.nonzero(shared * (100 + percent) >= percent * both)
            found.append((hits[x], inside[y], shared[x, y] / both[x, y]))
    lefts, rights, common = (np.concatenate(part) for part in zip(*found, strict=True))
    return lefts, rights, common


def spanning(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Indices of links (a, b) that connect whatever all of them connect, earlier links preferred, without any circle."""
    names, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y = ends.reshape(2, -1)
    tree, rest, kept = np.arange(len(names)), np.arange(len(a)), []
    while len(rest := rest[tree[x[rest]] != tree[y[rest]]]):
        # Every tree takes its first link to another tree.
        first = np.full(len(names), len(a))
        np.minimum.at(first, tree[x[rest]], rest)
        np.minimum.at(first, tree[y[rest]], rest)
        taken = np.unique(first[first < len(a)])
        kept.append(taken)
        p, q, root = tree[x[taken]], tree[y[taken]], np.arange(len(names))
        while (root[p] != root[q]).any():
            low = np.minimum(root[p], root[q])
            np.minimum.at(root, p, low)
            np.minimum.at(root, q, low)
            root = root[root]
        tree = root[tree]
    return np.sort(np.concatenate(kept)) if kept else rest


def _points(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(-1, GROUPS)


def _confirmed(pairs: DataFrame, nodes: DataFrame, source: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose sets really reach the threshold."""
    pairs = stored(pairs, "pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted, _ = seen_filter.build(ends.join(nodes, "node").select("place_text"), _place_keys)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(seen_filter.passes(wanted, batch["place_text"].to_numpy().view(np.uint64))))
            for _, _, data, offsets in tb.sliced_texts(batch["text"]):
                keys, bounds = _shingle_sets(data, offsets, length)
                node = _row_sums(tb.scramble(keys ^ np.uint64(0x5555)), bounds).view(np.int64)
                yield pa.record_batch([pa.array(node), pa.array([keys[i:j].tobytes() for i, j in zip(bounds, bounds[1:], strict=False)], pa.binary())], names=["node", "keys"])

    held = stored(source.select("place_text", "text").mapInArrow(sets, "node bigint, keys binary"), "shingle-sets")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = np.zeros(len(batch), bool)
            for k in range(len(batch)):
                x, y = (np.frombuffer(batch[c][k].as_buffer(), np.uint64) for c in ("x", "y"))
                shared = len(x) + len(y) - len(np.union1d(x, y))
                links[k] = 100 * shared >= percent * (len(x) + len(y) - shared)
            yield batch.select(["a", "b"]).filter(pa.array(links))

    left, right = held.select(F.col("node").alias("a"), F.col("keys").alias("x")), held.select(F.col("node").alias("b"), F.col("keys").alias("y"))
    return stored(pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(compare, "a bigint, b bigint").distinct(), "confirmed")


def _place_keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    yield batch["place_text"].to_numpy().view(np.uint64)


def _with_points(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs whose points leave room for a link."""

    def room(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = _points(batch["x"]), _points(batch["y"])
            shared = np.minimum(x, y).sum(1, dtype=np.int64)
            fits = shared * (100 + percent) >= percent * (x.sum(1, dtype=np.int64) + y.sum(1, dtype=np.int64))
            yield batch.select(["a", "b"]).filter(pa.array(fits))

    left, right = (nodes.select(F.col("node").alias(n), F.col("point").alias(p)) for n, p in (("a", "x"), ("b", "y")))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(room, "a bigint, b bigint")


def _across(shared: DataFrame, labels: DataFrame, nodes: DataFrame, percent: int, sparse: bool) -> DataFrame:
    """Pairs that agree in a part, may link and are not in one component yet.

    Within a part, the nodes outside the first node's component are compared
    with all others, in blocks, so a task holds a bounded number of points.
    A ``sparse`` search gives only the closest pairs that connect as much as
    all of its pairs would, so a large group of near copies doesn't give the
    square of its size.
    """
    of = labels.withColumnRenamed("label", "known")
    labelled = shared.join(of, "node", "left").withColumn("label", F.coalesce("known", "node")).drop("known")
    pivots = of.withColumnRenamed("node", "pivot")
    labelled = labelled.join(pivots, "pivot", "left").withColumn("apart", F.col("label") != F.coalesce("known", "pivot")).drop("known")
    labelled = stored(labelled, "labelled-parts")
    members = F.bit_xor(F.xxhash64("node")).alias("members")
    counts = labelled.groupBy("key").agg(F.count_if("apart").alias("few"), F.count(F.lit(1)).alias("all"), members).where("few > 0")
    # Similar documents agree in many parts; those with the same members are searched once.
    counts = stored(counts.dropDuplicates(["members", "all"]).drop("members"), "part-counts")
    blocks = labelled.join(counts, "key").join(nodes.select("node", "point"), "node")
    blocks = blocks.withColumns({"rows": F.ceil(F.col("few") / _BLOCK).cast("int"), "columns": F.ceil(F.col("all") / _BLOCK).cast("int"), "draw": F.abs(F.xxhash64("node"))})
    member = F.struct("node", "label", "point")
    one = blocks.where("apart").select("key", (F.col("draw") % F.col("rows")).alias("row"), F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("column"), member.alias("x"), F.lit(None).alias("y"))
    other = blocks.select("key", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"), (F.col("draw") % F.col("columns")).alias("column"), F.lit(None).alias("x"), member.alias("y"))
    tasks = one.unionByName(other).groupBy("key", "row", "column").agg(F.collect_list("x").alias("x"), F.collect_list("y").alias("y"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                x, y = batch["x"][k].values, batch["y"][k].values
                if not len(x) or not len(y):
                    continue
                a, b, common = near_points(_points(x.field("point")), _points(y.field("point")), percent)
                (n, m), (p, q) = ([s.field(c).to_numpy() for c in ("node", "label")] for s in (x, y))
                new = m[a] != q[b]
                a, b, common = a[new], b[new], common[new]
                low, high = np.minimum(n[a], p[b]), np.maximum(n[a], p[b])
                if sparse:
                    # Equally close pairs go by their nodes, so that tasks with the same nodes choose the same pairs.
                    order = np.lexsort((high, low, -common))
                    chosen = order[spanning(m[a[order]], q[b[order]])]
                    low, high = low[chosen], high[chosen]
                yield pa.record_batch({"a": low, "b": high})

    return tasks.select("x", "y").mapInArrow(search, "a bigint, b bigint").distinct()


def similar_groups(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with ``n_shingles`` and ``component_id``.

    A document's set has the distinct runs of ``shingle`` words (without white
    space, A-Z lower-cased); a shorter text is one run. Two documents link when
    they share at least ``percent`` percent of the shingles they have together.
    ``component_id`` is the smallest id that links lead to, the document's own
    included. Null texts and texts without words have no shingles and no links.
    Rows without an id link like others; a group of only such rows has a null id.
    """
    return _grouped(docs, shingle, percent, id_col, text_col, keep_one=False)


def _grouped(docs: DataFrame, shingle: int, percent: int, id_col: str, text_col: str, keep_one: bool) -> DataFrame:
    source = packed(docs, id_col, text_col)
    scanned = stored(_scan(source, shingle, percent), "shingled")
    able = scanned.where(F.size("parts") > 0)
    nodes = stored(able.select("node", "place_text", "parts", "point").dropDuplicates(["node"]), "distinct-sets")
    members = nodes.select("node", F.explode("parts").alias("key"))
    shared = members.groupBy("key").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).where("pivot < last")
    # Reading the keys back gives the join its own exchange, whose large partitions Spark can split.
    shared = stored(members.join(stored(shared.drop("last"), "shared-keys"), "key"), "shared-parts")

    stars = shared.where("node != pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
    links = _confirmed(_with_points(stars, nodes, percent), nodes, source, shingle, percent)
    labels = components(links)
    # Few pairs join most of what belongs together. Where one of them fails, the second search tries every pair left.
    for sparse in (True, False):
        across = _across(shared, labels, nodes, percent, sparse)
        links = links.unionByName(_confirmed(across, nodes, source, shingle, percent))
        labels = components(links)

    group = F.coalesce("label", "node")
    told = scanned.select(*PLACE, "id", "carried", "n_shingles", "node").join(labels, "node", "left").withColumn("group", group)
    smallest = told.where("node is not null").groupBy("group").agg(F.min("id").alias("smallest"))
    told = told.join(smallest, "group", "left").withColumn("component_id", F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("smallest")))
    if not keep_one:
        return unpacked(told, docs, text_col, None, ["n_shingles", "component_id"])
    dropped = told.where("id != component_id").select(*PLACE).distinct()
    return unpacked(source.join(dropped, list(PLACE), "left_anti"), docs, text_col, "text", [])


def keep_one_of_each(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the smallest id of each group of :func:`similar_groups`; rows without an id and rows that repeat the kept id stay."""
    return _grouped(docs, shingle, percent, id_col, text_col, keep_one=True)


def similar_document_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies: 90 percent of the three-word shingles shared."""
    return similar_groups(read_table(spark, folder, "documents").select("doc_id", "text"), 3, 90)
