"""Find benchmark passages inside training documents.

Each benchmark item is cut into windows of consecutive words. A window that
occurs in a document brings all its shingles along, so it is enough to look for
its rarest one: the shingles are ordered by how often the corpus has them, and
only the first joins. The shingle's place in the window and the document's
length then say where the window would have to lie, and its words are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import seen_filter
from shoplens.llm import textbytes as tb
from shoplens.llm.tables import PLACE, packed, read_table, stored, unpacked, with_fields

SHINGLE = 3
#: Corpus counts of shingles are kept for this many hash groups.
_GROUPS = 1 << 16


def _words(data: np.ndarray, offsets: np.ndarray):
    starts, ends, bounds = tb.find_words(data, offsets, tb.ALPHANUMERIC)
    return bounds, tb.span_keys(tb.running_sums(tb.FOLDED[data]), starts, ends)


def _inside(bounds: np.ndarray, length: int) -> np.ndarray:
    """Starts of the runs of ``length`` words that stay in their row."""
    return np.flatnonzero(np.arange(bounds[-1]) + length <= np.repeat(bounds[1:], np.diff(bounds)))


def _item_windows(items: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """One row per distinct window of an item: item, its word keys, and its shingles' keys in order."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in tb.sliced_texts(batch["text"]):
                bounds, words = _words(data, offsets)
                rows, starts = [], []
                for row in range(b - a):
                    n = bounds[row + 1] - bounds[row]
                    starts += range(bounds[row], bounds[row] + max(min(n, 1), n - window + 1))
                    rows += [row] * (len(starts) - len(rows))
                windows = [words[s : min(s + window, bounds[r + 1])] for r, s in zip(rows, starts, strict=True)]
                shingles = [tb.window_keys(w, min(SHINGLE, len(w))).view(np.int64) for w in windows]
                kind = pa.list_(pa.int64())
                yield pa.record_batch(
                    [batch["item"].slice(a, b - a).take(pa.array(rows, pa.int64())), pa.array([w.view(np.int64) for w in windows], kind), pa.array(shingles, kind)],
                    names=["item", "words", "shingles"],
                )

    source = items.select(F.col(f"`{id_col}`").cast("string").alias("item"), F.col(f"`{text_col}`").cast("string").alias("text"))
    return source.mapInArrow(cut, "item string, words array<bigint>, shingles array<bigint>").distinct()


def _shingle_counts(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """How many shingles of the corpus fall into each hash group."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_GROUPS, np.int64)
        for batch in batches:
            for _, _, data, offsets in tb.sliced_texts(batch["text"]):
                bounds, words = _words(data, offsets)
                for length in lengths:
                    keys = tb.window_keys(words, length)[_inside(bounds, length)]
                    total += np.bincount((keys % np.uint64(_GROUPS)).astype(np.int64), minlength=_GROUPS)
        yield pa.record_batch({"group": pa.array(np.arange(_GROUPS, dtype=np.int32)), "seen": pa.array(total)})

    return docs.select("text").mapInArrow(counted, "group int, seen bigint").groupBy("group").agg(F.sum("seen").alias("seen"))


def benchmark_hits(
    docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
    keep_text: bool = False,
) -> DataFrame:
    """``docs`` with the benchmark words each one holds.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
    An item's windows are its runs of ``window`` words; a shorter item with
    words is one window. Adds ``n_words``, ``n_hit`` (words inside any
    occurrence of a window) and ``items`` (ids, as text, of the items whose
    windows occur, sorted). Null and empty texts have no words; items without an
    id count for ``n_hit`` but are not listed. The text is left out unless
    ``keep_text`` is set.
    """
    source = packed(docs, id_col, text_col)
    windows = stored(_item_windows(items, window, item_id_col, item_text_col), "benchmark-windows")
    lengths = sorted(r[0] for r in windows.select(F.least(F.size("words"), F.lit(SHINGLE))).distinct().collect())
    rarity = _shingle_counts(source, lengths)
    spread = windows.select("item", "words", F.posexplode("shingles").alias("offset", "key"))
    spread = spread.withColumn("group", F.pmod("key", F.lit(_GROUPS)).cast("int")).join(rarity, "group", "left")
    prefix = (
        spread.groupBy("item", "words")
        .agg(F.min(F.struct("seen", "key", "offset")).alias("rarest"))
        .select("item", "words", F.size("words").alias("length"), "rarest.key", "rarest.offset")
    )
    prefix = stored(prefix, "benchmark-prefixes")
    wanted, _ = seen_filter.build(prefix.select("key"), _keys)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per document its number of words and, for each shingle that may be wanted, the words around it."""
        for batch in batches:
            for a, b, data, offsets in tb.sliced_texts(batch["text"]):
                bounds, words = _words(data, offsets)
                found: list[list[dict]] = [[] for _ in range(b - a)]
                for length in lengths:
                    keys, starts = tb.window_keys(words, length), _inside(bounds, length)
                    starts = starts[seen_filter.passes(wanted, keys[starts])]
                    for s, row in zip(starts, np.searchsorted(bounds, starts, "right") - 1, strict=True):
                        first, last = max(s - window, bounds[row]), min(s + window, bounds[row + 1])
                        found[row].append({"key": keys[s].view(np.int64), "at": s - bounds[row], "first": first - bounds[row], "near": words[first:last].view(np.int64)})
                own = batch.slice(a, b - a)
                yield pa.record_batch([*(own[c] for c in kept), pa.array(np.diff(bounds)), pa.array(found, kind)], names=[*kept, "n_words", "found"])

    told = ["carried", "text"] if keep_text else ["carried"]
    kept = [*PLACE, *told]
    kind = pa.list_(pa.struct({"key": pa.int64(), "at": pa.int32(), "first": pa.int32(), "near": pa.list_(pa.int64())}))
    more = "n_words bigint, found array<struct<key: bigint, at: int, first: int, near: array<bigint>>>"
    scanned = stored(source.select(*PLACE, "carried", "text").mapInArrow(candidates, with_fields(source, kept, more)), "benchmark-candidates")
    start = F.col("at") - F.col("offset")
    hits = (
        scanned.select(*PLACE, "n_words", F.explode("found").alias("f"))
        .select(*PLACE, "n_words", "f.*")
        .join(prefix, "key")
        .where((start >= F.col("first")) & (start + F.col("length") <= F.col("n_words")))
        .where(F.slice("near", start - F.col("first") + 1, F.col("length")) == F.col("words"))
        .groupBy(*PLACE)
        .agg(
            F.collect_set(F.struct(start.alias("start"), "length")).alias("spans"),
            F.sort_array(F.collect_set("item")).alias("items"),
        )
    )
    places = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
    counted = hits.select(*PLACE, "items", F.size(F.array_distinct(places)).cast("bigint").alias("n_hit"))
    joined = scanned.join(counted, list(PLACE), "left").select(
        *told, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )
    return unpacked(joined, docs, text_col, "text" if keep_text else None, ["n_words", "n_hit", "items"])


def _keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    yield batch["key"].to_numpy().view(np.uint64)


def benchmark_leak_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold benchmark passages, how many of their words, and a digest of the items."""
    hits = benchmark_hits(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
