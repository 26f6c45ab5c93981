"""Remove long word sequences that an earlier document already has.

Repeats are found level by level. The first level looks at short windows, and
only at those a content rule picks so that each long window holds at least one.
Windows that occur in more than one document are extended to twice the length
and compared again, until the wanted length is reached or nothing is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import textbytes as tb
from shoplens.llm.tables import packed, read_table, stored, unpacked, with_fields

_OWN = ["id", "place_text"]


def level_lengths(window: int, shortest: int) -> list[int]:
    """Window lengths from the first level to ``window``, each at most twice the one before."""
    lengths = [window]
    while lengths[0] > shortest:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _words(data: np.ndarray, offsets: np.ndarray):
    starts, ends, bounds = tb.find_words(data, offsets, tb.NOT_SPACE)
    return starts, ends, bounds, tb.span_keys(tb.running_sums(tb.EXACT[data]), starts, ends)


def _fits(bounds: np.ndarray, length: int) -> np.ndarray:
    """For each word, whether a window of ``length`` words from it stays in its row."""
    return np.arange(bounds[-1]) + length <= np.repeat(bounds[1:], np.diff(bounds))


def _window_rows(df: DataFrame, length: int, chosen) -> DataFrame:
    """Rows (id, place_text, at, key) for the windows whose starts ``chosen`` gives for a slice."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in tb.sliced_texts(batch["text"]):
                _, _, bounds, words = _words(data, offsets)
                keys = tb.window_keys(words, length)
                at = chosen(keys, bounds, batch.slice(a, b - a))
                owner = np.searchsorted(bounds, at, "right") - 1
                own = batch.slice(a, b - a).select(_OWN).take(pa.array(owner))
                columns = [*own.columns, pa.array((at - bounds[owner]).astype(np.int32)), pa.array(keys[at].view(np.int64))]
                yield pa.record_batch(columns, names=[*_OWN, "at", "key"])

    return df.mapInArrow(rows, with_fields(df, _OWN, "at int, key bigint"))


def _shared(found: DataFrame) -> DataFrame:
    """Keys of several ids with the smallest one, stored: a join with them then has its own exchange, whose large partitions Spark can split."""
    shared = found.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    return stored(shared.drop("high"), "shared-windows")


def _lists(hits: DataFrame) -> DataFrame:
    return hits.groupBy(*_OWN).agg(F.collect_list("at").alias("hits"))


def drop_repeated_passages(
    docs: DataFrame, window: int = 50, shortest: int = 32, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without the words of any ``window``-word sequence that a document with a smaller id also holds.

    Words are runs without white space; kept words are joined by one space.
    Sequences are compared as they stand in the input. Returns the input's
    columns with the text replaced, then ``n_words`` and ``n_removed``. A null
    or empty text has no words and comes back empty. Rows without an id are
    neither searched nor shortened; rows with the same id don't shorten each other.
    Windows longer than ``shortest`` words are reached by doubling.
    """
    source = packed(docs, id_col, text_col)
    searched = source.select(*_OWN, "text").where(F.col("id").isNotNull())
    lengths = level_lengths(window, shortest)

    def all_windows(keys, bounds, _):
        return np.flatnonzero(_fits(bounds, lengths[0])[: len(keys)])

    def picked(keys, bounds, _):
        return tb.anchors(keys, _fits(bounds, lengths[1]), lengths[1] - lengths[0] + 1)

    found = stored(_window_rows(searched, lengths[0], picked if len(lengths) > 1 else all_windows), "windows")
    for level, (short, long) in enumerate(zip(lengths, lengths[1:], strict=False)):
        repeated = _lists(found.join(_shared(found).select("key"), "key"))

        def extended(keys, bounds, rows, short=short, long=long, level=level):
            hits = tb.at_rows(rows["hits"], bounds[:-1])
            if level:  # both halves have to be repeated
                hit = np.zeros(bounds[-1] + long, bool)
                hit[hits] = True
                at = np.flatnonzero(hit[: bounds[-1]] & hit[long - short : bounds[-1] + long - short])
            else:  # a picked window stands for every longer one around it
                owner = np.searchsorted(bounds, hits, "right") - 1
                first = np.maximum(hits + short - long, bounds[owner])
                at = np.flatnonzero(_between(first, hits + 1, bounds[-1]))
            return at[_fits(bounds, long)[at]]

        found = stored(_window_rows(searched.join(repeated, _OWN), long, extended), "windows")
    later = _lists(found.join(_shared(found), "key").where("low < id"))

    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces, counts, removed = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for a, b, data, offsets in tb.sliced_texts(batch["text"]):
                starts, ends, bounds = tb.find_words(data, offsets, tb.NOT_SPACE)
                gone = tb.cover(tb.at_rows(batch["hits"].slice(a, b - a), bounds[:-1]), window, len(starts))
                rows = tb.row_of(bounds)
                pieces.append(tb.join_spans(data, starts[~gone], ends[~gone], rows[~gone], b - a, 32))
                counts.append(np.diff(bounds))
                removed.append(np.bincount(rows[gone], minlength=b - a))
            numbers = [pa.array(np.concatenate(x).astype(np.int64)) for x in (counts, removed)]
            yield pa.record_batch([batch["carried"], tb.to_arrow(pieces, pa.string()), *numbers], names=["carried", "text", "n_words", "n_removed"])

    cleaned = (
        source.join(later, _OWN, "left")
        .select("carried", "text", "hits")
        .mapInArrow(without, with_fields(source, ["carried", "text"], "n_words bigint, n_removed bigint"))
    )
    return unpacked(cleaned, docs, text_col, "text", ["n_words", "n_removed"])


def _between(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in one of the given ranges."""
    edges = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(edges)[:size] > 0


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to earlier ones, with a digest of the words that stay."""
    cleaned = drop_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
