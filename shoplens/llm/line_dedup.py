"""Drop lines that many documents share: menus, notices, footers, licence lines.

Two Bloom filters, sized by the number of lines, take the hashes of all lines first.
Only lines the second filter has seen twice are shuffled; their exact keys are counted
there, and the documents that hold a confirmed line lose it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import repeat_filter
from shoplens.llm import textbytes as tb
from shoplens.llm.tables import PLACE, packed, read_table, stored, unpacked, with_fields


def _line_keys(data: np.ndarray, offsets: np.ndarray, min_chars: int):
    """Lines of a slice: starts, ends, row bounds, stripped starts and ends, key, whether long enough."""
    starts, ends, bounds = tb.find_lines(data, offsets)
    inner, outer = tb.strip_spans(data, starts, ends)
    keys = tb.span_keys(tb.running_sums(tb.FOLDED[data]), inner, outer)
    # A code point has one byte that is not a UTF-8 continuation byte.
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return starts, ends, bounds, inner, outer, keys, points[outer] - points[inner] >= min_chars


def _first_in_row(rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """True at the first place of each key within its row."""
    order = np.lexsort((keys, rows))
    fresh = np.ones(len(keys), bool)
    fresh[order[1:]] = (keys[order[1:]] != keys[order[:-1]]) | (rows[order[1:]] != rows[order[:-1]])
    return fresh


def drop_shared_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without the lines whose key occurs in at least ``min_docs`` documents.

    A key is the line without white space at its ends, A-Z lower-cased, of at
    least ``min_chars`` code points. With ``keep_first`` the first line of each
    key stays: that of the smallest id, then the smallest line number. Returns
    the input's columns with the text replaced, then ``n_lines`` and
    ``n_dropped``. A null or empty text is one empty line and comes back empty.
    Each row counts as a document, also a repeated one or one without an id.
    """
    source = packed(docs, id_col, text_col)

    def distinct_keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, _, data, offsets in tb.sliced_texts(batch["text"]):
            _, _, bounds, _, _, keys, long = _line_keys(data, offsets, min_chars)
            yield keys[long & _first_in_row(tb.row_of(bounds), keys)]

    breaks = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n")))
    lines = source.agg(F.sum(breaks + 1)).first()[0] or 0
    twice = repeat_filter.build(source.select("text"), distinct_keys, lines)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in tb.sliced_texts(batch["text"]):
                _, _, bounds, inner, outer, keys, long = _line_keys(data, offsets, min_chars)
                rows = tb.row_of(bounds)
                hit = np.flatnonzero(long & repeat_filter.may_repeat(twice, keys))
                folded = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
                lines = tb.join_spans(folded, inner[hit], outer[hit], np.arange(len(hit)), len(hit), None)
                own = batch.slice(a, b - a).select([*PLACE, "id"]).take(pa.array(rows[hit]))
                yield pa.record_batch(
                    [*own.columns, pa.array((hit - bounds[rows[hit]]).astype(np.int32)), tb.to_arrow([lines], pa.string()), pa.array(_first_in_row(rows, keys)[hit])],
                    names=[*own.schema.names, "line", "key", "fresh"],
                )

    seen = source.select(*PLACE, "id", "text").mapInArrow(suspects, with_fields(source, [*PLACE, "id"], "line int, key string, fresh boolean"))
    seen = stored(seen, "suspected-lines")
    first = F.min(F.struct("id", *PLACE, "line")).alias("first") if keep_first else F.lit(None).alias("first")
    shared = seen.groupBy("key").agg(F.count_if("fresh").alias("docs"), first).where(F.col("docs") >= min_docs)
    # Reading the lines back gives the join its own exchange, whose large partitions Spark can split.
    doomed = seen.join(stored(shared, "shared-lines"), "key")
    if keep_first:
        doomed = doomed.where(F.struct("id", *PLACE, "line") != F.col("first"))
    doomed = doomed.groupBy(*PLACE).agg(F.collect_set("line").alias("doomed"))

    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces, counts, dropped = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for a, b, data, offsets in tb.sliced_texts(batch["text"]):
                starts, ends, bounds = tb.find_lines(data, offsets)
                stays = np.ones(len(starts), bool)
                stays[tb.at_rows(batch["doomed"].slice(a, b - a), bounds[:-1])] = False
                rows = tb.row_of(bounds)
                pieces.append(tb.join_spans(data, starts[stays], ends[stays], rows[stays], b - a, 10))
                counts.append(np.diff(bounds))
                dropped.append(np.bincount(rows[~stays], minlength=b - a))
            numbers = [pa.array(np.concatenate(x).astype(np.int64)) for x in (counts, dropped)]
            yield pa.record_batch([batch["carried"], tb.to_arrow(pieces, pa.string()), *numbers], names=["carried", "text", "n_lines", "n_dropped"])

    cleaned = (
        source.join(doomed, list(PLACE), "left")
        .select("carried", "text", "doomed")
        .mapInArrow(without, with_fields(source, ["carried", "text"], "n_lines bigint, n_dropped bigint"))
    )
    return unpacked(cleaned, docs, text_col, "text", ["n_lines", "n_dropped"])


def shared_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses, with a digest of the text that stays."""
    cleaned = drop_shared_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
