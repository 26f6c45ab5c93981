"""Remove long byte strings that the corpus already holds further up.

Every string of the wanted length contains an anchor, a short piece picked by
its content. Anchors that occur once are left alone. The others are brought
together with the bytes around them, in the order of the corpus, and each
string around an anchor is looked up among those that came before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import seen_filter
from shoplens.llm import textbytes as tb
from shoplens.llm.tables import packed, read_table, unpacked, with_fields

_OWN = ["id", "place_text"]


def _anchors(data: np.ndarray, offsets: np.ndarray, window: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all pieces of a slice, and the positions of the anchors; each string of ``window`` bytes in a row has one."""
    keys = tb.window_keys(tb.EXACT[data], window - width + 1)
    fits = np.arange(len(data)) + window <= np.repeat(offsets[1:], np.diff(offsets))
    return keys, tb.anchors(keys, fits, width)


def _fresh(*columns: np.ndarray) -> np.ndarray:
    """True where a row of sorted columns differs from the one before."""
    out = np.ones(len(columns[0]), bool)
    out[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return out


def _string_keys(around: pa.Array, left: np.ndarray, window: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor the keys of the ``width`` strings that hold it, first the one that ends soonest, and which exist."""
    sizes = pa.compute.binary_length(around).to_numpy()
    span = window + width - 1
    grid = np.zeros((len(around), span + 1), np.uint64)
    begin = width - 1 - left
    flat = np.frombuffer(b"".join(around.to_pylist()), np.uint8)
    rows = np.repeat(np.arange(len(around)), sizes)
    within = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grid[rows, 1 + begin[rows] + within] = tb.EXACT[flat]
    powers, inverse = tb._power_tables(span + 1)
    grid[:, 1:] *= powers[:span]
    sums = np.cumsum(grid, axis=1)
    keys = tb.scramble((sums[:, window:] - sums[:, : width]) * inverse[:width])
    starts = np.arange(width)
    return keys, (starts >= begin[:, None]) & (starts + window <= (begin + sizes)[:, None])


def drop_repeated_bytes(docs: DataFrame, window: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the bytes of any ``window``-byte string that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or further up in the same
    one; strings are compared as they stand in the input and do not cross
    documents. The text becomes binary, as a cut may fall inside a character.
    Adds ``n_bytes``, ``n_removed`` and ``n_spans`` (runs removed). A null text
    is an empty one. Rows without an id keep their text and take none from
    others. Repeated rows are cut alike; other rows with one id count in an
    arbitrary but fixed order.
    """
    width = min(64, window // 2 + 1)
    source = packed(docs, id_col, text_col)
    searched = source.select(*_OWN, "text").where("id is not null")

    def anchor_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in tb.sliced_texts(batch["text"]):
                keys, at = _anchors(data, offsets, window, width)
                yield pa.record_batch({"key": pa.array(keys[at].view(np.int64))})

    repeated = searched.mapInArrow(anchor_keys, "key bigint").groupBy("key").count().where("count > 1").select("key")
    wanted, _ = seen_filter.build(repeated, lambda batch: iter([batch["key"].to_numpy().view(np.uint64)]))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Suspected anchors with the bytes around them; of equal surroundings in a slice only the first, the others are known repeats."""
        for batch in batches:
            for a, b, data, offsets in tb.sliced_texts(batch["text"]):
                keys, at = _anchors(data, offsets, window, width)
                at = at[seen_filter.passes(wanted, keys[at])]
                row = np.searchsorted(offsets, at, "right") - 1
                first, last = np.maximum(at - width + 1, offsets[row]), np.minimum(at + window, offsets[row + 1])
                whole = tb.span_keys(tb.running_sums(tb.EXACT[data]), first, last) + (at - first).astype(np.uint64)
                ids, places = (batch[c].slice(a, b - a).to_numpy()[row] for c in _OWN)
                order = np.lexsort((at - offsets[row], places, ids, whole))
                at, row, first, last, whole, ids, places = (x[order] for x in (at, row, first, last, whole, ids, places))
                inner = at - offsets[row]
                lead = _fresh(whole)
                head = np.flatnonzero(lead)[np.cumsum(lead) - 1] if len(lead) else lead
                known = (ids != ids[head]) | (places != places[head]) | (inner != inner[head])
                kept = lead | known
                text, cuts = tb.join_spans(data, first[lead], last[lead], np.arange(lead.sum()), int(lead.sum()), None)
                around = tb.to_arrow([(text, cuts)], pa.binary()).cast(pa.binary())
                take = pa.array(np.cumsum(lead) - 1, mask=~lead).filter(pa.array(kept))
                columns = [ids, places, inner.astype(np.int32), keys[at].view(np.int64), (at - first).astype(np.int32)]
                yield pa.record_batch([*(pa.array(c[kept]) for c in columns), around.take(take)], names=[*_OWN, "at", "key", "left", "around"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Mark the strings that an earlier anchor with the same key has too. Rows come by key, then in the corpus's order."""
        key, before, previous = None, np.zeros(0, np.uint64), None
        for batch in batches:
            known = batch["around"].is_null()
            told = batch.filter(known)
            # All strings around a known repeat are repeats; those that would leave the document are told by their place.
            yield pa.record_batch([*(told[c] for c in (*_OWN, "at")), pa.array(np.full(len(told), -1))], names=[*_OWN, "at", "marks"])
            batch = batch.filter(pa.compute.invert(known))
            if not len(batch):
                continue
            own = [batch[c].to_numpy() for c in (*_OWN, "at", "key")]
            fresh = _fresh(*own)
            fresh[0] = previous != tuple(c[0] for c in own)
            previous = tuple(c[-1] for c in own)
            keys, exist = _string_keys(batch["around"], batch["left"].to_numpy(), window, width)
            exist &= fresh[:, None]
            rows, starts = np.nonzero(exist)
            strings = keys[rows, starts] + starts.astype(np.uint64)
            _, firsts = np.unique(strings, return_index=True)
            again = np.ones(len(strings), bool)
            again[firsts] = False
            if own[3][0] == key:
                again |= np.isin(strings, before)
            else:
                before = np.zeros(0, np.uint64)
            last = strings[own[3][rows] == own[3][-1]]
            before = np.unique(np.concatenate((before, last))) if own[3][-1] == key else np.unique(last)
            key = own[3][-1]
            marks = np.zeros(len(batch), np.uint64)
            np.bitwise_or.at(marks, rows[again], np.uint64(1) << starts[again].astype(np.uint64))
            hit = pa.array(marks > 0)
            yield pa.record_batch([*(batch[c] for c in (*_OWN, "at")), pa.array(marks.view(np.int64))], names=[*_OWN, "at", "marks"]).filter(hit)

    suspects = searched.mapInArrow(surroundings, with_fields(searched, _OWN, "at int, key bigint, left int, around binary"))
    ordered = suspects.repartition("key").sortWithinPartitions("key", *_OWN, "at")
    found = ordered.mapInArrow(look_up, with_fields(searched, _OWN, "at int, marks bigint"))
    hits = found.groupBy(*_OWN).agg(F.collect_list(F.struct("at", "marks")).alias("hits"))

    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces, numbers = [], [np.zeros((3, 0), np.int64)]
            for a, b, data, offsets in tb.sliced_texts(batch["text"]):
                hits = batch["hits"].slice(a, b - a)
                row = np.repeat(np.arange(b - a), hits.value_lengths().fill_null(0).to_numpy())
                at, marks = (hits.flatten().field(c).to_numpy() for c in ("at", "marks"))
                which, start = np.nonzero((marks.view(np.uint64)[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1))
                start = at[which] - width + 1 + start + offsets[row[which]]
                inside = (start >= offsets[row[which]]) & (start + window <= offsets[row[which] + 1])
                gone = tb.cover(np.unique(start[inside]), window, len(data))
                edge = np.diff(np.concatenate(([False], ~gone, [False])).astype(np.int8))
                # Kept runs, also cut where a document begins.
                cuts = np.unique(np.concatenate((np.flatnonzero(edge == 1), offsets[:-1][~gone[np.minimum(offsets[:-1], max(len(data) - 1, 0))]] if len(data) else [])).astype(np.int64))
                ends = np.sort(np.concatenate((np.flatnonzero(edge == -1), cuts[1:][~gone[cuts[1:] - 1]] if len(cuts) else []))).astype(np.int64)
                cuts = cuts[cuts < len(data)]
                pieces.append(tb.join_spans(data, cuts, np.unique(ends), np.searchsorted(offsets, cuts, "right") - 1, b - a, None))
                total = np.concatenate(([0], np.cumsum(gone)))
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                opened = offsets[:-1][offsets[:-1] < offsets[1:]]
                begins[opened] = gone[opened]
                runs = np.concatenate(([0], np.cumsum(begins)))
                numbers.append(np.stack((np.diff(offsets), total[offsets[1:]] - total[offsets[:-1]], runs[offsets[1:]] - runs[offsets[:-1]])))
            counts = np.concatenate(numbers, axis=1)
            yield pa.record_batch([batch["carried"], tb.to_arrow(pieces, pa.binary()), *(pa.array(c) for c in counts)], names=["carried", "bytes", "n_bytes", "n_removed", "n_spans"])

    cleaned = source.join(hits, _OWN, "left").select("carried", "text", "hits")
    cleaned = cleaned.mapInArrow(without, with_fields(source, ["carried"], "bytes binary, n_bytes bigint, n_removed bigint, n_spans bigint"))
    return unpacked(cleaned, docs, text_col, "bytes", ["n_bytes", "n_removed", "n_spans"])


def repeated_byte_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes each document loses to earlier text, with a digest of the bytes that stay."""
    cleaned = drop_repeated_bytes(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
