"""Bloom filters over 64-bit keys, built in parallel and merged by segment.

Two filters are kept side by side: one for keys seen at all, one for keys seen
at least twice. A key in two tasks is found when their filters meet, because
all its bits are then set on both sides. Neither filter misses a key; a key
that does not belong may pass, so callers confirm what passes. The size is fixed by
``BITS``: with more keys than that suits, more passes and the answer stays the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: 4 MB for each merged filter.
BITS = 1 << 25
_SEGMENT = 1 << 18


def _positions(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64(BITS - 1)
    return (keys & mask).astype(np.int64), ((keys >> np.uint64(32)) & mask).astype(np.int64)


def passes(seen: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys a merged filter lets through."""
    found = np.ones(len(keys), bool)
    for at in _positions(keys):
        found &= (seen[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
    return found


def _merge(segments: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold the partial filters of one segment, one batch at a time."""
    segment, once, twice = 0, np.zeros(_SEGMENT // 8, np.uint8), np.zeros(_SEGMENT // 8, np.uint8)
    for batch in segments:
        for k in range(len(batch)):
            segment = batch["segment"][k].as_py()
            more = np.frombuffer(batch["once"][k].as_buffer(), np.uint8)
            twice |= np.frombuffer(batch["twice"][k].as_buffer(), np.uint8) | (once & more)
            once |= more
    yield pa.record_batch({"segment": pa.array([segment], pa.int32()), "once": [once.tobytes()], "twice": [twice.tobytes()]})


def build(df: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The merged filters ``(once, twice)`` over the keys that ``keys_of`` takes from each batch of ``df``.

    ``keys_of`` yields arrays of keys; a key repeated within an array or across them counts as seen twice.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(BITS, bool), np.zeros(BITS, bool)
        for batch in batches:
            for keys in keys_of(batch):
                distinct, counts = np.unique(keys, return_counts=True)
                a, b = _positions(distinct)
                again = (counts > 1) | (once[a] & once[b])
                twice[a[again]] = twice[b[again]] = True
                once[a] = once[b] = True
        for segment in np.unique(np.flatnonzero(once) // _SEGMENT):
            part = slice(segment * _SEGMENT, (segment + 1) * _SEGMENT)
            row = {"segment": pa.array([segment], pa.int32())}
            yield pa.record_batch(row | {k: [np.packbits(v[part]).tobytes()] for k, v in (("once", once), ("twice", twice))})

    schema = "segment int, once binary, twice binary"
    merged = df.mapInArrow(partial, schema).groupBy("segment").applyInArrow(_merge, schema)
    once, twice = np.zeros(BITS // 8, np.uint8), np.zeros(BITS // 8, np.uint8)
    for segment, a, b in merged.toLocalIterator():
        part = slice(segment * _SEGMENT // 8, (segment + 1) * _SEGMENT // 8)
        once[part], twice[part] = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    return once, twice
