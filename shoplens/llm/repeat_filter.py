"""A Bloom filter of the 64-bit keys that a corpus holds more than once, sized by the number of keys.

Keys are dealt into ranges of about a million. Each range has two filters: one
for keys seen at all, and one for keys that the first had already seen. Only the
second leaves the range's task, with a bit for each expected key. No repeated key is
missed; a key that stands alone may pass, so callers confirm what passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Keys that a range is made for, and bits of its part of the result.
_RANGE = 1 << 20
#: The result has 256 MB at most. With more than two billion keys more of them pass, and callers' results stay the same.
_MOST_RANGES = 1 << 11
#: Bits of a range's filter of all keys.
_SEEN = 8 * _RANGE
#: Keys that a task holds before it passes them on.
_HELD = 1 << 20


def _positions(keys: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """Two bits of the result for each key, both in the key's range."""
    first = (keys & np.uint64(ranges * _RANGE - 1)).astype(np.int64)
    second = ((keys >> np.uint64(32)) & np.uint64(_RANGE - 1)).astype(np.int64)
    return first, first // _RANGE * _RANGE + second


def may_repeat(repeated: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys the filter from :func:`build` lets through."""
    found = np.ones(len(keys), bool)
    for at in _positions(keys, len(repeated) * 8 // _RANGE):
        found &= (repeated[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
    return found


def build(df: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], expected: int) -> np.ndarray:
    """The filter of repeated keys among all that ``keys_of`` takes from the batches of ``df``, about ``expected`` in number."""
    ranges = 1
    while ranges * _RANGE < expected and ranges < _MOST_RANGES:
        ranges *= 2

    def by_range(held: list[np.ndarray]) -> pa.RecordBatch:
        """Each range's keys, those held more than once twice; so a common key takes no more room than two others."""
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        keys = np.repeat(keys, np.minimum(counts, 2))
        own = _positions(keys, ranges)[0] // _RANGE
        order = np.argsort(own, kind="stable")
        present, starts = np.unique(own[order], return_index=True)
        parts = [part.tobytes() for part in np.split(keys[order], starts[1:])] if len(keys) else []
        return pa.record_batch([pa.array(present.astype(np.int32)), pa.array(parts, pa.binary())], names=["range", "bits"])

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [np.zeros(0, np.uint64)], 0
        for batch in batches:
            for keys in keys_of(batch):
                held.append(keys)
                size += len(keys)
                if size >= _HELD:
                    yield by_range(held)
                    held, size = [np.zeros(0, np.uint64)], 0
        yield by_range(held)

    def twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A range's filter of repeated keys."""
        seen, repeated, own = np.zeros(_SEEN, bool), np.zeros(_RANGE, bool), 0
        for batch in batches:
            for k in range(len(batch)):
                own = batch["range"][k].as_py()
                keys, counts = np.unique(np.frombuffer(batch["bits"][k].as_buffer(), np.uint64), return_counts=True)
                # Bits of the key that its range doesn't fix.
                a = ((keys >> np.uint64(32)) & np.uint64(_SEEN - 1)).astype(np.int64)
                b = (((keys & np.uint64(_RANGE - 1)) << np.uint64(3)) | (keys >> np.uint64(61))).astype(np.int64)
                again = (counts > 1) | (seen[a] & seen[b])
                seen[a] = seen[b] = True
                for at in _positions(keys[again], ranges):
                    repeated[at % _RANGE] = True
        yield pa.record_batch([pa.array([own], pa.int32()), pa.array([np.packbits(repeated).tobytes()], pa.binary())], names=["range", "bits"])

    schema = "range int, bits binary"
    out = np.zeros(ranges * _RANGE // 8, np.uint8)
    for own, bits in df.mapInArrow(dealt, schema).groupBy("range").applyInArrow(twice, schema).toLocalIterator():
        out[own * _RANGE // 8 : (own + 1) * _RANGE // 8] = np.frombuffer(bits, np.uint8)
    return out
