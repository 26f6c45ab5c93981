"""Word, line and window keys of whole text columns, computed on their UTF-8 bytes.

The functions run inside Spark tasks on Arrow string columns. They work on the
column's own buffer with NumPy, a slice of rows at a time, so no Python string
is made per word and memory stays a small multiple of one slice. A text longer
than a slice is handled alone.

Keys are 64-bit polynomial hashes with scrambled coefficients. A key of any
span follows from two running sums, whatever the span's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 2**64)


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values."""
    x = values ^ (values >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def all_bytes_but(outside: bytes) -> np.ndarray:
    """A 256-entry table that is true for every byte not in ``outside``."""
    table = np.ones(256, bool)
    table[list(outside)] = False
    return table


SPACES = bytes([0x20, *range(0x09, 0x0E)])
NOT_SPACE = all_bytes_but(SPACES)
#: Digits, letters and every non-ASCII character.
ALPHANUMERIC = all_bytes_but(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))

EXACT = scramble(np.arange(1, 257, dtype=np.uint64))
#: As EXACT, but A-Z count as a-z.
FOLDED = EXACT.copy()
FOLDED[65:91] = EXACT[97:123]

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1, 2 * len(_powers[0]) if n < 1 << 24 else n)
        for k, base in enumerate((_BASE, _UNBASE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


def running_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which :func:`span_keys` takes the key of any span of ``values``."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_tables(len(values) + 1)[0][: len(values)], out=sums[1:])
    return sums


def span_keys(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return scramble((sums[ends] - sums[starts]) * _power_tables(len(sums))[1][starts])


def window_keys(keys: np.ndarray, length: int) -> np.ndarray:
    """The key of every run of ``length`` consecutive keys, by its first position."""
    if len(keys) < length:
        return np.zeros(0, np.uint64)
    sums = running_sums(keys)
    return scramble((sums[length:] - sums[:-length]) * _power_tables(len(sums))[1][: len(sums) - length])


def text_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each row begins and ends in them; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, where, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(where, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most ``most`` bytes; a longer row comes alone."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        end = int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1
        end = min(max(end, start + 1), rows)
        yield start, end
        start = end


def sliced_texts(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, end row, bytes and offsets of each slice of a string column."""
    data, offsets = text_view(column)
    for a, b in row_slices(offsets):
        yield a, b, data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]


def find_words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of ``letters`` bytes that do not cross rows: starts, ends, and each row's bounds among them."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = letters[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def find_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines between newlines: starts, ends (without the newline), and each row's bounds; an empty row has one line."""
    breaks = np.flatnonzero(data == 10)
    per_row = np.diff(np.searchsorted(breaks, offsets)) + 1
    bounds = np.concatenate(([0], np.cumsum(per_row)))
    starts, ends = np.empty(bounds[-1], np.int64), np.empty(bounds[-1], np.int64)
    opening, closing = np.zeros(bounds[-1], bool), np.zeros(bounds[-1], bool)
    opening[bounds[:-1]], closing[bounds[1:] - 1] = True, True
    starts[opening], starts[~opening] = offsets[:-1], breaks + 1
    ends[closing], ends[~closing] = offsets[1:], breaks
    return starts, ends, bounds


def strip_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans without white space at either end; an empty span starts and ends at its old start."""
    solid = np.flatnonzero(NOT_SPACE[data])
    a, b = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    full = a < b
    new_starts, new_ends = starts.copy(), starts.copy()
    new_starts[full], new_ends[full] = solid[a[full]], solid[b[full] - 1] + 1
    return new_starts, new_ends


def row_of(bounds: np.ndarray) -> np.ndarray:
    """The row of each element, given each row's bounds."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def join_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray, n_rows: int, separator: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of ``n_rows`` texts made of the given spans, with a separator byte between a row's spans."""
    gap = separator is not None
    lengths = ends - starts + gap
    after = np.cumsum(lengths)
    index = np.arange(after[-1] if len(after) else 0) + np.repeat(starts - (after - lengths), lengths)
    out = data[np.minimum(index, max(len(data) - 1, 0))] if len(data) else np.zeros(len(index), np.uint8)
    counts = np.bincount(rows, minlength=n_rows)
    last = np.cumsum(counts)
    offsets = np.concatenate(([0], after))[np.concatenate(([0], last))]
    if gap and len(after):
        out[after - 1] = separator
        out = np.delete(out, after[last[counts > 0] - 1] - 1)
        offsets = offsets - np.concatenate(([0], np.cumsum(counts > 0)))
    return out, offsets


def to_arrow(pieces: list[tuple[np.ndarray, np.ndarray]], kind: pa.DataType) -> pa.Array:
    """One string or binary column from the bytes and offsets of consecutive row ranges."""
    total = sum(len(data) for data, _ in pieces)
    wide, step = total >= 2**31, 0
    offsets = [np.zeros(1, np.int64)]
    for data, own in pieces:
        offsets.append(own[1:] + step)
        step += len(data)
    where = np.concatenate(offsets).astype(np.int64 if wide else np.int32)
    values = np.concatenate([data for data, _ in pieces]) if pieces else np.zeros(0, np.uint8)
    large = {pa.string(): pa.large_string(), pa.binary(): pa.large_binary()}[kind]
    return pa.Array.from_buffers(large if wide else kind, len(where) - 1, [None, pa.py_buffer(where), pa.py_buffer(values)])


def sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    out, size = values, 1
    while size * 2 <= width:
        out = pick(out[:-size], out[size:])
        size *= 2
    rest = width - size
    return pick(out[: len(out) - rest], out[rest:]) if rest else out


def anchors(keys: np.ndarray, valid: np.ndarray, width: int) -> np.ndarray:
    """Positions holding the smallest key of some ``width`` consecutive ones that begins at a ``valid`` position.

    The choice depends on the keys alone, so equal stretches get equal anchors
    wherever they stand, and every valid stretch has one.
    """
    if len(keys) < width:
        return np.zeros(0, np.int64)
    least = np.where(valid[: len(keys) - width + 1], sliding(np.minimum, keys, width), np.uint64(0))
    edge = np.zeros(width - 1, np.uint64)
    return np.flatnonzero((sliding(np.maximum, np.concatenate((edge, least, edge)), width) == keys) & (keys > 0))


def at_rows(lists: pa.Array, first: np.ndarray) -> np.ndarray:
    """Positions in a slice from per-row lists of positions, given each row's first position; null lists are empty."""
    return np.repeat(first, lists.value_lengths().fill_null(0).to_numpy()) + lists.flatten().to_numpy()


def cover(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in a run of ``length`` from one of ``starts``."""
    edges = np.bincount(starts, minlength=size + 1)[: size + 1]
    edges = edges - np.bincount(starts + length, minlength=size + 1)[: size + 1]
    return np.cumsum(edges)[:size] > 0
