"""Find phrases whose words stand together more often than chance would have them.

Only phrases found often enough count, and they are found in two passes. In the
first, Misra-Gries summaries meet per hash partition. Each has room for more
entries than the partition's mass divided by the threshold, so every frequent
phrase survives. The second pass counts the survivors exactly, by their words.

Single words and pairs are summarised first. A longer phrase is summarised only
if all of its pairs survived, since it can't be more frequent than they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm import textbytes as tb
from shoplens.llm.tables import read_table, stored

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_WORD = tb.all_bytes_but(_BREAKS + b" \t")
_BREAK = ~tb.all_bytes_but(_BREAKS)
_SECOND = tb.scramble(tb.FOLDED + np.uint64(1))
#: Keys that a task gathers before it sums them up, and distinct ones that it holds before it hands them on.
_GATHER, _HOLD = 1 << 20, 1 << 21
#: Phrase occurrences that one summary is meant to take in.
_MASS = 1 << 23
#: A filter has this many bits for each survivor, and at most 2^30 bits. A fuller one costs time, not results.
_BITS_EACH, _MOST_BITS = 32, 30


class _Words:
    """The words of a slice of texts, with keys for runs of up to ``longest`` words that don't cross a break."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, labels: np.ndarray):
        self.data = data
        self.starts, self.ends, bounds = tb.find_words(data, offsets, _WORD)
        self.rows = tb.row_of(bounds)
        piece = np.cumsum(_BREAK[data])[self.starts] if len(data) else self.starts
        self.piece = piece + self.rows
        self.keys = tb.span_keys(tb.running_sums(tb.FOLDED[data]), self.starts, self.ends)
        self.labels = labels[self.rows]

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and key of each run of ``length`` words; the key depends on the row's label too."""
        last = len(self.keys) - length + 1
        if last < 1:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        whole = np.flatnonzero(self.piece[:last] == self.piece[length - 1 :])
        return whole, tb.scramble(tb.window_keys(self.keys, length)[whole] + self.labels[whole] + np.uint64(length))


def _frequent(words: _Words, lengths: range, filters: dict[int, np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, first words and keys of the runs whose pairs, and which themselves if a filter covers their length, may be frequent."""
    paired = None
    for length in lengths:
        first, keys = words.runs(length)
        if length > 2 and 2 in filters:
            if paired is None:
                paired = np.zeros(len(words.keys) + 1, np.int64)
                at, pairs = words.runs(2)
                paired[at[_passes(filters[2], pairs)] + 1] = 1
                paired = np.cumsum(paired)
            kept = paired[first + length - 1] - paired[first] == length - 1
            first, keys = first[kept], keys[kept]
        if length in filters:
            kept = _passes(filters[length], keys)
            first, keys = first[kept], keys[kept]
        yield length, first, keys


def _passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - int(len(bits) * 8).bit_length() + 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _planes(values: np.ndarray) -> bytes:
    """Whole numbers with their high bytes apart, which are mostly zero and compress well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unplaned(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, each with the sum of its counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def merged(summary: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray], room: int) -> tuple[np.ndarray, np.ndarray]:
    """Two Misra-Gries summaries as one of at most ``room`` entries.

    If the sum has more, the count of entry number ``room`` + 1 is taken from
    all. That removes at least ``room`` + 1 times as much mass as any entry loses.
    """
    keys, counts = _summed(np.concatenate((summary[0], other[0])), np.concatenate((summary[1], other[1])))
    if len(keys) > room:
        counts = counts - np.partition(counts, len(counts) - room - 1)[len(counts) - room - 1]
        keys, counts = keys[counts > 0], counts[counts > 0]
    return keys, counts


def _survivors(texts: DataFrame, lengths: range, filters: dict[int, np.ndarray], least: int, partitions: int) -> np.ndarray:
    """A filter that every run of ``lengths`` words with ``least`` occurrences or more passes."""
    shift = np.uint64(64 - (partitions - 1).bit_length())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, held, size = [], (np.zeros(0, np.uint64), np.zeros(0, np.int64)), 0

        def handed_on() -> pa.RecordBatch:
            keys, counts = held
            part = (keys >> shift).astype(np.int64)
            cuts = np.concatenate(([0], np.flatnonzero(part[1:] != part[:-1]) + 1, [len(part)]))
            rows = [(int(part[a]), int(counts[a:b].sum()), _planes(np.diff(keys[a:b], prepend=np.uint64(0))), _planes(counts[a:b])) for a, b in zip(cuts[:-1], cuts[1:])]
            return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=["part", "mass", "keys", "counts"])

        def gathered() -> tuple[np.ndarray, np.ndarray]:
            keys, counts = np.unique(np.concatenate(raw), return_counts=True)
            return _summed(np.concatenate((held[0], keys)), np.concatenate((held[1], counts)))

        for batch in batches:
            labels = batch["label_key"].to_numpy().view(np.uint64)
            for a, b, data, offsets in tb.sliced_texts(batch["text"]):
                for _, _, keys in _frequent(_Words(data, offsets, labels[a:b]), lengths, filters):
                    # The last bits don't tell keys of one partition apart any better, and cost room.
                    raw.append(keys & np.uint64(0xFFFFFFFFFFF00000))
                    size += len(keys)
                if size >= _GATHER:
                    held, raw, size = gathered(), [], 0
                    if len(held[0]) >= _HOLD:
                        yield handed_on()
                        held = (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        if raw:
            held = gathered()
        if len(held[0]):
            yield handed_on()

    def summarise(key: tuple, rows: pa.Table) -> pa.Table:
        room = sum(rows["mass"].to_pylist()) // least + 1
        summary = (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        for keys, counts in zip(rows["keys"], rows["counts"]):
            part = (np.cumsum(_unplaned(keys.as_py(), np.uint64), dtype=np.uint64), _unplaned(counts.as_py(), np.int64))
            summary = merged(summary, part, room)
        return pa.table({"part": [key[0].as_py()], "size": [len(summary[0])], "keys": [summary[0].tobytes()]})

    counted = texts.mapInArrow(count, "part bigint, mass bigint, keys binary, counts binary")
    kept = stored(counted.groupBy("part").applyInArrow(summarise, "part bigint, size bigint, keys binary"), "frequent-phrases")
    number = kept.agg(F.sum("size")).first()[0] or 0
    width = min(max((number * _BITS_EACH).bit_length(), (partitions - 1).bit_length() + 3), _MOST_BITS)
    return _filter(kept, width, partitions)


def _filter(kept: DataFrame, width: int, partitions: int) -> np.ndarray:
    """A table of 2^``width`` bits with a bit for each key. Each partition fills its own stretch of it."""
    own = (1 << width - 3) // partitions

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, keys in zip(batch["part"].to_pylist(), batch["keys"]):
                place = (np.frombuffer(keys.as_py(), np.uint64) >> np.uint64(64 - width)) - np.uint64(part * own * 8)
                bits = np.zeros(own, np.uint8)
                np.bitwise_or.at(bits, place >> np.uint64(3), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8))
                yield pa.record_batch([pa.array([part]), pa.array([bits.tobytes()])], names=["part", "bits"])

    out = np.zeros(1 << width - 3, np.uint8)
    for row in kept.mapInArrow(fill, "part bigint, bits binary").toLocalIterator():
        out[row.part * own : (row.part + 1) * own] = np.frombuffer(row.bits, np.uint8)
    return out


def _exact_counts(texts: DataFrame, lengths: range, filters: Callable[[], dict[int, np.ndarray]]) -> DataFrame:
    """Rows (label, words, phrase, f): occurrences of every run that passes the filters; ``words`` 0 counts all words of the label."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = filters()
        for batch in batches:
            labels = batch["label_key"].to_numpy().view(np.uint64)
            for a, b, data, offsets in tb.sliced_texts(batch["text"]):
                words = _Words(data, offsets, labels[a:b])
                own = batch["label"].slice(a, b - a)
                per_row = np.bincount(words.rows, minlength=b - a)
                yield _counted(own, np.arange(b - a), 0, pa.array([""] * (b - a)), per_row)
                second = tb.running_sums(_SECOND[data])
                folded = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
                text, where = tb.join_spans(folded, words.starts, words.ends, np.zeros(len(words.starts), np.int64), 1, 32)
                sizes = np.cumsum(words.ends - words.starts + 1)
                begins, stops = np.concatenate(([0], sizes[:-1])), sizes - 1
                checks = tb.span_keys(second, words.starts, words.ends)
                for length, first, keys in _frequent(words, lengths, known):
                    if not len(keys):
                        continue
                    # Equal keys of different words are so rare that such runs can go on one by one.
                    check = tb.window_keys(checks, length)[first]
                    _, at, same, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
                    odd = np.flatnonzero(check != check[at][same])
                    counts = np.concatenate((counts - np.bincount(same[odd], minlength=len(at)), np.ones(len(odd), np.int64)))
                    at = first[np.concatenate((at, odd))]
                    phrases = tb.join_spans(text, begins[at], stops[at + length - 1], np.arange(len(at)), len(at), None)
                    yield _counted(own, words.rows[at], length, tb.to_arrow([phrases], pa.string()), counts)

    found = texts.mapInArrow(count, "label string, words int, phrase string, f bigint")
    return found.groupBy("label", "words", "phrase").agg(F.sum("f").alias("f"))


def _counted(labels: pa.Array, rows: np.ndarray, length: int, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    columns = [labels.take(pa.array(rows)), pa.array(np.full(len(rows), length, np.int32)), phrases, pa.array(counts.astype(np.int64))]
    return pa.record_batch(columns, names=["label", "words", "phrase", "f"])


def _part(words: str, start: F.Column | int, length: F.Column | str) -> F.Column:
    return F.array_join(F.slice(words, F.lit(start) if isinstance(start, int) else start, length), " ")


def frequent_phrases(docs: DataFrame, longest: int = 5, least: int = 100, label_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Rows (label, words, phrase, f) of all runs of up to ``longest`` words with ``least`` occurrences or more in a label.

    A-Z count as a-z. A run crosses no ``.,;:!?`` or line break; its words are
    joined by one space. ``words`` is the number of words. One row per label with
    ``words`` 0 and an empty phrase holds the number of all its words. A null
    label is ``und``; null and empty texts have no words; each row counts, also
    a repeated one.
    """
    label = F.coalesce(F.col(f"`{label_col}`").cast("string"), F.lit("und"))
    texts = docs.select(label.alias("label"), F.xxhash64(label).alias("label_key"), F.col(f"`{text_col}`").cast("string").alias("text")).where("text != ''")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A text has at most a word for every two bytes; 256 partitions at least keep all tasks busy.
    partitions = 1 << max(8, (size // _MASS).bit_length())
    short = _survivors(texts, range(1, 3), {}, least, partitions)
    filters = {1: short, 2: short}
    if longest > 2:
        long = _survivors(texts, range(3, longest + 1), filters, least, partitions)
        filters |= dict.fromkeys(range(3, longest + 1), long)
    distinct = {id(bits): bits for bits in filters.values()}
    shared = docs.sparkSession.sparkContext.broadcast([list(distinct.values()), {n: list(distinct).index(id(bits)) for n, bits in filters.items()}])
    counts = _exact_counts(texts, range(1, longest + 1), lambda: {n: shared.value[0][k] for n, k in shared.value[1].items()})
    return stored(counts.where((F.col("words") == 0) | (F.col("f") >= least)), "phrase-counts")


def collocations(
    docs: DataFrame, longest: int = 5, least: int = 100, covered: int = 100, top: int | None = 2000, label_col: str = "lang", text_col: str = "text"
) -> DataFrame:
    """The phrases of each label that hold together best: label, rank, phrase, a, l, r, n, score.

    Candidates have 2 to ``longest`` words and ``a`` >= ``least`` occurrences. Each
    way to cut one in two gives 1000 * a * n / (l * r), rounded down, from the
    occurrences of both parts and the number of all words; the lowest counts, the
    earliest cut if several are equal. A candidate inside a longer one that has
    at least ``covered`` percent of its occurrences goes. The first ``top`` (all
    if None) stay, by score, then ``a``, then phrase.
    """
    counts = frequent_phrases(docs, longest, least, label_col, text_col)
    # A table of its own is seen to be small, so the join with it needs no exchange by label.
    totals = stored(counts.where("words = 0").select("label", F.col("f").alias("n")), "phrase-totals")
    phrases = counts.where("words > 1").select("label", "phrase", "words", F.col("f").alias("a"), F.split("phrase", " ").alias("parts"))
    inner = phrases.where("words > 2").select("label", "a", "parts", "words", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    inner = inner.select("label", "a", "parts", "size", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("at"))
    inner = inner.groupBy("label", _part("parts", F.col("at"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = phrases.join(inner, ["label", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered)).drop("longer")

    cut = kept.select("label", "phrase", "a", "parts", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cut = cut.select("label", "phrase", "a", "k", _part("parts", 1, F.col("k")).alias("head"), _part("parts", F.col("k") + 1, F.col("words") - F.col("k")).alias("tail"))
    single = counts.where("words > 0")
    cut = cut.join(single.select("label", F.col("phrase").alias("head"), F.col("f").alias("l")), ["label", "head"])
    cut = cut.join(single.select("label", F.col("phrase").alias("tail"), F.col("f").alias("r")), ["label", "tail"])
    cut = cut.join(totals, "label")

    # Products of counts may need more than 64 bits.
    def exact(name: str) -> F.Column:
        return F.col(name).cast("decimal(18,0)")

    score = F.call_function("div", exact("a") * exact("n") * 1000, exact("l") * exact("r"))
    weakest = cut.groupBy("label", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    ranked = weakest.select("label", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("label").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = ranked.withColumn("rank", F.row_number().over(order).cast("bigint"))
    return (ranked if top is None else ranked.where(F.col("rank") <= top)).select("label", "rank", "phrase", "a", "l", "r", "n", "score")


def phrase_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language in the documents that hold together best."""
    return collocations(read_table(spark, folder, "documents")).withColumnRenamed("label", "lang")
