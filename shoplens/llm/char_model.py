"""Character n-gram models with interpolated Kneser-Ney smoothing, kept in sorted hash arrays.

Characters have 13-bit codes made from their code points. The letters of one
alphabet all differ; of scripts with tens of thousands of characters two or three
share a code. Models hold every gram of the texts they learn from, so they grow with them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm import textbytes as tb

BITS, ORDER = 13, 4


def codes(data: np.ndarray, fold: bool) -> tuple[np.ndarray, np.ndarray]:
    """The code of each character of UTF-8 bytes, and how many characters begin before each byte."""
    begins = (data & 0xC0) != 0x80
    starts = np.flatnonzero(begins)
    code = data[starts].astype(np.int64)
    if fold:
        code[(code >= 65) & (code <= 90)] += 32
    wide = np.flatnonzero(code >= 128)
    if len(wide):
        first, sizes = starts[wide], np.append(starts, len(data))[wide + 1] - starts[wide]
        point = code[wide] & (0x7F >> sizes)
        for k in (1, 2, 3):
            more = np.flatnonzero(sizes > k)
            point[more] = (point[more] << 6) | (data[first[more] + k] & 0x3F)
        code[wide] = 128 + (point - 128) % ((1 << BITS) - 128)
    return code, np.concatenate(([0], np.cumsum(begins)))


def grams(data: np.ndarray, offsets: np.ndarray, fold: bool, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """For each character its packed gram, which ends in it, and each row's bounds; code 0 stands before a row."""
    code, before = codes(data, fold)
    bounds = before[offsets]
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    at = np.arange(len(code)) + (rows + 1) * (order - 1)
    padded = np.zeros(len(code) + (order - 1) * (len(bounds) - 1), np.int64)
    padded[at] = code
    packed = padded.copy()
    for back in range(1, order):
        packed[back:] |= padded[:-back] << (BITS * back)
    return packed[at], bounds


class CharModel(NamedTuple):
    """Log probabilities of seen grams and log weights of contexts, by sorted hash."""

    hashes: np.ndarray
    values: np.ndarray
    order: int = ORDER

    def _find(self, level: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        wanted = _hashed(level, keys)
        at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
        return self.hashes[at] == wanted, self.values[at]

    def log_probability(self, keys: np.ndarray) -> np.ndarray:
        """The log probability of each gram's last character after the others."""
        out, todo = np.zeros(len(keys)), np.arange(len(keys))
        for level in range(self.order, 0, -1):
            own = keys[todo] & ((1 << BITS * level) - 1)
            seen, value = self._find(level, own)
            out[todo[seen]] += value[seen]
            todo, own = todo[~seen], own[~seen]
            known, weight = self._find(-level, own >> BITS)
            out[todo[known]] += weight[known]
        out[todo] -= np.log(1 << BITS)
        return out


def _hashed(level: int, keys: np.ndarray) -> np.ndarray:
    return tb.scramble(keys.astype(np.uint64) + (np.uint64(level + 16) << np.uint64(58)))


def _discounts(counts: np.ndarray, modified: bool) -> np.ndarray:
    """The discount of each count: one for all, or one each for 1, 2 and more."""
    n = [max(int((counts == k).sum()), 1) for k in (1, 2, 3, 4)]
    y = n[0] / (n[0] + 2 * n[1])
    if not modified:
        return np.full(len(counts), y)
    each = [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3)]
    return np.array([0.0, *each])[np.minimum(counts, 3)]


def fit(keys: np.ndarray, counts: np.ndarray, modified: bool, order: int = ORDER) -> CharModel:
    """A model from distinct grams of ``order`` characters and their counts, with one discount or (``modified``) three.

    Below the highest order a gram counts by how many different characters it follows.
    """
    levels = {order: (keys, counts)}
    for level in range(order - 1, 0, -1):
        levels[level] = np.unique(levels[level + 1][0] & ((1 << BITS * level) - 1), return_counts=True)
    hashes, values = [], []
    lower_keys, lower = np.zeros(1, np.int64), np.array([1 / (1 << BITS)])
    for level in range(1, order + 1):
        own, n = levels[level]
        off = _discounts(n, modified)
        contexts, which = np.unique(own >> BITS, return_inverse=True)
        total, free = np.bincount(which, n), np.bincount(which, np.minimum(off, n))
        weight = free / total
        below = lower[np.searchsorted(lower_keys, own & ((1 << BITS * (level - 1)) - 1))]
        p = np.maximum(n - off, 0) / total[which] + weight[which] * below
        hashes += [_hashed(level, own), _hashed(-level, contexts)]
        values += [np.log(p), np.log(weight)]
        order_by = np.argsort(own)
        lower_keys, lower = own[order_by], p[order_by]
    hashed, value = np.concatenate(hashes), np.concatenate(values).astype(np.float32)
    by_hash = np.argsort(hashed)
    return CharModel(hashed[by_hash], value[by_hash], order)


def fit_models(labelled: DataFrame, fold: bool, modified: bool = False, order: int = ORDER) -> dict[str, CharModel]:
    """One model for each value of ``label``, from all of its texts (columns ``label``, ``text``).

    Spark counts the grams; the driver gets the distinct ones of each label, whose number grows far more slowly than the texts.
    """
    width = BITS * order

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch["label"].dictionary_encode()
            which = names.indices.to_numpy().astype(np.int64)
            for a, b, data, offsets in tb.sliced_texts(batch["text"]):
                found, bounds = grams(data, offsets, fold, order)
                keys, n = np.unique((np.repeat(which[a:b], np.diff(bounds)) << width) | found, return_counts=True)
                label = names.dictionary.take(pa.array(keys >> width))
                yield pa.record_batch([label.cast(pa.string()), pa.array(keys & ((1 << width) - 1)), pa.array(n)], names=["label", "gram", "n"])

    counted = labelled.select("label", "text").where("label is not null").mapInArrow(count, "label string, gram bigint, n bigint")
    table = counted.groupBy("label", "gram").agg(F.sum("n").alias("n")).toArrow()
    label, gram, n = (table[c].combine_chunks() for c in ("label", "gram", "n"))
    models = {}
    for name in sorted(label.unique().to_pylist()):
        own = np.array(pa.compute.equal(label, name))
        keys, counts = gram.to_numpy()[own], n.to_numpy()[own]
        by_key = np.argsort(keys)
        models[name] = fit(keys[by_key], counts[by_key], modified, order)
    return models


def cross_entropies(data: np.ndarray, offsets: np.ndarray, models: list[CharModel], fold: bool) -> tuple[np.ndarray, np.ndarray]:
    """Nats per character of each row (first axis) under each model, and the rows' numbers of characters."""
    sums, bounds = running_nats(data, offsets, models, fold)
    sizes = np.diff(bounds)
    return np.column_stack([(s[bounds[1:]] - s[bounds[:-1]]) / np.maximum(sizes, 1) for s in sums] or [np.zeros((len(sizes), 0))]), sizes


def running_nats(data: np.ndarray, offsets: np.ndarray, models: list[CharModel], fold: bool) -> tuple[list[np.ndarray], np.ndarray]:
    """Under each model, the nats of all characters before each one, and each row's bounds among the characters."""
    order = models[0].order if models else ORDER
    keys, bounds = grams(data, offsets, fold, order)
    distinct, at = np.unique(keys, return_inverse=True)
    return [np.concatenate(([0.0], np.cumsum(-model.log_probability(distinct)[at]))) for model in models], bounds
