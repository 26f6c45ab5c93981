import random
import re
from collections import Counter

import numpy as np
import pytest

from shoplens.llm.phrases import collocations, merged
from tests.llm.corpus import fold, table, texts


def plain_search(rows, least, longest=5, top=2000):
    counts, totals = Counter(), Counter()
    for label, text in rows:
        label = label or "und"
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", fold(text)):
            words = re.findall("[^ \t]+", piece)
            totals[label] += len(words)
            counts.update((label, tuple(words[i : i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    candidates = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}
    out = {}
    for (label, words), a in candidates.items():
        inside = any(
            one == label and len(longer) > len(words) and b >= a and any(longer[i : i + len(words)] == words for i in range(len(longer)))
            for (one, longer), b in candidates.items()
        )
        if not inside:
            cuts = [(1000 * a * totals[label] // (counts[label, words[:k]] * counts[label, words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            out.setdefault(label, []).append((-score, -a, " ".join(words).encode(), counts[label, words[:k]], counts[label, words[k:]]))
    return sorted((label, i + 1, p.decode(), -a, left, right, totals[label], -s) for label, found in out.items() for i, (s, a, p, left, right) in enumerate(sorted(found)[:top]))


@pytest.mark.parametrize("least, top", [(3, 2000), (12, 7)])
def test_equals_a_plain_search(spark, least, top):
    rng = random.Random(least)
    stock = ["New York  City is big", "state of the art", "ab ab ab ab ab", "the the", "été à Paris", "日本 語 x", "of the"]
    values = texts(7, 80) + [rng.choice([" ", ". ", "\t", "\n", "!", ", "]).join(rng.choices(stock, k=12)) for _ in range(40)]
    values += ["ab ab " * 5000, ".", "one"]
    docs = table(spark, values, label="clash", phrase="clash", f="clash")
    got = sorted(tuple(r) for r in collocations(docs, least=least, top=top).collect())
    want = plain_search([(["en", "fr", None][i % 3], x) for i, x in enumerate(values)], least, top=top)
    assert got == want and len({r[0] for r in got}) == 3


def test_repeated_rows_count_and_empty_tables_have_no_phrases(spark):
    docs = spark.createDataFrame([("en", "red fox")] * 100 + [("en", "red Hen")] * 99, "lang string, text string")
    assert [tuple(r) for r in collocations(docs).collect()] == [("en", 1, "red fox", 100, 199, 100, 398, 2000)]
    assert collocations(docs.limit(0)).collect() == []
    assert collocations(docs.selectExpr("lang", "cast(null as string) as text")).collect() == []


def test_summaries_keep_every_frequent_entry():
    rng = np.random.default_rng(0)
    values = np.concatenate((rng.integers(0, 50, 20_000), rng.integers(0, 10**9, 60_000)))
    rng.shuffle(values)
    least = 300
    room = len(values) // least + 1
    summary = (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    for part in np.array_split(values, 37):
        keys, counts = np.unique(part.astype(np.uint64), return_counts=True)
        summary = merged(summary, (keys, counts), room)
        assert len(summary[0]) <= room
    assert {int(k) for k, n in zip(*np.unique(values, return_counts=True)) if n >= least} <= {int(k) for k in summary[0]}
