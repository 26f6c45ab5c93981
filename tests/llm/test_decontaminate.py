import re

import pytest

from shoplens.llm.decontaminate import benchmark_hits
from tests.llm.corpus import fold, table, texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(values, items, window):
    cut = {}
    for name, text in items:
        w = WORD.findall(fold(text))
        for s in range(max(min(len(w), 1), len(w) - window + 1)):
            cut.setdefault(tuple(w[s : s + window]), set()).add(name)
    out = []
    for t in values:
        w, hit, found = WORD.findall(fold(t)), set(), set()
        for length in {len(k) for k in cut}:
            for s in range(len(w) - length + 1):
                if names := cut.get(tuple(w[s : s + length])):
                    hit |= set(range(s, s + length))
                    found |= names
        out.append((len(w), len(hit), sorted(found)))
    return out


@pytest.mark.parametrize("window", [10, 4, 2])
def test_hits_equal_plain_search(spark, window):
    values = texts(3)
    source = [t for t in values if t]
    items = [("7", " ".join(source[5].split(" ")[3:30])), ("10", source[8][:90]), ("b", "one"), ("c", "W3 w4"), ("d", ""), ("e", None), ("7", source[12]), ("f", "of the OF the of the of the of the of the")]
    bench = spark.createDataFrame(items, "item_id string, text string")
    got = benchmark_hits(table(spark, [*values, "the of the of the of the of the of the of the"], items="clash"), bench, window).collect()
    want = plain([*values, "the of the of the of the of the of the of the"], items, window)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == dict(enumerate(want))


def test_empty_tables(spark):
    bench = spark.createDataFrame([("a", "x y")], "item_id string, text string")
    docs = table(spark, ["x y"])
    assert benchmark_hits(docs.where("false"), bench).count() == 0
    assert benchmark_hits(docs, bench.where("false")).first().n_hit == 0
