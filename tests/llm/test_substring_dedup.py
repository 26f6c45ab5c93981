import pytest

from shoplens.llm.substring_dedup import drop_repeated_passages
from tests.llm.corpus import table, texts, words


def plain(values, window):
    split = [words(t) for t in values]
    first = {}
    for i, w in enumerate(split):
        for s in range(len(w) - window + 1):
            first.setdefault(tuple(w[s : s + window]), i)
    out = []
    for i, w in enumerate(split):
        gone = {k for s in range(len(w) - window + 1) if first[tuple(w[s : s + window])] < i for k in range(s, s + window)}
        out.append((len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


@pytest.mark.parametrize(("window", "shortest"), [(50, 32), (12, 3), (7, 7), (5, 2), (1, 1)])
def test_same_words_go_as_in_plain_search(spark, window, shortest):
    values = texts(2)
    got = drop_repeated_passages(table(spark, values, n_words="clash", id="x"), window, shortest).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == dict(enumerate(plain(values, window)))


def test_very_long_text_and_empty_table(spark):
    long = " ".join(f"w{i}" for i in range(200_000))
    got = {r.doc_id: r.n_removed for r in drop_repeated_passages(table(spark, [long, long, "w1 w2"])).collect()}
    assert got == {0: 0, 1: 200_000, 2: 0}
    assert drop_repeated_passages(table(spark, [long]).where("false")).count() == 0
