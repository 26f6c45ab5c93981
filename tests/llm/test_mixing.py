from collections import defaultdict

from shoplens.llm.mixing import mix_sources
from tests.llm.corpus import table, texts, words


def targets(sizes, weights, share, most):
    """Targets by repeated resharing of what exceeds a source's bound."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, out = share * sum(sizes.values()), set(names), {}
    while open_:
        per = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if per * weight[s] > most * sizes[s]}
        for s in over or open_:
            out[s] = most * sizes[s] if over else per * weight[s]
        if not over:
            break
        left -= sum(out[s] for s in over)
        open_ -= over
    return out


def test_sources_meet_their_targets(spark):
    values = texts(4, 300)
    docs = table(spark, values, size="clash", band="b")
    got = mix_sources(docs, [5, 2, 1]).collect()
    sizes, taken, told = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert r.size == len(words(values[r.doc_id])) and 0 <= r.taken <= 2 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        told[r.source] = r.target
    want = targets(sizes, [5, 2, 1], 1.5, 2.0)
    assert len(got) == len(values)
    for s in sizes:
        assert abs(told[s] - want[s]) < 1e-6 * want[s] + 1e-9 and abs(taken[s] - want[s]) <= 1
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(3), [5, 2, 1]).collect()))


def test_every_stretch_of_the_mix_has_the_shares(spark):
    got = mix_sources(table(spark, ["a b c d e"] * 2000), [1]).where("first_slot is not null").orderBy("first_slot").collect()
    early = [r.source for r in got[: len(got) // 4]]
    for s in {r.source for r in got}:
        assert abs(early.count(s) / len(early) - [r.source for r in got].count(s) / len(got)) < 0.1


def test_no_words_and_empty_table(spark):
    assert [r.taken for r in mix_sources(table(spark, ["", None]), [1]).collect()] == [0, 0]
    assert mix_sources(table(spark, ["a"]).where("false"), [1]).count() == 0


def test_texts_come_back_to_repeated_rows(spark):
    rows = [(1, "a b c", "s", "x"), (1, "a b c", "s", "y"), (1, "a b c", "t", "x"), (None, "d", "s", "x"), (2, None, "t", "x"), (3, "", None, "z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, again string")
    mixed = mix_sources(docs, [5, 2, 1], keep_text=True)
    assert mixed.columns[:4] == docs.columns and sorted(map(str, mixed.select(docs.columns).collect())) == sorted(map(str, docs.collect()))
