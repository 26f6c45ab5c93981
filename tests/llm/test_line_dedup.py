from collections import Counter

import pytest

from shoplens.llm.line_dedup import drop_shared_lines
from tests.llm.corpus import SPACES, fold, table, texts


def plain(values, min_docs, min_chars):
    keyed = [[(line, fold(line.strip(SPACES))) for line in (t or "").split("\n")] for t in values]
    docs = Counter(k for lines in keyed for k in {k for _, k in lines if len(k) >= min_chars})
    return [(len(lines), "\n".join(line for line, k in lines if docs[k] < min_docs)) for lines in keyed]


@pytest.mark.parametrize(("min_docs", "min_chars"), [(2, 1), (5, 1), (3, 4)])
def test_same_lines_go_as_in_plain_counting(spark, min_docs, min_chars):
    values = texts(1)
    got = drop_shared_lines(table(spark, values, n_lines="clash", key="k"), min_docs, min_chars).collect()
    want = plain(values, min_docs, min_chars)
    assert {r.doc_id: (r.n_lines, r.text) for r in got} == dict(enumerate(want))
    assert all(r.key == "k" and r.n_dropped == r.n_lines - len([x for x in (r.text.split("\n"))]) for r in got if r.text)


def test_first_occurrence_can_stay(spark):
    got = drop_shared_lines(table(spark, ["a\nb", "A \nc", " a\na"]), 2, keep_first=True).collect()
    assert {r.doc_id: r.text for r in got} == {0: "a\nb", 1: "c", 2: ""}


def test_empty_table(spark):
    assert drop_shared_lines(table(spark, ["a"]).where("false")).count() == 0
