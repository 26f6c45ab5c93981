import pytest

from shoplens.llm.byte_dedup import drop_repeated_bytes
from tests.llm.corpus import table, texts


def plain(values, window):
    seen, out = set(), []
    for t in values:
        data = (t or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - window + 1):
            piece = data[s : s + window]
            if piece in seen:
                gone[s : s + window] = b"\1" * window
            seen.add(piece)
        runs = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        out.append((len(data), sum(gone), runs, bytes(c for c, g in zip(data, gone, strict=True) if not g)))
    return out


@pytest.mark.parametrize("window", [100, 30, 7, 1])
def test_same_bytes_go_as_in_plain_search(spark, window):
    values = texts(7) + ["ab" * 300, "Shti " * 90, "xShti " * 40, "a" * 99, "a" * 100, "a" * 101]
    got = drop_repeated_bytes(table(spark, values, bytes="clash", at="x"), window).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.text)) for r in got} == dict(enumerate(plain(values, window)))


def test_repeated_rows_keep_their_text(spark):
    rows = spark.createDataFrame([(1, "abc" * 60), (1, "abc" * 60), (None, "abc" * 60), (2, "abc" * 60)], "doc_id bigint, text string")
    got = sorted((r.doc_id or 0, len(r.text)) for r in drop_repeated_bytes(rows.repartition(1)).collect())
    assert got == [(0, 180), (1, 3 + 0), (1, 3 + 0), (2, 0)]


def test_empty_table(spark):
    assert drop_repeated_bytes(table(spark, ["a"]).where("false")).count() == 0
