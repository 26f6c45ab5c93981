import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm.neighbours import nearest


def plain(rows, asks, k):
    good = {i: np.array(v, float) for i, v in rows if v is not None and None not in v and len(v) == 8 and np.isfinite(np.array(v, float)).all() and any(v)}
    out = {}
    for q in filter(asks, good):
        ranked = sorted((-float(good[q] @ v), i) for i, v in good.items() if i != q)[:k]
        out[q] = [(i, -s) for s, i in ranked]
    return out


def test_finds_what_brute_force_finds(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(3000, 8)) * rng.uniform(0.5, 2, (3000, 1))).tolist()
    vectors[100:400] = [vectors[100]] * 300  # copies
    rows = [*enumerate(vectors), (3000, None), (3005, [0.0] * 8), (3010, [float("nan")] * 8), (3015, [1.0, None] + [0.0] * 6), (3020, [1.0])]
    table = spark.createDataFrame([(i, v, "clash") for i, v in rows], "vec_id bigint, embedding array<double>, node string").repartition(4)
    got = {}
    for r in nearest(table, F.col("id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    want = plain(rows, lambda i: i % 20 == 0, 10)
    assert got.keys() == want.keys() and all(len(x) == 10 for x in got.values())
    found = np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 10 for q in want])
    assert found > 0.97
    assert [i for i, _ in got[120]] == [i for i, _ in want[120]]
    assert all(abs(s - float(np.array(vectors[q]) @ np.array(vectors[i]))) < 1e-12 for q in got for i, s in got[q])


@pytest.mark.parametrize("kind", ["float", "double"])
def test_finds_the_nearest_in_a_large_group_of_near_equal_vectors(spark, kind):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=64) / 8 + rng.normal(size=(3000, 64)) * 0.001
    vectors = (vectors / np.linalg.norm(vectors, axis=1)[:, None]).astype(np.float32 if kind == "float" else np.float64)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], f"vec_id bigint, embedding array<{kind}>").repartition(4)
    got = {}
    for r in nearest(table, F.col("id") % 20 == 0).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    exact = vectors.astype(np.float64)
    want = {q: set(np.argsort(-np.where(np.arange(3000) == q, -np.inf, exact @ exact[q]))[:20].tolist()) for q in range(0, 3000, 20)}
    assert np.mean([len(got[q] & want[q]) / 20 for q in want]) > 0.9


def test_few_rows_and_none(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [1.0, 0.0])], "vec_id bigint, embedding array<double>")
    got = nearest(table, F.col("id") == 0).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id, r.score) for r in got] == [(1, 2, 1.0), (2, 1, 0.5)]
    assert nearest(table.where("false"), F.lit(True)).count() == 0


def test_equal_scores_go_by_id(spark):
    rows = [(0, [1.0, 0.0]), *((i, [0.5, i / 8]) for i in range(30, 0, -1))]
    got = nearest(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("id") == 0, 5).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(i, 0.5) for i in range(1, 6)]
