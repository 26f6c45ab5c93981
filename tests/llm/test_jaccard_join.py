import random

import numpy as np
import pytest

from shoplens.llm.jaccard_join import GROUPS, keep_one_of_each, near_points, similar_groups, spanning
from tests.llm.corpus import fold, table, texts, words


def plain(values, shingle, percent):
    sets = []
    for t in values:
        w = words(fold(t))
        sets.append({tuple(w[s : s + shingle]) for s in range(max(min(len(w), 1), len(w) - shingle + 1))})
    label = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return [(len(s), x) for s, x in zip(sets, label, strict=True)]


def near_copies(seed, n, size, edits):
    """Copies of one text, each with a few words changed, so that links reach only some of them."""
    rng = random.Random(seed)
    base = [f"v{rng.randrange(10**6)}" for _ in range(size)]
    out = []
    for _ in range(n):
        w = base.copy()
        for _ in range(rng.randint(0, edits)):
            w[rng.randrange(size)] = f"e{rng.randrange(10**6)}"
        out.append(" ".join(w))
    return out


@pytest.mark.parametrize(("shingle", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_groups_equal_all_pairs_comparison(spark, shingle, percent):
    values = texts(5) + near_copies(1, 60, 150, 9) + near_copies(2, 40, 24, 2)
    random.Random(6).shuffle(values)
    docs = table(spark, values, node="clash", label="l", component_id="c")
    got = similar_groups(docs, shingle, percent).collect()
    want = plain(values, shingle, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == dict(enumerate(want))
    kept = {r.doc_id: r.text for r in keep_one_of_each(docs, shingle, percent).collect()}
    assert kept == {i: values[i] for i, (_, c) in enumerate(want) if c == i}


def test_tree_search_finds_every_point_with_room():
    rng = np.random.default_rng(0)
    base = rng.poisson(3, (20, GROUPS))
    points = np.maximum(base[rng.integers(0, 20, 300)] + rng.integers(-1, 2, (300, GROUPS)) * (rng.random((300, GROUPS)) < 0.1), 0).astype(np.int32)
    a, b, common = near_points(points[:100], points, 90)
    shared = np.minimum(points[:100, None], points[None]).sum(2)
    union = points[:100].sum(1)[:, None] + points.sum(1)[None] - shared
    assert set(zip(a.tolist(), b.tolist(), strict=True)) == set(zip(*(x.tolist() for x in np.nonzero(100 * shared >= 90 * union)), strict=True))
    assert np.allclose(common, (shared / (shared + union))[a, b])


@pytest.mark.parametrize("links", [0, 5, 60, 900])
def test_spanning_links_connect_as_much_as_all_links(links):
    rng = np.random.default_rng(links)
    a, b = rng.integers(-50, 50, (2, links))

    def joined(pairs):
        label = {v: v for v in range(-50, 50)}
        circles = 0
        for x, y in pairs:
            low, high = sorted((label[x], label[y]))
            circles += low == high
            label = {v: low if t == high else t for v, t in label.items()}
        return label, circles

    chosen = spanning(a, b)
    every, few = joined(zip(a.tolist(), b.tolist(), strict=True)), joined(zip(a[chosen].tolist(), b[chosen].tolist(), strict=True))
    assert few == (every[0], 0)


def test_empty_table(spark):
    assert similar_groups(table(spark, ["a"]).where("false")).count() == 0
