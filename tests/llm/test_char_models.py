import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import char_model
from shoplens.llm import textbytes as tb
from shoplens.llm.language_id import identify_languages, keep_known_languages
from shoplens.llm.text_quality import score_quality
from tests.llm.corpus import table


def plain_probability(texts, context, char):
    """Interpolated Kneser-Ney with one discount, straight from its definition."""
    counts = Counter(g for t in texts for g in zip("\0\0" + t, "\0" + t, t, strict=False))
    levels = [counts, Counter(g[1:] for g in counts)]
    levels.append(Counter(g[1:] for g in levels[1]))
    p = 1 / 2**char_model.BITS
    for k, level in enumerate(reversed(levels)):
        ones, twos = (max(sum(n == k for n in level.values()), 1) for k in (1, 2))
        off = ones / (ones + 2 * twos)
        own = {g: n for g, n in level.items() if g[:-1] == tuple(context[len(context) - k :])}
        if own:
            total = sum(own.values())
            p = max(own.get((*context[len(context) - k :], char), 0) - off, 0) / total + off * len(own) / total * p
    return p


def arrays(texts):
    import pyarrow as pa

    return tb.text_view(pa.array(texts))


def test_model_equals_its_definition():
    texts = ["the cat sat", "a hat that", "", "that that is"]
    keys, counts = np.unique(char_model.grams(*arrays(texts), fold=True, order=3)[0], return_counts=True)
    model = char_model.fit(keys.astype(np.int64), counts, modified=False, order=3)
    for probe in ("the", "tha", "xat", "zzz", "t i"):
        want = np.log(plain_probability(texts, probe[:2], probe[2]))
        key = sum(ord(c) << (char_model.BITS * k) for k, c in enumerate(reversed(probe)))
        assert model.log_probability(np.array([key]))[0] == pytest.approx(want, abs=1e-5)


@pytest.mark.parametrize("modified", [False, True])
def test_probabilities_sum_to_one(modified):
    keys, counts = np.unique(char_model.grams(*arrays(["abracadabra abba", "été à la mer", "cab"] * 3 + ["dab"]), fold=False, order=3)[0], return_counts=True)
    model = char_model.fit(keys.astype(np.int64), counts, modified, order=3)
    for context in ("ab", "ra", "zz", "\0\0"):
        keys = (((ord(context[0]) << char_model.BITS) | ord(context[1])) << char_model.BITS) + np.arange(2**char_model.BITS)
        assert np.exp(model.log_probability(keys)).sum() == pytest.approx(1, abs=1e-4)


def test_codes_keep_the_letters_of_an_alphabet_apart():
    for first, last in ((0x20, 0x24F), (0x370, 0x3FF), (0x400, 0x52F), (0x600, 0x6FF), (0xAC00, 0xC000)):
        letters = [chr(c) for c in range(first, last)]
        found, before = char_model.codes(arrays(["".join(letters)])[0], fold=False)
        assert len(set(found.tolist())) == len(letters) == before[-1]
    assert char_model.codes(arrays(["aZ😀é"])[0], fold=True)[0].tolist() == [97, 122, 128 + (0x1F600 - 128) % (2**char_model.BITS - 128), 0xE9]


def test_languages_of_one_script_with_thousands_of_characters(spark):
    """Both made-up languages draw from the same block of 4,000 characters, each from its own third."""
    rng = random.Random(5)
    rows = [(lang, "".join(chr(0x4E00 + 3 * rng.randrange(1300) + k) for _ in range(40))) for _ in range(300) for k, lang in enumerate(("one", "two"))]
    got = {r.doc_id: r.lang_pred for r in identify_languages(labelled(spark, rows), F.col("doc_id") % 4 < 2).collect()}
    assert np.mean([got[i] == rows[i][0] for i in range(len(rows)) if i % 4 >= 2]) > 0.99


def language_texts(seed, n):
    rng = random.Random(seed)
    parts = {"en": ["the", "ing", "and", "wh", "ly "], "de": ["sch", "ung", "der ", "ö", "ß"], "fr": ["eau", "é", "que ", "oi", "le "]}
    return [(lang, "".join(rng.choices(parts[lang], k=rng.randint(8, 200)))) for lang in rng.choices(list(parts), k=n)]


def labelled(spark, rows):
    return spark.createDataFrame([(i, t, lang, "x") for i, (lang, t) in enumerate(rows)], "doc_id bigint, text string, lang string, score string").repartition(3)


def test_held_out_texts_get_their_language(spark):
    rows = language_texts(1, 400)
    odd = [("en", None), ("en", ""), ("fr", "12 34 !"), (None, "der schung der ung")]
    docs = labelled(spark, rows + odd)
    got = {r.doc_id: r for r in identify_languages(docs, F.col("doc_id") % 2 == 0).collect()}
    right = [got[i].lang_pred == lang for i, (lang, _) in enumerate(rows) if i % 2]
    assert np.mean(right) > 0.99
    assert [got[400 + k].lang_pred for k in range(4)] == ["und", "und", "und", "de"]
    assert all(0 <= r.score <= 1 for r in got.values()) and not got[400].accepted


def test_rejection_leaves_ordinary_texts(spark):
    rows = language_texts(2, 2000) + [(None, "#%$@ x9~^ " * 30), ("fr", None)]
    left = {r.doc_id: r.text for r in keep_known_languages(labelled(spark, rows), 0.005).collect()}
    assert 2000 not in left and 2001 not in left and len(left) > 1970
    assert all(left[i] == rows[i][1] for i in left)


def test_poor_texts_have_high_perplexity(spark):
    rng = random.Random(3)
    rows = language_texts(3, 1500)
    poor = [(lang, "".join(rng.sample(t, len(t)))) for lang, t in rows[:60]]
    docs = labelled(spark, rows + poor + [("en", None), ("xx", "the and")]).withColumn("good", F.lit("clash"))
    got = defaultdict(list)
    for r in score_quality(docs, docs.where("doc_id < 1500 AND doc_id % 2 = 0")).collect():
        got["null" if r.doc_id == 1560 else "other" if r.doc_id == 1561 else "poor" if r.doc_id >= 1500 else "fine" if r.doc_id % 2 else "learned"].append(r.good)
    assert np.mean(got["fine"]) > 0.9 and np.mean(got["poor"]) < 0.1
    assert got["null"] == [False] and got["other"] == [True]


def test_one_strange_word_makes_a_long_text_poor(spark):
    rows = language_texts(4, 400)
    rows = [(lang, " ".join([t] * 5)) for lang, t in rows]
    strange = [(lang, f"{t[: len(t) // 2]} zxqvkj {t[len(t) // 2 :]}") for lang, t in rows[:40]]
    docs = labelled(spark, rows + strange)
    got = {r.doc_id: r for r in score_quality(docs, docs.where("doc_id < 400 AND doc_id % 2 = 0")).collect()}
    assert np.mean([got[i].good for i in range(1, 400, 2)]) > 0.9
    assert not any(got[400 + i].good for i in range(40)) and np.mean([got[400 + i].worst > 2 * got[400 + i].perplexity for i in range(40)]) > 0.9


def test_nothing_learned_and_empty_table(spark):
    docs = table(spark, ["a text", None])
    assert {r.lang_pred for r in identify_languages(docs, F.lit(False)).collect()} == {"und"}
    assert sorted(r.good for r in score_quality(docs, docs.where("false")).collect()) == [False, False]
    assert identify_languages(docs.where("false")).count() == score_quality(docs.where("false"), docs).count() == 0
