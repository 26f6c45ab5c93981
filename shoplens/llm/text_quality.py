"""Keep documents that read like trusted text of their language.

A character model with modified Kneser-Ney smoothing is fitted for each
language on trusted documents. A document is poor if its perplexity lies outside
the range that trusted documents of its language nearly all keep to, or if that
of its least likely word does: a few abusive words vanish in a text's average.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import char_model
from shoplens.llm import textbytes as tb
from shoplens.llm.tables import packed, read_table, stored, unpacked, with_fields

ORDER = 4
#: A shorter word is judged as if its nats were spread over so many characters.
_WORD_CHARS = 4
#: One trusted document in so many is not learned from, but shows how unlearned ones score.
_CALIBRATE = 5
_RESULTS = ["perplexity", "worst", "most", "worst_most", "good"]


def _worst_words(data: np.ndarray, offsets: np.ndarray, sums: list[np.ndarray], which: np.ndarray) -> np.ndarray:
    """Nats per character of each row's least likely word under the row's own model; 0 without words."""
    starts, ends, bounds = tb.find_words(data, offsets, tb.ALPHANUMERIC)
    before = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    first, last = before[starts], before[ends]
    own, nats = which[tb.row_of(bounds)], np.zeros(len(starts))
    for k, running in enumerate(sums):
        mine = own == k
        nats[mine] = running[last[mine]] - running[first[mine]]
    nats /= np.maximum(last - first, _WORD_CHARS)
    out, some = np.zeros(len(bounds) - 1), np.diff(bounds) > 0
    if some.any():
        out[some] = np.maximum.reduceat(nats, bounds[:-1][some])
    return out


def score_quality(
    docs: DataFrame, trusted: DataFrame, tolerance: float = 0.01, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """``docs`` without the text, with ``perplexity``, ``worst``, ``most``, ``worst_most`` and ``good``.

    The column ``id_col`` of ``trusted`` names the trusted documents. Models are
    learned from four fifths of them, picked by a hash of the id. The others set
    the bounds, since learned texts always look better than new ones: ``most`` and
    ``worst_most`` are what all but ``tolerance`` of these keep below in their
    language. ``perplexity`` is that of a character under the model of the
    document's language, ``worst`` that of a character of its least likely word; a
    document whose language has no trusted text is judged by the model that suits
    it best. ``good`` says whether the document keeps below both bounds. Texts that
    are null or empty have no perplexity and are not good; without bounds nothing
    else is poor. An input column with a result's name gives way to the result.
    """
    known = stored(trusted.select(F.col(f"`{id_col}`").cast("bigint").alias("id")).where("id IS NOT NULL").distinct(), "trusted-ids")
    calibrates = F.pmod(F.xxhash64("id"), F.lit(_CALIBRATE)) == 0
    rows = packed(docs, id_col, text_col)
    rows = rows.withColumn("label", F.col("carried").getField(lang_col).cast("string"))
    # As many ids as documents may be trusted, so they are never sent to every task. Each text moves once.
    learned = rows.select("id", "label", "text").where("text != ''").join(known.where(~calibrates).hint("merge"), "id", "left_semi")
    models = char_model.fit_models(learned, fold=False, modified=True, order=ORDER)
    names = {name: k for k, name in enumerate(models)}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in tb.sliced_texts(batch["text"]):
                own = batch.slice(a, b - a)
                sums, bounds = char_model.running_nats(data, offsets, list(models.values()), fold=False)
                sizes, rows = np.diff(bounds), np.arange(b - a)
                nats = np.column_stack([s[bounds[1:]] - s[bounds[:-1]] for s in sums] or [np.zeros((b - a, 1))]) / np.maximum(sizes, 1)[:, None]
                which = np.array([names.get(x, -1) for x in own["label"].to_pylist()], np.int64)
                which = np.where(which < 0, nats.argmin(1), which)
                unknown = (sizes == 0) | (not names)
                values = [pa.array(np.exp(v), mask=unknown) for v in (nats[rows, which], _worst_words(data, offsets, sums, which))]
                yield pa.record_batch([*(own[c] for c in kept), *values], names=[*kept, "perplexity", "worst"])

    kept = ["id", "carried", "label"]
    scored = rows.select(*kept, "text").mapInArrow(score, with_fields(rows, kept, "perplexity double, worst double"))
    scored = stored(scored, "perplexities")
    limits = [F.percentile_approx(c, 1 - tolerance, 10_000).alias(most) for c, most in (("perplexity", "most"), ("worst", "worst_most"))]
    bounds = stored(scored.join(known.where(calibrates), "id", "left_semi").groupBy("label").agg(*limits), "quality-bounds")
    below = [F.col(most).isNull() | (F.col(c) <= F.col(most)) for c, most in (("perplexity", "most"), ("worst", "worst_most"))]
    judged = scored.join(bounds, "label", "left").withColumn("good", F.col("perplexity").isNotNull() & below[0] & below[1])
    return unpacked(judged, docs, text_col, None, _RESULTS)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document against documents labelled good and not toxic."""
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    return score_quality(docs, labels.where("quality = 1 AND toxic = 0")).select("doc_id", *_RESULTS)
