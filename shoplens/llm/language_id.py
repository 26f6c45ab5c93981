"""Tell the language of each document by character models learned from labelled ones.

The language whose model needs the fewest nats per character wins. A text is
rejected when even that is more than labelled texts of its language nearly ever
need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import char_model
from shoplens.llm import textbytes as tb
from shoplens.llm.tables import PLACE, packed, read_table, stored, unpacked, with_fields

UNKNOWN = "und"
#: A longer text is no surer than one of so many characters.
_SURE_CHARS = 50


def _has_letter(data: np.ndarray, offsets: np.ndarray, column: pa.Array) -> np.ndarray:
    folded = data | 0x20
    before = np.concatenate(([0], np.cumsum((folded >= 97) & (folded <= 122))))
    found = before[offsets[1:]] > before[offsets[:-1]]
    for k in np.flatnonzero(~found & (offsets[1:] > offsets[:-1])):
        found[k] = any(c.isalpha() for c in column[int(k)].as_py())
    return found


def _judged(docs: DataFrame, learn_from: Column | None, tolerance: float, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    rows = packed(docs.withColumn("learned", F.lit(True) if learn_from is None else learn_from), id_col, text_col)
    label = F.when(F.col("carried.learned"), F.col("carried").getField(lang_col).cast("string"))
    models = char_model.fit_models(rows.select(label.alias("label"), "text").where("text is not null"), fold=True)
    names = list(models)
    kept = [*PLACE, "carried"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in tb.sliced_texts(batch["text"]):
                own = batch.slice(a, b - a)
                nats, sizes = char_model.cross_entropies(data, offsets, list(models.values()), fold=True)
                told = _has_letter(data, offsets, own["text"]) & bool(names)
                nats = nats if names else np.zeros((b - a, 1))
                best = nats.argmin(1)
                least = nats.min(1)
                score = 1 / np.exp((least[:, None] - nats) * np.minimum(sizes, _SURE_CHARS)[:, None]).sum(1)
                pred = [names[k] if t else UNKNOWN for k, t in zip(best, told, strict=True)]
                columns = [*(own[c] for c in kept), pa.array(pred, pa.string()), pa.array(np.where(told, score, 0.0)), pa.array(np.where(told, least, 0.0))]
                yield pa.record_batch(columns, names=[*kept, "lang_pred", "score", "nats"])

    more = "lang_pred string, score double, nats double"
    judged = stored(rows.select(*kept, "text").mapInArrow(judge, with_fields(rows, kept, more)), "languages")
    agreed = judged.where(F.col("carried.learned") & (F.col("carried").getField(lang_col) == F.col("lang_pred")))
    bounds = agreed.groupBy("lang_pred").agg(F.percentile_approx("nats", 1 - tolerance, 10_000).alias("most"))
    near = F.col("most").isNull() | (F.col("nats") <= F.col("most"))
    # Read back, the bounds are seen to be few, so the texts of a common language need not meet in one task.
    return judged.join(stored(bounds, "language-bounds"), "lang_pred", "left").withColumn("accepted", near & (F.col("lang_pred") != UNKNOWN))


def identify_languages(
    docs: DataFrame, learn_from: Column | None = None, tolerance: float = 0.001, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """``docs`` without the text, with ``lang_pred``, ``score`` and ``accepted``.

    Models are learned from the texts and languages of the rows that
    ``learn_from`` selects (all by default) and that have both. ``lang_pred`` is
    one of those languages, or ``und`` for a null text or one without letters.
    ``score`` is the winner's share of the likelihood, for at most 50
    characters. A text is not accepted if it is ``und`` or needs more nats per
    character than all but ``tolerance`` of the learned texts of that language.
    Without learned rows every text is ``und``. An input
    column called ``learned`` is lost.
    """
    judged = _judged(docs, learn_from, tolerance, id_col, text_col, lang_col)
    return unpacked(judged, docs.drop("learned"), text_col, None, ["lang_pred", "score", "accepted"])


def keep_known_languages(docs: DataFrame, tolerance: float = 0.001, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` that :func:`identify_languages` accepts, unchanged."""
    rejected = _judged(docs, None, tolerance, id_col, text_col, lang_col).where("not accepted").select(*PLACE).distinct()
    rows = packed(docs, id_col, text_col)
    return unpacked(rows.join(rejected, list(PLACE), "left_anti"), docs, text_col, "text", [])


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; the other third is held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    told = identify_languages(docs.withColumn("held_out", held_out), ~F.col("held_out"))
    return told.select("doc_id", "held_out", "lang_pred", "score", "accepted")
