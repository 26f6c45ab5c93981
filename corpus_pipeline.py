"""Turn a folder of raw documents into a training mix, stage by stage.

Each stage takes the documents that the one before kept, and its result is
stored before the next begins, so a lost executor never repeats a finished
stage. The last stage says how often the mix takes each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.decontaminate import benchmark_hits
from shoplens.llm.jaccard_join import keep_one_of_each
from shoplens.llm.language_id import keep_known_languages
from shoplens.llm.line_dedup import drop_shared_lines
from shoplens.llm.mixing import mix_sources
from shoplens.llm.tables import read_table, stored


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without letters and unlike any of them go."""
    return keep_known_languages(docs)


def without_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of a line that ten or more documents share only the first stays; a document left with nothing else goes."""
    cleaned = drop_shared_lines(docs, min_docs=10, keep_first=True)
    return cleaned.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 percent of its five-word shingles."""
    return keep_one_of_each(docs, shingle=5, percent=80)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold ten consecutive words of a benchmark item go."""
    return benchmark_hits(docs, read_table(spark, folder, "benchmark"), keep_text=True).where("n_hit = 0").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """How many words of each document the mix takes, sources weighing 5, 2 and 1 in turn; documents it never takes go."""
    return mix_sources(docs, [5, 2, 1], keep_text=True).where("taken > 0")


STAGES = [
    ("language", known_languages),
    ("shared lines", without_shared_lines),
    ("near copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("mix", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
