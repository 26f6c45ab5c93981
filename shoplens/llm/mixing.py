"""Mix sources in given proportions by a low-discrepancy schedule.

Every source's documents are shuffled and laid end to end, and that stream of
words is cut into blocks of equal length. Slot i of the mix takes its source
from the i-th van der Corput point, looked up in the cumulative shares, so each
stretch of the mix, however short, has the sources near their shares. The n-th
slot of a source holds that source's n-th block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm import textbytes as tb
from shoplens.llm.tables import PLACE, packed, read_table, stored, unpacked, with_fields

#: A source, with null told apart from the empty name.
_SOURCE = ["origin", "unnamed"]
#: Long running sums are taken within this many bands and then across them.
_BANDS = 1024
_CELLS = 4096
_POINT_BITS = 48


def _running(df: DataFrame, band: Column, order: list, value: Column, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows before this one in its source, by band, then ``order``."""
    df = df.withColumns({"band": band, "value": value})
    before = Window.partitionBy(*_SOURCE).orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = df.groupBy(*_SOURCE, "band").agg(F.sum("value").alias("in_band")).withColumn("ahead", F.coalesce(F.sum("in_band").over(before), F.lit(0)))
    within = Window.partitionBy(*_SOURCE, "band").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = df.join(bands.drop("in_band"), [*_SOURCE, "band"]).withColumn(name, F.col("ahead") + F.coalesce(F.sum("value").over(within), F.lit(0)))
    return summed.drop("band", "value", "ahead")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Adds ``target`` to a table of sources and their ``source_size``.

    The sources together get ``share`` times all sizes, by weight. The weights
    repeat over the sources in code-point order, null last. No target exceeds
    ``most`` times its source's size; what is over goes to the others by weight.
    Works on one row per source.
    """
    n = len(weights)
    place = F.row_number().over(Window.orderBy("unnamed", "origin"))
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place - 1) % n + 1))
    weighed = weighed.withColumns({"bound": F.col("source_size") * most, "fills_at": F.col("source_size") * most / F.col("weight")})
    # Sources fill up in the order of fills_at; the level is what one unit of weight gets once the earlier ones are full.
    filling = Window.orderBy("fills_at", "unnamed", "origin")
    total = F.sum("source_size").over(Window.partitionBy()) * share
    full = F.coalesce(F.sum("bound").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (total - full) / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("level", level)
    # Levels after the first that some source doesn't fill at are too low.
    reached = F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(Window.partitionBy())
    levels = levels.withColumn("reached", reached)
    return levels.select(*sizes.columns, F.coalesce(F.least("bound", F.col("reached") * F.col("weight")), F.col("bound")).alias("target"))


def _schedule(sources: DataFrame, slots: int, block: int) -> DataFrame:
    """One row per slot of the mix: its source, the block it takes and how many of the block's words."""
    across = Window.orderBy("unnamed", "origin").rowsBetween(Window.unboundedPreceding, 0)
    upper = F.sum("slots").over(across) / F.lit(float(slots))
    ranges = sources.withColumn("upper", upper).withColumn("lower", F.col("upper") - F.col("slots") / F.lit(float(slots)))
    cells = ranges.withColumn("cell", F.explode(F.sequence(F.floor(F.col("lower") * _CELLS), F.floor(F.col("upper") * _CELLS))))
    reversed_bits = F.reverse(F.lpad(F.bin("slot"), _POINT_BITS, "0"))
    points = sources.sparkSession.range(slots).withColumnRenamed("id", "slot")
    points = points.withColumn("point", F.conv(reversed_bits, 2, 10).cast("double") / float(1 << _POINT_BITS))
    drawn = points.withColumn("cell", F.floor(F.col("point") * _CELLS)).join(cells.select(*_SOURCE, "lower", "upper", "cell"), "cell")
    drawn = drawn.where((F.col("lower") <= F.col("point")) & (F.col("point") < F.col("upper"))).select(*_SOURCE, "slot")
    ranked = _running(drawn, F.floor(F.col("slot") * _BANDS / F.lit(slots)), ["slot"], F.lit(1), "turn")
    drawn_counts = drawn.groupBy(*_SOURCE).agg(F.count(F.lit(1)).alias("drawn"))
    # Points meet the shares up to a few slots; sources left short get theirs at the end.
    short = sources.join(drawn_counts, _SOURCE, "left").withColumn("drawn", F.coalesce("drawn", F.lit(0))).where("drawn < slots")
    late = short.select(*_SOURCE, F.explode(F.sequence("drawn", F.col("slots") - 1)).alias("turn")).withColumn("slot", F.lit(slots) + F.col("turn"))
    turns = ranked.unionByName(late).join(sources, _SOURCE).where("turn < slots")
    turns = turns.withColumn("blocks", F.ceil(F.col("source_size") / block)).withColumn("block", F.col("turn") % F.col("blocks"))
    earlier_passes = F.floor(F.col("turn") / F.col("blocks")) * F.col("source_size")
    words = F.least(F.lit(block), F.col("source_size") - F.col("block") * block, F.col("wanted") - earlier_passes - F.col("block") * block)
    return turns.select(*_SOURCE, "slot", "block", words.alias("words"))


def mix_sources(
    docs: DataFrame,
    weights: list[float],
    share: float = 1.5,
    most: float = 2.0,
    longest_block: int = 1024,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    keep_text: bool = False,
) -> DataFrame:
    """How many words the mix takes from each document, and when it first comes up.

    A document's size is its number of words (runs without white space; null
    has none). :func:`source_targets` says how the targets follow from
    ``weights``, ``share`` and ``most``. Blocks have a millionth of all words,
    between 1 and ``longest_block``. Returns the input's columns, without the text unless ``keep_text`` is set, then
    ``size``, ``source_size``, ``target``, ``taken`` (repeats counted) and
    ``first_slot`` (null if nothing is taken). Documents without a source form
    one of their own. The same input and seed give the same mix.
    """
    kept = [*PLACE, "carried"]
    source = texts = packed(docs, id_col, text_col)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [np.diff(tb.find_words(data, offsets, tb.NOT_SPACE)[2]) for _, _, data, offsets in tb.sliced_texts(batch["text"])]
            yield pa.record_batch([*(batch[c] for c in kept), pa.array(np.concatenate([np.zeros(0, np.int64), *sizes]))], names=[*kept, "size"])

    source = source.select(*PLACE, "carried", "text").mapInArrow(counted, with_fields(source, kept, "size bigint"))
    name = F.col("carried").getField(source_col).cast("string")
    sized = source.select(
        *kept,
        F.coalesce(name, F.lit("")).alias("origin"),
        name.isNull().alias("unnamed"),
        "size",
        F.xxhash64(F.lit(seed), "place_id", "place_text").alias("order"),
    )
    sized = _running(sized, F.pmod("order", F.lit(_BANDS)), ["order", *PLACE], F.col("size"), "start")
    laid = stored(sized.drop("order", *([] if keep_text else PLACE)), "laid-out-sources")
    sizes = laid.groupBy(*_SOURCE).agg(F.sum("size").alias("source_size"))
    total = sizes.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    block = max(1, min(longest_block, total >> 20))
    sources = source_targets(sizes, weights, share, most).withColumn("wanted", F.round("target").cast("bigint"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("wanted") / F.col("source_size"))).otherwise(0)
    rest = F.col("wanted") - whole * F.col("source_size")
    sources = sources.withColumn("slots", whole * F.ceil(F.col("source_size") / block) + F.ceil(rest / block))
    sources = stored(sources, "source-targets")
    slots = sources.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]

    schedule = _schedule(sources.where("slots > 0"), max(slots, 1), block)
    last = F.col("start") + F.col("size") - 1
    pieces = laid.where("size > 0").select(*_SOURCE, "start", "size", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor(last / block))).alias("block"))
    begins = F.col("block") * block
    overlap = F.least(F.col("start") + F.col("size"), begins + F.col("words")) - F.greatest("start", begins)
    taken = (
        pieces.join(schedule, [*_SOURCE, "block"])
        .withColumn("overlap", overlap)
        .where("overlap > 0")
        .groupBy(*_SOURCE, "start")
        .agg(F.sum("overlap").alias("taken"), F.min("slot").alias("first_slot"))
    )
    # A document of some size is told by its source and start.
    taken = taken.withColumnRenamed("start", "place")
    placed = laid.withColumn("place", F.when(F.col("size") > 0, F.col("start")))
    mixed = placed.join(taken, [*_SOURCE, "place"], "left").withColumn("taken", F.coalesce("taken", F.lit(0)))
    mixed = mixed.join(sources.select(*_SOURCE, "source_size", "target"), _SOURCE)
    if keep_text:
        # Texts move once, at the end. Rows that share id and text need one copy of it.
        earlier = F.lag(F.lit(1)).over(Window.partitionBy(*PLACE).orderBy("place_id"))
        single = texts.select(*PLACE, "text", earlier.alias("again")).where("again IS NULL").drop("again")
        mixed = mixed.join(single, list(PLACE))
    return unpacked(mixed, docs, text_col, "text" if keep_text else None, ["size", "source_size", "target", "taken", "first_slot"])


def source_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all documents takes, sources weighing 5, 2 and 1 in turn."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return mix_sources(docs, [5, 2, 1]).select("doc_id", "size", "source_size", "target", "taken", "first_slot")
