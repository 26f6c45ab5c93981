"""Find credentials in texts: known forms, and strings too random to be language.

Three patterns find assigned passwords and tokens, access key ids and long hex
strings. A battery of randomness tests then looks at every other long run of
letters and digits. Its alphabet is inferred from its characters; symbol counts
(chi-squared), runs above and below the alphabet's middle, and the correlation
of neighbours must all be as chance would have them.

Short ordinary strings can look random too. Each string therefore gets the
probability that an ordinary one of its length repeats its characters so seldom
and changes between capitals, small letters and digits so often. The
Benjamini-Hochberg procedure over all strings of the corpus turns these into a
limit that keeps the share of false findings low.

Everything runs in Spark's own expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import packed, read_table, stored, unpacked

#: The known forms in the order that breaks ties, with the least length of what counts.
ASSIGNED = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FORMS = {"assign": (ASSIGNED, 6), "access": ("AKIA[A-Z0-9]+", 20), "hex": ("[0-9a-f]+", 24)}
KINDS = [*FORMS, "random"]

#: Alphabets a random string may be written in, narrowest first.
ENCODINGS = {
    "^[0-9a-f]+$": "0123456789abcdef",
    "^[0-9A-F]+$": "0123456789ABCDEF",
    "^[A-Z2-7]+$": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "^[0-9a-z]+$": "0123456789abcdefghijklmnopqrstuvwxyz",
    "^[0-9A-Z]+$": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "^[0-9A-Za-z]+$": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/",
}

#: Two characters of ordinary text are equal this often, and three this often.
PAIR_REPEATS, TRIPLE_REPEATS = 0.065, 0.0058
#: Neighbours in ordinary names and addresses differ in kind (capital, small letter, digit, sign) this often.
KIND_CHANGES = 0.15
#: Standard deviations within which each randomness test must stay: all three hold for 999 random strings of 1,000.
USUAL = 3.6
#: Limits on a finding's probability are told apart in steps of this many natural logarithms.
_STEP = 0.1
_BLOCK = 512


def _running_totals(lengths: Column) -> Column:
    """Totals of an array up to each element, added up in blocks so that long arrays don't take quadratic time."""

    def totals(values: Column) -> Column:
        return F.aggregate(values, F.array().cast("array<bigint>"), lambda out, x: F.array_append(out, F.coalesce(F.try_element_at(out, F.lit(-1)), F.lit(0)) + x))

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / _BLOCK).cast("int")), lambda i: totals(F.slice(lengths, i * _BLOCK + 1, _BLOCK)))
    whole = F.transform(F.array(blocks), lambda b: F.struct(b.alias("own"), totals(F.transform(b, lambda x: F.element_at(x, -1))).alias("before")))[0]
    return F.flatten(
        F.transform(F.array(whole), lambda w: F.flatten(F.transform(w["own"], lambda own, i: F.transform(own, lambda x: x + F.when(i > 0, w["before"][F.greatest(i - 1, F.lit(0))]).otherwise(0)))))
    )


def _matches(df: DataFrame, name: str, pattern: str) -> DataFrame:
    """``df`` with an array ``name`` of (start, end, found) for every match of ``pattern`` in ``text``, in code points."""
    df = df.withColumn("found", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    # What lies between the matches tells where they are.
    gaps = F.split("text", pattern, -1)
    ends = _running_totals(F.zip_with(F.slice(gaps, 1, F.size("found")), "found", lambda gap, x: (F.length(gap) + F.length(x)).cast("bigint")))
    spans = F.zip_with(ends, "found", lambda end, x: F.struct((end - F.length(x)).alias("start"), end.alias("end"), x.alias("found")))
    return df.withColumn(name, F.when(F.size("found") > 0, spans).otherwise(F.array().cast("array<struct<start: bigint, end: bigint, found: string>>"))).drop("found")


def _upper_tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds ``z``, within 0.3 percent of itself (Börjesson and Sundberg)."""
    a = F.abs(z)
    tail = F.exp(-a * a / 2) / (math.sqrt(2 * math.pi) * (0.656 * a + 0.344 * F.sqrt(a * a + 5.334)))
    return F.when(z >= 0, tail).otherwise(1 - tail)


def _judged(strings: Column) -> Column:
    """For each (start, end, found): start, end and the probability ``chance`` of an ordinary string being so varied.

    Strings that fail a randomness test have a ``chance`` of 1.
    """

    def read(x: Column) -> Column:
        text = F.translate(x["found"], "-_", "+/")
        alphabet = F.lit(ENCODINGS[""])
        for pattern, symbols in reversed([e for e in ENCODINGS.items() if e[0]]):
            alphabet = F.when(text.rlike(pattern), F.lit(symbols)).otherwise(alphabet)
        return F.struct(x["start"].alias("start"), x["end"].alias("end"), text.alias("text"), alphabet.alias("alphabet"), F.length(text).cast("double").alias("n"))

    def measure(x: Column) -> Column:
        codes = F.transform(F.split(x["text"], ""), lambda c: F.instr(x["alphabet"], c) - 1)
        squares = F.aggregate(F.split(x["alphabet"], ""), F.lit(0.0), lambda total, c: total + F.pow(x["n"] - F.length(F.replace(x["text"], c, F.lit(""))), F.lit(2.0)))
        kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(x["text"], "[A-Z]+", "A"), "[a-z]+", "a"), "[0-9]+", "0"), "[+/]+", "+")
        return F.struct(
            *(x[c].alias(c) for c in ("start", "end", "n")),
            F.length(x["alphabet"]).cast("double").alias("k"),
            codes.alias("codes"),
            squares.alias("squares"),
            (F.length(kinds) - 1).alias("changes"),
        )

    def count(x: Column) -> Column:
        middle = (x["k"] - 1) / 2
        # Neighbours are paired by zipping the codes with themselves, moved on by one.
        pairs = F.zip_with(F.slice(x["codes"], F.lit(1), F.size(x["codes"]) - 1), F.slice(x["codes"], F.lit(2), F.size(x["codes"]) - 1), lambda a, b: F.struct((a - middle).alias("a"), (b - middle).alias("b")))
        return F.struct(
            *(x[c].alias(c) for c in ("start", "end", "n", "k", "squares", "changes")),
            F.size(F.filter(x["codes"], lambda c: c > middle)).cast("double").alias("high"),
            F.aggregate(pairs, F.lit(0.0), lambda total, p: total + F.when((p["a"] > 0) != (p["b"] > 0), 1.0).otherwise(0.0)).alias("turns"),
            F.aggregate(pairs, F.lit(0.0), lambda total, p: total + p["a"] * p["b"]).alias("products"),
        )

    def judge(x: Column) -> Column:
        n, k, high = x["n"], x["k"], x["high"]
        uniform = (k * x["squares"] / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        mixed = 2 * high * (n - high)
        spread = mixed * (mixed - n) / (n * n * (n - 1))
        runs = F.when(spread > 0, (x["turns"] - mixed / n) / F.sqrt(spread)).otherwise(math.inf)
        serial = x["products"] / ((k * k - 1) / 12 * F.sqrt(n - 1))
        usual = F.greatest(F.abs(uniform), F.abs(runs), F.abs(serial)) <= USUAL
        pairs = n * (n - 1)
        repeats = (x["squares"] - n) / pairs
        noise = F.sqrt(4 * (n - 2) * (TRIPLE_REPEATS - PAIR_REPEATS**2) / pairs + 2 * (PAIR_REPEATS - PAIR_REPEATS**2) / pairs)
        changes = (x["changes"] - KIND_CHANGES * (n - 1)) / F.sqrt((n - 1) * KIND_CHANGES * (1 - KIND_CHANGES))
        unlike = ((PAIR_REPEATS - repeats) / noise + changes) / math.sqrt(2)
        return F.struct(x["start"].alias("start"), x["end"].alias("end"), F.when(usual, _upper_tail(unlike)).otherwise(1.0).alias("chance"))

    for step in (read, measure, count, judge):
        strings = F.transform(strings, step)
    return strings


def _limit(found: DataFrame, false_share: float) -> float:
    """The largest ``chance`` at which at most ``false_share`` of the strings below it are expected to be ordinary."""
    steps = found.select(F.explode("strings.chance").alias("chance")).groupBy(F.floor(-F.log(F.greatest("chance", F.lit(1e-300))) / _STEP).alias("step")).count()
    # At most 6,909 steps, whatever the corpus holds.
    below = steps.select("step", F.sum("count").over(Window.orderBy(F.desc("step"))).alias("below"), F.sum("count").over(Window.partitionBy(F.lit(0))).alias("all"))
    chance = F.exp(-F.col("step") * _STEP)
    return below.where(chance * F.col("all") <= false_share * F.col("below")).agg(F.max(chance)).first()[0] or 0.0


def _long_enough(kind: str) -> Column:
    """The matches of one form whose secret has the form's least length, as (start, order, end)."""

    def secret(x: Column) -> Column:
        return F.regexp_extract(x["found"], ASSIGNED, 2) if kind == "assign" else x["found"]

    kept = F.filter(kind, lambda x: F.length(secret(x)) >= FORMS[kind][1])
    return F.transform(kept, lambda x: F.struct(x["start"].alias("start"), F.lit(KINDS.index(kind)).alias("order"), x["end"].alias("end")))


def find_secrets(docs: DataFrame, shortest: int = 20, false_share: float = 0.01, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with ``secrets``: (start, end, kind) of each finding, in code points, end exclusive.

    Kinds are ``assign`` (a password, secret, token or key set to six characters
    or more), ``access`` (an access key id), ``hex`` (24 or more hex digits) and
    ``random``: a run of at least ``shortest`` letters, digits and ``+/_-`` that
    is random by all tests and touches no other finding. At most ``false_share``
    of the random strings are expected to be ordinary ones. Findings are in
    order of start, then kind as listed here. A null or empty text has none;
    every row of the input comes back, repeated ones too.
    """
    found = packed(docs, id_col, text_col).select("carried", F.coalesce("text", F.lit("")).alias("text"))
    for kind, (pattern, _) in FORMS.items():
        # Shorter runs of these two can't hold a long enough one, so they need not be listed.
        found = _matches(found, kind, {"access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}.get(kind, pattern))
    found = _matches(found, "strings", f"[A-Za-z0-9+/_-]{{{shortest},}}")
    known = [_long_enough(kind) for kind in FORMS]
    found = found.select("carried", F.array_sort(F.concat(*known)).alias("known"), "strings")
    apart = F.filter("strings", lambda s: s["found"].rlike("[0-9]") & s["found"].rlike("[A-Za-z]") & ~F.exists("known", lambda x: (x["start"] < s["end"]) & (s["start"] < x["end"])))
    found = stored(found.select("carried", "known", _judged(apart).alias("strings")), "secrets")
    limit = _limit(found, false_share)
    random = F.transform(F.filter("strings", lambda x: x["chance"] <= limit), lambda x: F.struct(x["start"].alias("start"), F.lit(len(FORMS)).alias("order"), x["end"].alias("end")))
    named = F.transform(F.array_sort(F.concat("known", random)), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), F.array(*map(F.lit, KINDS))[x["order"]].alias("kind")))
    return unpacked(found.withColumn("secrets", named), docs, text_col, None, ["secrets"])


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of each known form, a digest of those, and all findings as text."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))

    def listed(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    known = F.filter("secrets", lambda x: x["kind"] != "random")
    return found.select(
        "doc_id",
        *map(number, FORMS),
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
