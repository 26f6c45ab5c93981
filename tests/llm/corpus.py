"""Small text tables for the tests; every text is made up here."""

import hashlib
import random

from pyspark.sql import types as T

SPACES = " \t\n\x0b\x0c\r"


def words(text):
    """Runs without white space."""
    out, word = [], ""
    for c in text or "":
        if c in SPACES:
            out += [word] if word else []
            word = ""
        else:
            word += c
    return out + ([word] if word else [])


def fold(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def digest(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def texts(seed=0, n=60):
    """Random texts with copies, edited copies, shared passages and lines, odd characters, nulls and empty ones."""
    rng = random.Random(seed)
    vocabulary = ["ab", "Cd", "été", "größe", "x", "the", "of", "日本", "9", "a,b", "end.", "😀"] + [f"w{i}" for i in range(150)]
    passages = [" ".join(rng.choices(vocabulary, k=rng.randint(8, 70))) for _ in range(6)]
    lines = ["Menu | Home", "  menu | home\t", "All rights reserved", "", "é"]
    out = []
    for _ in range(n):
        kind = rng.random()
        if kind < 0.1:
            out.append(rng.choice([None, "", " ", "\n\n", "one", "one two"]))
        elif kind < 0.25 and out:
            out.append(rng.choice(out))
        elif kind < 0.45 and [x for x in out if x]:
            parts = rng.choice([x for x in out if x]).split(" ")
            for _ in range(rng.randint(1, 3)):
                parts[rng.randrange(len(parts))] = rng.choice(vocabulary)
            out.append(" ".join(parts))
        else:
            parts = rng.choices(vocabulary, k=rng.randint(1, 160))
            for _ in range(rng.randint(0, 2)):
                parts.insert(rng.randrange(len(parts)), rng.choice(passages))
            for _ in range(rng.randint(0, 4)):
                parts.insert(rng.randrange(len(parts)), "\n" + rng.choice(lines) + "\n")
            out.append(rng.choice([" ", "  "]).join(parts))
    return out


def table(spark, values, **more):
    """A table (doc_id, text, lang, source) plus further string columns, over a few partitions."""
    columns = ["doc_id bigint", "text string", "lang string", "source string", *(f"{name} string" for name in more)]
    rows = [(i, t, ["en", "fr", None][i % 3], [f"s{i % 4}", None][i % 9 == 0], *(str(v) for v in more.values())) for i, t in enumerate(values)]
    return spark.createDataFrame(rows, T.StructType.fromDDL(", ".join(columns))).repartition(5)
