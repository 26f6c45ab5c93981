"""Take the main text out of web pages.

Pages of one host share a pattern of tags (see ``wrappers``). Texts stand in the
pattern's slots, and a slot that holds the same line on every page is no part of
any article. ``article`` and ``main`` elements hint at where the main text is; it
may also stand beside them. Menus, notices, forms and the like never count.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import packed, read_table, stored, unpacked, with_fields
from shoplens.llm.wrappers import TEXT, Slot, fold_repeats, merge, slots_of

#: Comments, elements whose content is no markup, tags (also with odd quotes), text, and a stray "<".
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(script|style|template|textarea|title|svg|iframe|noscript)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-z][a-z0-9:-]*)([^>]*)>|([^<]+|<)""",
    re.IGNORECASE | re.DOTALL,
)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that end where the next of these begins.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
_BESIDE = set("nav header footer aside form button select head dialog menu".split())
#: Names in class, id or role that mark what is not the article, alone or at the end of a longer name ("post-comments").
_BESIDE_NAMES = set(
    "ad ads advert adverts advertisement advertisements sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs sidebar"
    " notice notices cookie cookies consent popup modal newsletter comments replies disqus".split()
)
#: Names that mark it only alone: an article may well have a "section-header" or "related-work".
_BESIDE_ALONE = set("header footer subscribe share social related comment search complementary contentinfo".split())
#: First parts that make a name speak of the page's layout, such as "has-sidebar".
_LAYOUT = set("has with no without".split())
_NAMED = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_HEADING = re.compile("h[1-6]")
_WHOLE = {"html", "body"}
_ARTICLE = {"article", "main"}
#: Patterns of a host that one task merges at a time.
_MERGED_AT_ONCE = 16


def _beside_by_name(element: str, attributes: str) -> bool:
    """Whether an element's class, id or role says that it is not part of the article."""
    for attribute, value in _NAMED.findall(attributes):
        if attribute.lower() == "id" and _HEADING.fullmatch(element):
            # The id of a heading only names its section for links.
            continue
        for name in value.strip("\"'").lower().split():
            parts = re.split("[-_]+", name)
            if name in _BESIDE_NAMES or name in _BESIDE_ALONE or (parts[-1] in _BESIDE_NAMES and parts[0] not in _LAYOUT):
                return True
    return False


def page_texts(source: str) -> tuple[list[str], list[tuple[int, int, str, bool]]]:
    """A page's token stream, and its texts outside menus and the like: token index, block, raw text, inside an article.

    A menu, footer or the like hides all it holds, and so does an element with
    such a name, unless an article stands in it. An article's own header is part
    of it.
    """
    open_: list[tuple[str, bool, bool]] = []  # name, beside the article, inside it
    hidden: list[bool] = []  # for each open element, whether one around it or itself is a menu or the like
    tokens: list[str] = []
    texts: list[tuple[int, int, str, bool]] = []
    block = 0

    def close(depth: int) -> None:
        nonlocal block
        while len(open_) > depth:
            name = open_.pop()[0]
            hidden.pop()
            tokens.append("/" + name)
            block += name not in _INLINE

    for found in _TOKEN.finditer(source):
        text = found[8]
        if text is not None:
            if not tokens or tokens[-1] != TEXT:
                tokens.append(TEXT)
            if not open_ or not open_[-1][1]:
                texts.append((len(tokens) - 1, block, text, bool(open_) and open_[-1][2]))
            continue
        name = (found[3] or found[6] or "").lower()
        if not name:
            continue
        if found[2] or found[5]:
            depth = next((k for k in range(len(open_) - 1, -1, -1) if open_[k][0] == name), -1)
            if depth >= 0:
                close(depth)
            continue
        if name not in _INLINE:
            for k in range(len(open_) - 1, -1, -1):
                if open_[k][0] == "p" or name in _ENDED_BY.get(open_[k][0], ()):
                    close(k)
                    break
                if open_[k][0] not in _INLINE:
                    break
            block += 1
        tokens.append(name)
        if name == "br":
            texts.append((len(tokens) - 1, block, " ", bool(open_) and open_[-1][2]))
        if name not in _VOID:
            beside, inside = (open_[-1][1], open_[-1][2]) if open_ else (False, False)
            by_kind = (hidden[-1] if hidden else False) or (name in _BESIDE and not (name == "header" and inside))
            if name in _ARTICLE:
                beside, inside = by_kind, True
            beside = beside or by_kind or (name not in _WHOLE and _beside_by_name(name, found[4] or found[7] or ""))
            open_.append((name, beside, inside))
            hidden.append(by_kind)
    return tokens, texts


def _blocks(texts: list[tuple[int, int, str, bool]]) -> list[tuple[int, str]]:
    """First token and clean text of each block that has any."""
    out: list[tuple[int, int, list[str]]] = []
    for token, block, text, _ in texts:
        if not out or out[-1][1] != block:
            out.append((token, block, []))
        out[-1][2].append(text)
    # References are decoded once a block is whole, and white space goes after that.
    return [(token, clean) for token, _, parts in out if (clean := " ".join(html.unescape("".join(parts)).split()))]


def _lines(texts: list[tuple[int, int, str, bool]]) -> tuple[list[tuple[int, str]], list[tuple[int, str]]]:
    """The blocks inside articles, and those outside."""
    return _blocks([t for t in texts if t[3]]), _blocks([t for t in texts if not t[3]])


def _key(line: str) -> int:
    return int.from_bytes(hashlib.blake2b(line.encode(), digest_size=8).digest(), "little", signed=True)


def _loose_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's folded token stream, with place and key of every line outside articles."""
    kind = pa.list_(pa.struct({"place": pa.int32(), "line": pa.int64()}))
    for batch in batches:
        streams, lines = [], []
        for source in batch["text"].to_pylist():
            tokens, texts = page_texts(source or "")
            folded = fold_repeats(tokens)
            streams.append(" ".join(folded.tokens))
            lines.append([{"place": folded.places[token], "line": _key(text)} for token, text in _lines(texts)[1]])
        yield pa.record_batch([batch["host"], pa.array(streams, pa.string()), pa.array(lines, kind)], names=["host", "stream", "lines"])


def _written(pattern: list[Slot]) -> str:
    return " ".join(s.token + "?" * s.optional for s in pattern)


def _parsed(pattern: str) -> list[Slot]:
    return [Slot(t.removesuffix("?"), t.endswith("?")) for t in pattern.split(" ")]


def _host_patterns(streams: DataFrame) -> DataFrame:
    """One pattern for each host (columns ``host``, ``pattern``), from all of its distinct streams.

    A few are merged in each task, then a few of the results, until one is left.
    So no task ever holds all streams of a large host.
    """

    def merged(key: tuple, rows: pa.Table) -> pa.Table:
        pattern = reduce(merge, map(_parsed, sorted(rows["pattern"].to_pylist())))
        return pa.table({"host": [key[0].as_py()], "pattern": [_written(pattern)]})

    patterns = streams.select("host", F.col("stream").alias("pattern"))
    while True:
        sizes = patterns.groupBy("host").agg(F.count(F.lit(1)).alias("patterns"))
        most = sizes.agg(F.max("patterns")).first()[0] or 0
        if most <= 1:
            return patterns
        group = F.pmod(F.xxhash64("pattern"), F.ceil(F.col("patterns") / _MERGED_AT_ONCE))
        grouped = patterns.join(sizes, "host").withColumn("group", group)
        patterns = stored(grouped.groupBy("host", "group").applyInArrow(merged, "host string, pattern string"), "page-patterns").distinct()


def _fixed_lines(rows: DataFrame) -> DataFrame:
    """For each host the keys of lines that fill the same slot of its pattern on every page (``host``, ``fixed``)."""
    read = rows.select("host", "text").mapInArrow(_loose_lines, "host string, stream string, lines array<struct<place: int, line: bigint>>")
    # Copies of a page say nothing new about what its host repeats.
    read = stored(read.groupBy("host", "stream", "lines").agg(F.count(F.lit(1)).alias("pages")), "page-lines")
    streams = read.select("host", "stream").distinct()

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            taken = [slots_of(_parsed(pattern), stream.split(" ")) for stream, pattern in zip(batch["stream"].to_pylist(), batch["pattern"].to_pylist(), strict=True)]
            yield pa.record_batch([batch["host"], batch["stream"], pa.array(taken, pa.list_(pa.int32()))], names=["host", "stream", "slots"])

    slots = streams.join(_host_patterns(streams), "host").mapInArrow(match, "host string, stream string, slots array<int>")
    placed = read.where(F.size("lines") > 0).join(slots, ["host", "stream"]).select("host", "slots", F.xxhash64("stream", "lines").alias("page"), F.inline("lines"))
    placed = placed.select("host", F.element_at("slots", F.col("place") + 1).alias("slot"), "line", "page")
    seen = placed.groupBy("host", "slot").agg(F.min("line").alias("line"), F.max("line").alias("other"), F.min("page").alias("page"), F.max("page").alias("another"))
    fixed = seen.where("slot >= 0 AND line = other AND page <> another")
    return stored(fixed.groupBy("host").agg(F.collect_set("line").alias("fixed")), "fixed-lines")


def _main_text(source: str, fixed: set[int]) -> str:
    inside, outside = _lines(page_texts(source)[1])
    inside, outside = [t for _, t in inside], [t for _, t in outside if _key(t) not in fixed]
    return "\n".join(inside if sum(map(len, inside)) >= sum(map(len, outside)) else outside)


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", url_col: str = "url") -> DataFrame:
    """``pages`` with the markup replaced by a column ``main_text``.

    Blocks keep the page's order and are joined by one newline; white space
    inside them is one space, and character references are decoded. Null or
    empty markup and pages without an article give an empty text. The pages of a
    host share a pattern. Outside ``article`` and ``main`` elements, a line goes if
    its slot of the pattern holds the same line on every page of the host. What is
    left there counts if it is longer than the text in those elements, which is
    then only a teaser. Pages without a url form one host.
    """
    rows = packed(pages, id_col, html_col)
    host = F.lower(F.regexp_extract(F.coalesce(F.col("carried").getField(url_col).cast("string"), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    rows = rows.select("carried", host.alias("host"), "text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_main_text(source or "", set(fixed or ())) for source, fixed in zip(batch["text"].to_pylist(), batch["fixed"].to_pylist(), strict=True)]
            yield pa.record_batch([batch["carried"], pa.array(texts, pa.string())], names=["carried", "main_text"])

    told = rows.join(_fixed_lines(rows), "host", "left").select("carried", "text", "fixed").mapInArrow(extract, with_fields(rows, ["carried"], "main_text string"))
    return unpacked(told, pages, html_col, None, ["main_text"])


def page_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    told = extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return told.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("bigint").alias("n_chars"))
