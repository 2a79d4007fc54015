"""Main text of web pages, by comparing each page with its neighbour on the same host.

Pages of a host are put in order of their URL paths. Each is compared with the one next to
it whose path is more alike: lines that both pages show in the same order (their longest
common subsequence) come from the host's template. Where the markup itself names the
article, sentences do recur between articles, and some template lines, such as adverts, differ
from page to page. So a shared line in it goes only if most pages of the host have it there,
and text outside it stays only if there is more of that than of the article, a mere teaser then.
"""

from __future__ import annotations

import os.path
import re
import zlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsledger.functions.sequence import dense_sequence
from obsledger.llm.scratch import Scratch
from obsledger.llm.text import text_blocks

TEMPLATE, OPEN, ARTICLE = 0, 1, 2
#: Places in an element that only its name marks as template, and articles in there. ``page_lines`` decides on them.
NAMED, INNER = 3, 4

#: Different pages of a host from which on lines that most of them have in their articles are template lines.
HOST_PAGES = 10
#: Pages next to each other that are compared in one task.
BLOCK_PAGES = 1024

#: Elements without content of their own.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements within a line of text. All others begin and end a line.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong "
                   "sub sup time tt u var".split())
#: Elements whose content is never part of an article.
ASIDE = frozenset("head title script style noscript template iframe object svg math canvas audio video nav footer "
                  "aside button select textarea dialog menu".split())
#: Elements that hold the whole page or its text, whatever their class says.
FRAMES = frozenset("html body main article".split())
#: Words in an element's class, id or role that mark it as template.
ASIDE_NAMES = frozenset("ad ads advert advertisement sponsored promo banner cookie cookies consent notice popup modal "
                        "sidebar menu nav navbar navigation breadcrumb breadcrumbs header footer comment comments "
                        "respond share social related newsletter subscribe search login contentinfo complementary".split())


#: Those of them that mark what readers wrote. Each comment may be an article in the markup.
COMMENT_NAMES = frozenset("comment comments respond".split())


class LineParser(HTMLParser):
    """Collects a page's lines of text, each with the kind of place where it stands."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[int, str]] = []
        self._open: list[tuple[str, int]] = [("", OPEN)]
        self._text: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line()
            if tag in ("p", "li") or any(name == "p" for name, _ in self._open[-3:]):
                self._close("li" if tag == "li" else "p", within=8)
        if tag in VOID:
            return
        place = self._open[-1][1]
        names = {n for key, value in attrs if key in ("class", "id", "role") and value
                 for n in re.split(r"[^a-z]+", value.lower())}
        named = tag == "form" or names & ASIDE_NAMES and tag not in FRAMES and tag not in INLINE
        if tag in ASIDE or tag == "header" and place != ARTICLE or names & COMMENT_NAMES and tag not in FRAMES:
            place = TEMPLATE
        elif named:
            place = {OPEN: NAMED, ARTICLE: TEMPLATE, INNER: TEMPLATE}.get(place, place)
        elif place in (OPEN, NAMED) and (tag in ("article", "main") or "main" in names and "role" in dict(attrs)):
            place = ARTICLE if place == OPEN else INNER
        if tag in INLINE and place != self._open[-1][1]:
            self.end_line()
        self._open.append((tag, place))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        self._close(tag, within=len(self._open) - 1)

    def handle_data(self, data: str) -> None:
        self._text.append(data)

    def end_line(self) -> None:
        line = " ".join("".join(self._text).split())
        if line:
            self.lines.append((self._open[-1][1], line))
        self._text.clear()

    def _close(self, tag: str, within: int) -> None:
        """Close the innermost open ``tag`` and all in it, if it is among the last ``within`` elements."""
        for n in range(len(self._open) - 1, max(0, len(self._open) - 1 - within), -1):
            if self._open[n][0] == tag:
                if self._open[n][1] != self._open[n - 1][1]:
                    self.end_line()
                del self._open[n:]
                return
            if tag in ("p", "li") and self._open[n][0] in ("ul", "ol", "table", "article", "div"):
                return


def page_lines(html: str) -> list[tuple[int, str]]:
    """Lines of a page, each in a template part, in open text or in the article.

    Names of elements can mislead: a class like ``header-fixed`` may be on what holds the whole page. So an article
    in such an element is the page's, if there is no other. Where all text is in such elements, it is open text.
    """
    parser = LineParser()
    parser.feed(html)
    parser.close()
    parser.end_line()
    found = {place for place, _ in parser.lines}
    means = {NAMED: TEMPLATE if found & {OPEN, ARTICLE, INNER} else OPEN, INNER: TEMPLATE if ARTICLE in found else ARTICLE}
    return [(means.get(place, place), line) for place, line in parser.lines]


def common_lines(a: list[int], b: list[int]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence of ``a`` and ``b``."""
    places = defaultdict(list)
    for n, line in enumerate(b):
        places[line].append(n)
    ends: list[int] = []  # the least place in b where a common subsequence of each length can end
    last: list[tuple] = []
    for n, line in enumerate(a):
        for place in reversed(places.get(line, ())):
            k = bisect_left(ends, place)
            ends[k:k + 1], last[k:k + 1] = [place], [(n, last[k - 1] if k else None)]
    found, step = set(), last[-1] if last else None
    while step:
        found.add(step[0])
        step = step[1]
    return found


def article_text(lines: list[tuple[int, str]], shared: set[int], usual: set[int]) -> str:
    """All lines outside marked template parts that aren't shared, or of these only the marked article.

    In the article, shared lines stay unless they are ``usual`` on the host. The article is all
    of the text if it is at least as long as the rest.
    """
    kept = [(place, line) for n, (place, line) in enumerate(lines)
            if place == OPEN and n not in shared or place == ARTICLE and not (n in shared and n in usual)]
    size = {kind: sum(len(line) for place, line in kept if place == kind) for kind in (OPEN, ARTICLE)}
    return " ".join(line for place, line in kept if place == ARTICLE or size[OPEN] > size[ARTICLE])


def usual_article_lines(pages: DataFrame) -> DataFrame:
    """host and ``usual``, the marks of lines that most different pages of a host have in their articles."""
    inside = f"array_distinct(filter(marks, (mark, i) -> places[i] = {ARTICLE}))"
    different = pages.selectExpr("host", "xxhash64(marks) AS content", f"{inside} AS inside") \
        .groupBy("host", "content").agg(F.first("inside").alias("inside"))
    total = different.groupBy("host").agg(F.count("*").alias("pages")).filter(F.col("pages") >= HOST_PAGES)
    return different.select("host", F.explode("inside").alias("mark")).groupBy("host", "mark").agg(F.count("*").alias("times")) \
        .filter(F.col("times") > HOST_PAGES // 2).join(total, "host").filter("2 * times > pages") \
        .groupBy("host").agg(F.collect_list("mark").alias("usual"))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text (one space between lines) and n_shared_lines of every page.

    A page without text, a null one among them, has the empty text. Equal pages say nothing
    about a template, so a page isn't compared with its copy. Pages without a host in their
    URL are neighbours of each other. Repeated rows are pages of their own.

    Pages are compared by hashes of their lines. Their texts are moved only once, compressed,
    to where it is known which lines are shared; parsing a page again costs less than keeping it.
    """

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "html"):
            lines = [page_lines(html or "") for html in block.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(block.column(name) for name in ("page_id", "_id", "_hash", "host", "path")),
                 pa.array([[p for p, _ in page] for page in lines], pa.list_(pa.int8())),
                 pa.array([[xxhash.xxh64_intdigest(t) - 2 ** 63 for _, t in page] for page in lines], pa.list_(pa.int64()))],
                names=["page_id", "_id", "_hash", "host", "path", "places", "marks"])

    def compared(block: pa.Table) -> pa.Table:
        """What each page of a block shares with its neighbour. Pages beside the block are only neighbours."""
        rows, out = sorted(block.to_pylist(), key=lambda row: row["n"]), []
        for before, row, after in zip([None, *rows], rows, [*rows[1:], None]):
            if row["n"] // BLOCK_PAGES != row["block"]:
                continue
            others = [(len(os.path.commonprefix([row["path"], other["path"]])), other["marks"])
                      for other in (before, after) if other and other["host"] == row["host"] and other["marks"] != row["marks"]]
            shared = sorted(common_lines(row["marks"], max(others, key=lambda o: o[0])[1])) if others else []
            out.append({**{name: row[name] for name in ("_id", "_hash", "host")}, "shared": shared,
                        "shared_marks": [row["marks"][n] for n in shared]})
        return pa.Table.from_pylist(out, schema=pa.schema([
            ("_id", pa.string()), ("_hash", pa.int64()), ("host", pa.string()), ("shared", pa.list_(pa.int32())),
            ("shared_marks", pa.list_(pa.int64()))]))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "html"):
            lines = [page_lines(html or "") for html in block.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(block.column(name) for name in ("page_id", "url", "_id", "_hash")),
                 pa.array([bytes(p for p, _ in page) for page in lines], pa.binary()),
                 pa.array([zlib.compress("\n".join(t if p != TEMPLATE else "" for p, t in page).encode(), 1) for page in lines], pa.binary())],
                names=["page_id", "url", "_id", "_hash", "places", "lines"])

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for row in batch.select(["places", "lines", "shared", "shared_marks", "usual"]).to_pylist():
                lines = list(zip(row["places"], zlib.decompress(row["lines"]).decode().split("\n")))
                usual = {*row["usual"]}
                texts.append(article_text(lines, {*row["shared"]}, {n for n, mark in zip(row["shared"], row["shared_marks"]) if mark in usual}))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pc.list_value_length(batch.column("shared")).cast(pa.int64())],
                names=["page_id", "url", "text", "n_shared_lines"])

    scratch = Scratch(pages.sparkSession, "page-texts")
    known = pages.selectExpr("CAST(page_id AS LONG) AS page_id", "CAST(url AS STRING) AS url", "html",
                             "coalesce(CAST(page_id AS STRING), '') AS _id",
                             "xxhash64(url IS NULL, url, html IS NULL, html) AS _hash")
    url = F.coalesce("url", F.lit(""))
    placed = known.withColumn("host", F.regexp_extract(url, "^[^:/?#]*://([^/?#]*)", 1)) \
        .withColumn("path", F.regexp_extract(url, "^(?:[^:/?#]*://[^/?#]*)?([^?#]*)", 1))
    marks = scratch.write(placed.select("page_id", "_id", "_hash", "host", "path", "html").mapInArrow(
        marked, "page_id long, _id string, _hash long, host string, path string, places array<tinyint>, marks array<long>"))
    order = [F.col("host"), F.col("path"), F.col("page_id"), F.xxhash64("marks"), F.col("_hash")]
    ordered = dense_sequence(marks.drop("places"), order, F.lit(0), "n")
    blocks = ordered.drop("page_id").withColumn(
        "block", F.explode(F.expr(f"array_distinct(transform(array(n - 1, n, n + 1), k -> k div {BLOCK_PAGES}))")))
    compared_pages = blocks.groupBy("block").applyInArrow(
        compared, "_id string, _hash long, host string, shared array<int>, shared_marks array<long>")
    usual = "coalesce(array_intersect(shared_marks, usual), array())"
    # Copies of a page may have different neighbours, so each has an entry of its own.
    entries = compared_pages.join(usual_article_lines(marks), "host", "left").selectExpr("_id", "_hash", "shared", "shared_marks", f"{usual} AS usual") \
        .groupBy("_id", "_hash").agg(F.collect_list(F.struct(
            "shared", F.expr("CASE WHEN size(usual) > 0 THEN shared_marks ELSE array() END").alias("shared_marks"), "usual")).alias("entries"))
    texts = known.mapInArrow(packed, "page_id long, url string, _id string, _hash long, places binary, lines binary") \
        .groupBy("_id", "_hash").agg(F.first(F.struct("page_id", "url", "places", "lines")).alias("page"))
    return texts.join(entries, ["_id", "_hash"]).select("page.*", F.inline("entries")) \
        .mapInArrow(chosen, "page_id long, url string, text string, n_shared_lines long")
