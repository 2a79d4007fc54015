"""How far each source's choice of words differs from the other sources of its language.

Every text is cut into terms by a translate table: one pass over its bytes lowers the letters
and blanks whatever separates terms, ``split`` and a ``Counter`` give the text's frequencies.
Only counts of terms that occur are ever held. Where a term is missing from a source it has
that source's smallest share, so absent terms are summed by number, not one by one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsledger.llm.text import text_blocks

#: Letters and all bytes beyond ASCII stay, A-Z lowered. Any other byte parts terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))

#: Bytes of a text split at once. Of a longer text, only the counts are held.
SPLIT_BYTES = 1 << 20

#: Shares are whole numbers of this part, so all sums are exact.
SHARES = 1_000_000_000


def term_counts(text: bytes) -> Counter[bytes]:
    """How often each term occurs in a text."""
    text = text.translate(TERM_BYTES)
    counts: Counter[bytes] = Counter()
    start = 0
    while start < len(text):
        end = text.find(b" ", start + SPLIT_BYTES)
        end = len(text) if end < 0 else end
        counts.update(text[start:end].split())
        start = end
    return counts


def count_terms(docs: DataFrame) -> DataFrame:
    """lang, source, term, ``n`` (occurrences) and ``docs`` (documents that hold the term).

    Each group of language and source also has a row for the empty term with zeros, so groups without terms are kept.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", 4 * SPLIT_BYTES):
            found = [term_counts(text) for text in block.column("text").cast(pa.binary()).to_pylist()]
            rows = pa.array([n for n, terms in enumerate(found) for _ in range(len(terms) + 1)], pa.int32())
            counts = pa.table({
                "lang": block.column("lang").take(rows), "source": block.column("source").take(rows),
                "term": pa.array([term for terms in found for term in (b"", *terms)], pa.binary()).cast(pa.string()),
                "n": pa.array([n for terms in found for n in (0, *terms.values())], pa.int64()),
                "docs": pa.array([int(k > 0) for terms in found for k in range(len(terms) + 1)], pa.int64()),
            }).group_by(["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
            yield from counts.rename_columns(["lang", "source", "term", "n", "docs"]).to_batches()

    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    return texts.mapInArrow(count, "lang string, source string, term string, n long, docs long") \
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: str, total: str) -> str:
    """A term's share with one occurrence added to each kept term; never zero."""
    return f"1 + CAST({count} + 1 AS DECIMAL(20,0)) * {SHARES} DIV greatest({total} + terms, 1)"


def _distance(p: str, q: str) -> str:
    return f"({p} - {q}) * ({p} - {q}) DIV {q}"


def audit_sources(docs: DataFrame, least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare every source with the others of its language, and with the language as a whole.

    A language's kept terms are those in at least ``least_docs`` of its documents. Returns
    lang, source, part, item, value, rank. In part ``pair`` the item is another source and the
    value its distance, a chi-square sum over all kept terms, most distant first. In part
    ``term`` the items are the ``top_terms`` kept terms that the source uses most above the
    language's share.

    Null texts, languages and sources count as empty strings. Copies of a row count each. A
    language without kept terms has distances of 0 and no terms; an empty table gives no rows.
    """
    # A term's rows are one for each source. The checkpoint holds kept terms, and the empty ones that stand for groups.
    everywhere = Window.partitionBy("lang", "term")
    counts = count_terms(docs).select(
        "lang", "source", "term", "n", F.sum("n").over(everywhere).alias("lang_n"), F.sum("docs").over(everywhere).alias("docs")) \
        .filter(f"docs >= {least_docs} OR term = ''").drop("docs").checkpoint()
    found = counts.filter("term <> ''")
    langs = found.groupBy("lang", "term").agg(F.first("lang_n").alias("lang_n")) \
        .groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    sums = found.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("present"))
    groups = counts.filter("term = ''").select("lang", "source").join(langs, "lang", "left") \
        .join(sums, ["lang", "source"], "left").na.fill(0, ["terms", "lang_total", "total", "present"]) \
        .selectExpr("*", f"{_share('0', 'total')} AS absent").checkpoint()
    found = found.join(groups, ["lang", "source"]).selectExpr(
        "lang", "source", "term", f"{_share('n', 'total')} AS p", "absent", f"{_share('lang_n', 'lang_total')} AS q")
    return _pairs(found, groups).unionByName(_terms(found, top_terms))


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def _terms(found: DataFrame, top: int) -> DataFrame:
    above = found.filter("p > q").selectExpr("lang", "source", "term AS item", f"{_distance('p', 'q')} AS value")
    return _ranked(above, "term").filter(F.col("rank") <= top)


def _pairs(found: DataFrame, groups: DataFrame) -> DataFrame:
    """Distances between all sources of a language.

    Each kept term adds its distance. The sum starts as if no source had any term, then
    terms of one source are added by their distinct shares, and terms of both are set right.
    """
    other = groups.selectExpr("lang", "source AS item", "absent AS other_absent", "present AS other_present")
    pairs = groups.join(other, "lang").filter("source <> item")
    neither = pairs.selectExpr(
        "lang", "source", "item",
        f"(terms - present - other_present) * ({_distance('absent', 'other_absent')}) AS value")
    shares = found.groupBy("lang", "source", "p").agg(F.count("*").alias("n"))
    one = shares.join(pairs, ["lang", "source"]) \
        .selectExpr("lang", "source", "item", f"n * ({_distance('p', 'other_absent')}) AS value")
    second = shares.withColumnRenamed("source", "item").join(pairs, ["lang", "item"]) \
        .selectExpr("lang", "source", "item", f"n * ({_distance('absent', 'p')}) AS value")
    theirs = found.selectExpr("lang", "term", "source AS item", "p AS q", "absent AS other_absent")
    both = found.drop("q").join(theirs, ["lang", "term"]).filter("source <> item").selectExpr(
        "lang", "source", "item", f"{_distance('p', 'q')} - {_distance('p', 'other_absent')}"
        f" - {_distance('absent', 'q')} + {_distance('absent', 'other_absent')} AS value")
    summed = neither.union(one).union(second).union(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return _ranked(summed, "pair")
