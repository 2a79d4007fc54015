"""Mixing sources to target weights, to the exact word.

Every document gets a random place in its source, drawn by hashing. The places of a source
are cut into ranges, each range is sorted on its own, and the ranges' word totals are
turned into offsets by a prefix sum over one row per range. A document then knows how many
words of its source come before it, and takes what its source's budget leaves for it. A
source that needs more words than it has is repeated, up to a given number of times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsledger.functions.sequence import dense_sequence
from obsledger.llm.text import WORD

#: Ranges of random places per source: 2 to this power. Only speed depends on it.
RANGE_BITS = 10


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_epochs: int) -> DataFrame:
    """Add ``target``, the words to take from each source, to rows (source, source_size).

    Sources in code point order, null last, weigh ``weights`` in turn. They share the total
    size by weight, but none takes more than ``max_epochs`` times its own size: what is
    above goes to the others by weight, until none is above. Sources without words take none.
    """
    numbered = dense_sequence(sizes, [F.col("source").isNull(), F.col("source")], F.lit(0), "_n")
    shares = numbered.select(
        "source", "source_size", (F.col("source_size") * max_epochs).cast("double").alias("_cap"),
        F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.col("_n") - 1) % len(weights) + 1).cast("int"))
        .alias("_weight")).checkpoint()
    total = shares.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:
        full = F.col("_cap") <= F.lit(level) * F.col("_weight")
        n, taken, weight = shares.agg(F.count_if(full), F.sum(F.when(full, F.col("_cap")).otherwise(0.0)),
                                      F.sum(F.when(full, 0.0).otherwise(F.col("_weight")))).first()
        if n == capped or not weight:
            break
        level, capped = (total - taken) / weight, n
    target = F.least("_cap", F.lit(level) * F.col("_weight"))
    return shares.select("source", "source_size", (target if weight else F.col("_cap")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3,
                keep: list[str] | None = None) -> DataFrame:
    """How many words of each document the mix takes.

    Returns a row per document: ``doc`` (a struct of the columns in ``keep``, else doc_id),
    ``size`` (words), ``source_size``, ``target`` (both of its source) and ``taken``. The
    words taken from a source add up to its target, rounded down. A document is taken whole
    in every full round over its source; in the last round, the document at the budget's end
    gives its first words only.

    A null text has no words, null is a source of its own, and copies count one by one.
    The order is fixed by hashing ids and texts, so reruns agree.
    """
    placed = docs.select(
        F.struct(*(keep or ["doc_id"])).alias("doc"), word_count(F.col("text")).alias("size"), "source",
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source"),
        F.xxhash64("doc_id", "text").alias("_place")).withColumn(
        "_range", F.shiftrightunsigned("_place", 64 - RANGE_BITS))
    ranges = placed.groupBy("_source", "source", "_range").agg(F.sum("size").alias("_words")).checkpoint()
    targets = source_targets(ranges.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, max_epochs)
    before = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    budgets = ranges.withColumn("_before", F.coalesce(F.sum("_words").over(before), F.lit(0))) \
        .join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))) \
        .select("_source", "_range", "_before", "source_size", "target")
    inside = Window.partitionBy("_source", "_range").orderBy("_place", "size") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    budget = F.floor("target")
    rounds = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - rounds * F.col("source_size") - (F.col("_before") + F.col("_upto") - F.col("size"))
    return placed.withColumn("_upto", F.sum("size").over(inside)).join(budgets, ["_source", "_range"]).select(
        "doc", "size", "source_size", "target",
        (rounds * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3) -> DataFrame:
    """The mix itself: the columns of ``docs``, with a row for each time a document is taken.

    A document at its source's budget end appears with its first words, white space kept.
    ``n_chars``, where there is such a column, follows the text.
    """
    mixed = mix_sources(docs, weights, max_epochs, keep=docs.columns).filter("taken > 0")
    times = F.ceil(F.col("taken") / F.col("size")).cast("int")
    each = mixed.withColumn("_time", F.explode(F.sequence(F.lit(1), times)))
    words = F.least("size", F.col("taken") - (F.col("_time") - 1) * F.col("size")).cast("int")
    ends = F.split("doc.text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    text = F.when(words == F.col("size"), F.col("doc.text")).otherwise(F.array_join(F.slice(ends, 1, words), ""))
    out = each.withColumn("_text", text)
    changed = {"text": F.col("_text"), "n_chars": F.length("_text").cast("long")}
    return out.select(*(changed.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns))
