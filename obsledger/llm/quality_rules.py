"""Rule-based quality filter: a table of thresholds compiled into one projection.

Each measure is a Spark expression over one document, so filtering is a scan without
shuffles or user functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsledger.llm.text import WORD

#: Common words of English, French, Spanish and German.
STOP_WORDS = ("the of and to in is that it was for on are with as be at this have from or by "
              "le la les de des du et un une est que qui dans pour pas sur au avec par en "
              "el los las del y una es por con para se no al lo como "
              "der die das und den von zu mit sich ist nicht ein eine als auch auf für im").split()

#: Measure, comparison, bound: a document that matches any line is rejected.
THRESHOLDS = (
    ("mean_word_chars", "<", 2.0),
    ("mean_word_chars", ">", 25.0),
    ("symbol_ratio", ">", 0.1),
    ("dup_line_ratio", ">", 0.5),
    ("stop_word_ratio", "<", 0.02),
)

#: Words in the windows that ``n_repeat_words`` looks for.
WINDOW = 5


def with_repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, given ``hashes`` of a text's words: words that lie in a window of
    ``WINDOW`` words found twice or more.

    Each window becomes one integer: its hash, with the lowest digits (in base of the number
    of windows) replaced by its position. Sorted, equal windows stand side by side. Every step
    is a column of its own, as a lambda would compute an expression anew for each element.
    """
    windows = F.size("hashes") - (WINDOW - 1)
    hashed = docs.withColumn("windows", F.when(windows > 1, F.transform(
        F.sequence(F.lit(1), windows), lambda i: F.shiftrightunsigned(F.xxhash64(F.slice("hashes", i, WINDOW)), 2))))
    count = F.size("windows")
    # Most texts repeat no window, and need no more than this.
    hashed = hashed.withColumn("windows", F.when(F.size(F.array_distinct("windows")) < count, F.col("windows")))
    placed = hashed.withColumn("keys", F.sort_array(F.transform("windows", lambda h, i: h - h % count + i)))
    group = placed.withColumn("groups", F.transform("keys", lambda x: x - x % count))
    repeated = group.withColumn("places", F.sort_array(F.transform(
        F.filter("keys", lambda x, n: F.coalesce(F.get("groups", n) == F.get("groups", n - 1), F.lit(False))
                 | F.coalesce(F.get("groups", n) == F.get("groups", n + 1), F.lit(False))), lambda x: x % count)))
    new = F.transform("places", lambda p, n: F.least(F.lit(WINDOW), p - F.coalesce(F.get("places", n - 1), F.lit(-WINDOW))))
    total = F.aggregate(new, F.lit(0).cast("long"), lambda words, more: words + more)
    return repeated.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long"))


def measure(docs: DataFrame) -> DataFrame:
    """Word, symbol, line and repetition counts of every whole text.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_stop_words, n_lines. Lines are those with a word. A null text has none of anything.
    """
    text = F.coalesce("text", F.lit(""))
    words = docs.select("doc_id", text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), 0).alias("words"),
                        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"))
    return with_repeated_words(words.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))).select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.size("lines").cast("long").alias("n_lines"))


def compile_rules(thresholds: tuple[tuple[str, str, float], ...]) -> Column:
    """One boolean expression that is true for documents matching any threshold."""
    n_words = F.greatest("n_words", F.lit(1))
    ratios = {
        "mean_word_chars": F.col("word_chars") / n_words,
        "symbol_ratio": F.col("n_symbols") / n_words,
        "stop_word_ratio": (F.col("n_stop_words") + 1) / n_words,
        "dup_line_ratio": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }
    tests = {"<": lambda a, b: a < b, ">": lambda a, b: a > b}
    return reduce(lambda a, b: a | b, (tests[op](ratios[name], bound) for name, op, bound in thresholds), F.lit(False))


def judge(docs: DataFrame, thresholds: tuple[tuple[str, str, float], ...] = THRESHOLDS, min_words: int = 10,
          max_repeat_percent: int = 20) -> DataFrame:
    """The measures of every document with ``base_failed`` and ``kept``.

    ``base_failed`` holds for documents of fewer than ``min_words`` words, and for those with
    more than ``max_repeat_percent`` of their words in repeated windows. ``kept`` documents
    pass that and all thresholds. Null and empty texts fail; equal rows are judged alike.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return measure(docs).withColumn("base_failed", failed) \
        .withColumn("kept", ~failed & ~compile_rules(thresholds))
