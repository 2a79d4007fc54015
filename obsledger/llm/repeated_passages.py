"""Removal of passages that stand in the corpus more than once, to the byte.

Sorting all suffixes of a corpus in one array needs one large machine. Here the array is
made in shards that can't miss a match. Every window of the passage length has an anchor,
the stretch inside it with the least hash, so equal windows have equal anchors. Anchors that
occur once are dropped. The text around the others is gathered by anchor, its suffixes are
sorted by induction, and common prefixes between neighbours show which windows recur.

Equal surroundings of an anchor are sorted once, with their number as a weight, and share the
outcome. So a passage copied a million times costs no more than one copied twice. Where an
anchor has no other surroundings, they can be sorted in any shard, so neighbouring ones stay
in one stretch of text.

A passage that very many texts quote, each amid other words, gives one anchor many
surroundings. The windows around such an anchor get longer anchors, in the end their own
whole length, and few of these have many surroundings or occur twice at all. So no shard
grows with the number of texts that share a passage.

Passages can be counted in words too. A text is then a row of word hashes, and all else is the
same.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsledger.llm.scratch import Scratch
from obsledger.llm.suffix_array import common_prefixes, suffix_array
from obsledger.llm.text import RollingHash, row_identity, text_blocks, text_bytes, word_bounds



class Unit(NamedTuple):
    """What the length of passages is counted in."""

    #: Type of the array that holds a text.
    symbol: type
    #: Units of an anchor.
    anchor: int
    #: Anchors of windows whose anchor is crowded are longer: shorter than the window by so many units.
    longer_anchors: tuple[int, ...]


BYTES, WORDS = Unit(np.uint8, 128, (16, 0)), Unit(np.uint64, 16, (2, 0))
#: Different surroundings that make an anchor crowded, if there are more.
CROWD = 1024
#: Text bytes that are sorted together, about.
SHARD_BYTES = 1 << 19
#: Windows that one stretch of text holds at most, but for those of a single anchor.
STRETCH_WINDOWS = 1 << 14

ANCHORS = "_id string, _hash long, anchor long, around long, first int, windows int"
STRETCHES = "shard_key long, weight int, pieces array<struct<anchor: long, around: long, windows: int>>, bytes binary"


def text_units(texts: pa.Array, unit: Unit) -> tuple[np.ndarray, np.ndarray]:
    """All texts in a row, as bytes or as a hash for each word, and where each begins (one more at the end)."""
    data, starts = text_bytes(texts)
    if unit == BYTES:
        return data, starts
    first, stop, at = word_bounds(data, starts)
    return RollingHash(data)(first, stop), at


def wordy_windows(data: np.ndarray, length: int, words: int) -> np.ndarray:
    """Whether each window of ``length`` bytes holds ``words`` whole words, as its own bytes tell."""
    first, _, _ = word_bounds(data, np.array([0, len(data)]))
    begun = np.cumsum(np.bincount(first + 1, minlength=len(data) + 1))  # words that begin before each byte
    return begun[length:] - begun[1:len(data) - length + 2] > words


def find_anchors(data: np.ndarray, starts: np.ndarray, length: int, size: int, left_out: np.ndarray | bool = False) -> tuple[np.ndarray, ...]:
    """Runs of windows of ``length`` units with one anchor of ``size`` units, none across texts.

    Returns for each run its text, the anchor's hash, the hash of all its units, its first
    window and the number of windows. Windows that are ``left_out`` are in no run.
    """
    n = len(data) - length + 1
    if n < 1:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashed = RollingHash(data)
    grams = hashed(slice(0, len(data) - size + 1), slice(size, len(data) + 1))
    least = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    span, width = 1, length - size + 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    least = np.minimum(least[:n], least[width - span:width - span + n])
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[:n]
    whole = (np.arange(n) + length <= starts[text + 1]) & ~np.asarray(left_out)
    new = whole & np.concatenate([[True], (place[1:] != place[:-1]) | (text[1:] != text[:-1]) | ~whole[:-1]])
    first = np.flatnonzero(new)
    run = np.cumsum(new) - 1
    windows = np.bincount(run[whole], minlength=len(first)) if len(first) else np.zeros(0, np.int64)
    return text[first], grams[place[first]], hashed(first, first + windows + length - 1), first - starts[text[first]], windows


def repeated_windows(parts: list[bytes], windows: np.ndarray, weights: np.ndarray, length: int,
                     symbol: type = np.uint8) -> np.ndarray:
    """For the first ``windows`` windows of each part, in a row, whether an equal one is among them.

    A part of weight two stands for two equal ones.
    """
    border = bytes(np.dtype(symbol).itemsize)
    sizes = np.array([*map(len, parts)]) // len(border)
    text = np.frombuffer(border.join(parts) + border, symbol)
    if len(border) > 1:
        text = np.unique(text, return_inverse=True)[1]
    text = text.astype(np.int32) + 2
    ends = np.cumsum(sizes + 1) - 1
    text[ends] = 1
    text = np.append(text, 0)
    left = np.append(np.repeat(ends, sizes + 1) - np.arange(len(text) - 1), 0)
    order = suffix_array(text)
    alike = common_prefixes(text, order, left)[order] >= length
    group = np.cumsum(~alike)
    begin = ends - sizes
    places = np.repeat(begin - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
    group_of = np.empty(len(text), np.int64)
    group_of[order] = group
    found = group_of[places]
    return np.bincount(found, weights=np.repeat(weights, windows))[found] > 1


def stretches(wanted: list[dict]) -> Iterator[list[dict]]:
    """Surroundings in one text, those joined that are the only ones of their anchors and follow each other."""
    held, end, size = [], -1, 0
    for w in sorted(wanted, key=lambda w: w["first"]):
        if held and w["alone"] and held[-1]["alone"] and w["first"] == end and size + w["windows"] <= STRETCH_WINDOWS:
            held.append(w)
            size += w["windows"]
        else:
            if held:
                yield held
            held, size = [w], w["windows"]
        end = w["first"] + w["windows"]
    if held:
        yield held


def runs(marks: np.ndarray) -> np.ndarray:
    """First and last places of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marks.astype(np.int8), [0]])))
    return edges.reshape(-1, 2) - [0, 1]


def byte_spans(data: bytes, spans: list[dict]) -> list[tuple[int, int]]:
    """Spans of one text in order, those in words turned into bytes."""
    first = stop = None
    if any(s["in_words"] for s in spans):
        first, stop, _ = word_bounds(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
    return sorted((int(first[s["a"]]), int(stop[s["b"] - 1])) if s["in_words"] else (s["a"], s["b"]) for s in spans)


def repeated_spans(texts: DataFrame, unit: Unit, length: int, crowd: int, words: int | None = None) -> DataFrame:
    """_id, _hash, a and b of stretches of texts, in units, whose windows of ``length`` units all recur.

    With ``words``, windows that hold so many whole words are left out.
    """
    def located(block: pa.RecordBatch, text: np.ndarray, anchor: np.ndarray, around: np.ndarray, first: np.ndarray,
                windows: np.ndarray) -> pa.RecordBatch:
        rows = pa.array(text, pa.int64())
        return pa.RecordBatch.from_arrays(
            [block.column("_id").take(rows), block.column("_hash").take(rows), pa.array(anchor.astype(np.uint64).view(np.int64)),
             pa.array(around.astype(np.uint64).view(np.int64)), pa.array(first, pa.int32()), pa.array(windows, pa.int32())],
            names=["_id", "_hash", "anchor", "around", "first", "windows"])

    def anchors(crowded: list[np.ndarray], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs of windows with one anchor; those whose anchor is in the first of ``crowded`` by a longer one, and so on.

        With ``crowded``, only runs that got the longest anchors are returned.
        """
        for block in text_blocks(batches, "text"):
            data, starts = text_units(block.column("text"), unit)
            left_out = False if words is None or len(data) < length else wordy_windows(data, length, words)
            if np.all(left_out):
                continue
            text, anchor, around, first, windows = find_anchors(data, starts, length, unit.anchor, left_out)
            for shorter, among in zip(unit.longer_anchors, crowded):
                again = np.isin(anchor.astype(np.uint64).view(np.int64), among)
                text, first, windows = text[again], first[again], windows[again]
                if not len(text):
                    break
                sizes = windows + length - 1
                ends = np.cumsum(sizes)
                places = np.repeat(starts[text] + first - ends + sizes, sizes) + np.arange(ends[-1])
                run, anchor, around, inner, windows = find_anchors(data[places], np.append(0, ends), length, length - shorter)
                text, first = text[run], first[run] + inner
            if len(text):
                yield located(block, text, anchor, around, first, windows)

    scratch = Scratch(texts.sparkSession, "repeated-passages")

    def recurring(found: DataFrame) -> DataFrame:
        found = scratch.write(found)  # read twice, and finding anchors costs more than keeping them for a while
        # Counted by another key, so that the counts are shuffled for the join: only then does Spark split frequent anchors.
        times = found.groupBy(F.bitwise_not("anchor").alias("key")).agg(F.count("*").alias("times")).filter("times > 1") \
            .select(F.bitwise_not("key").alias("anchor"), "times")
        kept = scratch.write(found.join(times, "anchor"))
        scratch.delete(found)
        return kept

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            data, starts = text_units(block.column("text"), unit)
            out = []
            for at, wanted in zip(starts.tolist(), block.column("wanted").to_pylist()):
                for stretch in stretches(wanted):
                    first, size = at + stretch[0]["first"], sum(w["windows"] for w in stretch)
                    out.append({"shard_key": stretch[0]["anchor"], "weight": stretch[0]["weight"], "pieces": stretch,
                                "bytes": data[first:first + size + length - 1].tobytes()})
            piece = pa.struct([("anchor", pa.int64()), ("around", pa.int64()), ("windows", pa.int32())])
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
                ("shard_key", pa.int64()), ("weight", pa.int32()), ("pieces", pa.list_(piece)), ("bytes", pa.binary())]))

    def sort_shard(shard: pa.Table) -> pa.Table:
        pieces = pc.list_flatten(shard["pieces"]).combine_chunks()
        windows = pieces.field("windows").to_numpy().astype(np.int64)
        ends = np.cumsum(pc.list_value_length(shard["pieces"]).to_numpy())
        stretch = np.diff(np.cumsum(windows)[ends - 1], prepend=0)
        found = repeated_windows(shard["bytes"].to_pylist(), stretch, shard["weight"].to_numpy(), length, unit.symbol)
        spans = [runs(marks) for marks in np.split(found, np.cumsum(windows)[:-1])]
        rows = pa.array(np.repeat(np.arange(len(spans)), [*map(len, spans)]))
        a, b = np.concatenate(spans).astype(np.int32).T
        return pa.table({"anchor": pieces.field("anchor").take(rows), "around": pieces.field("around").take(rows), "a": a, "b": b})

    found = left = recurring(texts.mapInArrow(partial(anchors, []), ANCHORS))
    known = []
    for _ in unit.longer_anchors:
        crowded = scratch.write(left.filter(F.col("times") > crowd).groupBy("anchor", "around").agg(F.count("*"))
                                .groupBy("anchor").agg(F.count("*").alias("kinds")).filter(F.col("kinds") > crowd).select("anchor"))
        # Tasks get these numbers and find their places again, which is cheaper than to shuffle all texts to them.
        # Each stands for over ``crowd`` places, so they are few.
        known.append(crowded.toArrow()["anchor"].to_numpy())
        if not len(known[-1]):
            break
        left = recurring(texts.mapInArrow(partial(anchors, [*known]), ANCHORS))
        found = found.join(crowded, "anchor", "left_anti").unionByName(left)
    place = F.min(F.struct("_id", "_hash", "first", "windows")).alias("place")
    weight = F.least(F.count("*"), F.lit(2)).cast("int").alias("weight")
    kinds = found.groupBy("anchor", "around").agg(place, weight)
    alone = kinds.groupBy("anchor").agg((F.count("*") == 1).alias("alone"))
    sorted_places = kinds.join(alone, "anchor")
    wanted = sorted_places.groupBy("place._id", "place._hash").agg(F.collect_list(F.struct(
        "anchor", "around", "place.first", "place.windows", "weight", "alone")).alias("wanted"))
    parts = scratch.write(texts.join(wanted, ["_id", "_hash"]).mapInArrow(surroundings, STRETCHES))
    size = parts.agg(F.sum(F.length("bytes"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("shard_key"), F.lit(size // SHARD_BYTES + 1))
    outcome = scratch.write(parts.groupBy(shard.alias("shard")).applyInArrow(sort_shard, "anchor long, around long, a int, b int"))
    scratch.delete(parts)
    return found.join(outcome, ["anchor", "around"]).select(
        "_id", "_hash", (F.col("first") + F.col("a")).alias("a"), (F.col("first") + F.col("b") + length).alias("b"))


def cut_repeated_passages(docs: DataFrame, length: int = 400, crowd: int = CROWD, words: int | None = None) -> DataFrame:
    """``docs`` without every byte that lies in a string of ``length`` bytes found anywhere else too.

    Texts are UTF-8 bytes, and strings never cross texts. All copies go, the first included,
    and what counts is the input, not what is left. Returns a struct ``doc`` of the columns
    of ``docs``, ``kept`` (binary, the bytes left), n_bytes, n_removed and n_spans (runs of
    removed bytes).

    With ``words``, every run of so many words that is found anywhere else goes too, however
    short the words are and whatever white space parts them. A repeated string of ``length``
    bytes that holds such a run then goes by whole words: a word at its edge of which only a
    part recurs stays.

    A null text is empty. Repeated rows are copies of each other, also with equal ids.
    ``crowd`` bounds the surroundings of an anchor that are sorted together; it doesn't change
    the result.
    """
    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, spans):
            data, kept, at, removed = (text or "").encode(), [], 0, []
            for span in byte_spans(data, found) if found is not None else ():
                if removed and span[0] <= removed[-1][1]:
                    removed[-1][1] = max(removed[-1][1], span[1])
                else:
                    removed.append([*span])
            for a, b in removed:
                kept.append(data[at:a])
                at = b
            out.append((b"".join([*kept, data[at:]]), len(data), sum(b - a for a, b in removed), len(removed)))
        return pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    texts = docs.select("text", *row_identity())
    found = repeated_spans(texts, BYTES, length, crowd, words).withColumn("in_words", F.lit(False))
    if words is not None:
        found = found.unionByName(repeated_spans(texts, WORDS, words, crowd).withColumn("in_words", F.lit(True)))
    spans = found.groupBy("_id", "_hash").agg(F.collect_set(F.struct("in_words", "a", "b")).alias("spans"))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "text", *row_identity())
    return rows.join(spans, ["_id", "_hash"], "left").withColumn("cut", cut("text", "spans")).select("doc", "cut.*")


def without_repeated_passages(docs: DataFrame, length: int = 400, words: int | None = None) -> DataFrame:
    """The columns of ``docs`` with the text that is left; texts of which nothing is left go.

    A character that loses some of its bytes becomes a replacement character. ``n_chars``,
    where there is such a column, follows the text.
    """
    cut = cut_repeated_passages(docs, length, words=words).filter("n_removed < n_bytes or n_bytes = 0")
    text = F.when(F.col("n_removed") == 0, F.col("doc.text")).otherwise(F.make_valid_utf8(F.col("kept").cast("string")))
    cut = cut.withColumn("_text", text)
    changed = {"text": F.col("_text"), "n_chars": F.length("_text").cast("long")}
    return cut.select(*(changed.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns))
