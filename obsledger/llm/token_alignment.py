"""Alignment of two tokenizers over a corpus: which of their tokens end together.

Copies are common in corpora, so texts are first grouped by their full text. Each distinct
text is tokenised and aligned once, and its token pairs weigh as many times as it has copies.
A digest of the text leads the results back to the documents.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsledger.llm.packing import PIECES
from obsledger.llm.text import text_blocks
from obsledger.session import new_run_dir

#: Pairs whose counts every task gets whole, the most frequent ones: at most 2 MB of data.
FREQUENT_PAIRS = 1 << 16

#: Runs of white space so long that the faster encoder may have no room for them.
LONG_SPACE = re.compile(r"\s{50000}")

ALIGNED = ("text_key binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "links array<struct<pair: long, n: long>>")


class Vocabulary:
    """A tokenizer's ids, with each token's bytes and its id as text."""

    def __init__(self, token_bytes: list[bytes], end: bytes):
        self.token_bytes = token_bytes
        self.sizes = np.array([*map(len, token_bytes)], np.int64)
        # Ids in a written group: inside it, and then those that end its half.
        self._written = np.array([b"%d%s" % (n, mark) for mark in (b",", end) for n in range(len(token_bytes))], object)

    def ends(self, ids: np.ndarray, whole: bytes) -> np.ndarray | None:
        """Where each token ends, or None if the tokens don't spell ``whole``."""
        if b"".join(map(self.token_bytes.__getitem__, ids.tolist())) != whole:
            return None
        return np.cumsum(self.sizes[ids])

    def written(self, ids: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Ids as text, each followed by a comma, or by the mark for an end where ``last`` points."""
        ids = ids.copy()
        ids[last] += len(self.token_bytes)
        return self._written[ids]


class Aligner:
    """Aligns a byte-level vocabulary (``tokenizers`` format) with a sentencepiece model."""

    def __init__(self, byte_level: str, pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self._safe = tokenizers.Tokenizer.from_file(byte_level)
        self._safe.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}
        with open(byte_level, encoding="utf-8") as f:
            special = {t["id"] for t in json.load(f)["added_tokens"]}
        names = [self._safe.id_to_token(n) or "" for n in range(self._safe.get_vocab_size())]
        self.a = Vocabulary([name.encode() if n in special else bytes(map(byte_of.__getitem__, name))
                             for n, name in enumerate(names)], b"|")
        ranks = {token: n for n, token in enumerate(self.a.token_bytes) if token and n not in special}
        self._a = tiktoken.Encoding("alignment", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        names = [self._b.id_to_piece(n) for n in range(self._b.get_piece_size())]
        self.b = Vocabulary([bytes([int(name[3:5], 16)]) if self._b.is_byte(n) else name.replace("▁", " ").encode()
                             for n, name in enumerate(names)], b";")

    def _first_ids(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids under the byte-level vocabulary, each text after a space."""
        for text in texts:
            if len(text) >= 50_000 and LONG_SPACE.search(text):
                yield np.array(self._safe.encode(" " + text, add_special_tokens=False).ids, np.int64)
            else:
                yield np.array(self._a.encode_ordinary(" " + text), np.int64)

    def align(self, texts: list[str]) -> Iterator[tuple | None]:
        """For each text: token counts of both, the groups as text, and the distinct links with their numbers.

        None where the tokens of either don't spell the text with a space before it.
        """
        for text, a, b in zip(texts, self._first_ids(texts), self._b.encode(texts, num_threads=1)):
            whole, b = b" " + text.encode(), np.array(b, np.int64)
            a_ends, b_ends = self.a.ends(a, whole), self.b.ends(b, whole)
            if not text or a_ends is None or b_ends is None:
                yield None
                continue
            _, a_last, b_last = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
            order = np.argsort(np.concatenate([np.searchsorted(a_last, np.arange(len(a))) * 2,
                                               np.searchsorted(b_last, np.arange(len(b))) * 2 + 1]), kind="stable")
            groups = np.concatenate([self.a.written(a, a_last), self.b.written(b, b_last)])[order]
            yield len(a), len(b), b"".join(groups.tolist())[:-1], np.unique(a[a_last] << 32 | b[b_last], return_counts=True)


@functools.lru_cache(maxsize=2)
def _aligner(byte_level: str, pieces: str) -> Aligner:
    return Aligner(byte_level, pieces)


def align_distinct(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """One row per distinct text that both tokenizers spell: its digest, copies, measures and links.

    A link is a pair of tokens that end together: ``pair`` holds the first tokenizer's id in
    its upper 32 bits and the second's in the lower ones.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, pieces)
        names = [c.split()[0] for c in ALIGNED.split(", ")][:8]
        for block in text_blocks(batches, "text"):
            texts = block.column("text").to_pylist()
            rows = [(hashlib.sha256(text.encode()).digest(), copies, *found)
                    for text, copies, found in zip(texts, block.column("copies").to_pylist(), aligner.align(texts)) if found]
            if not rows:
                continue
            keys, copies, n_a, n_b, groups, links = zip(*rows)
            ends = np.cumsum([0, *(len(pairs) for pairs, _ in links)])
            link = pa.StructArray.from_arrays([np.concatenate([p for p, _ in links]), np.concatenate([n for _, n in links])],
                                              names=["pair", "n"])
            n_links = [int(n.sum()) for _, n in links]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary()), pa.array(copies, pa.int64()), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()),
                 pa.array([g.count(b";") + 1 for g in groups], pa.int64()), pa.array(n_links, pa.int64()),
                 pa.array(groups, pa.binary()).cast(pa.string()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), link)],
                names=names)

    texts = docs.filter("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    return texts.mapInArrow(align, ALIGNED)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``pair``, ``count`` (links of all documents that hold it) and ``best`` (no pair with the same second id has more)."""
    counts = aligned.select("copies", F.inline("links")).groupBy("pair").agg(F.sum(F.expr("n * copies")).alias("count"))
    second = F.expr("pair & 4294967295").alias("second")
    most = counts.groupBy(second).agg(F.max("count").alias("most"))
    return counts.select("*", second).join(most, "second").selectExpr("pair", "count", "count = most AS best")


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str, groups: Column | None = None,
                     frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """How the tokens of two vocabularies line up in every document.

    ``byte_level`` (``tokenizers`` format) encodes each text after a space, ``pieces``
    (sentencepiece) adds that space itself. Special tokens inside a text are plain text. Where
    tokens of both end at the same byte, a group ends, and its two last tokens are linked.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links, ``groups`` (ids as
    ``a1,a2|b1;a3|b2,b3``, or what the column ``groups`` makes of them before they are
    stored), ``n_best`` (links whose pair of ids is the most frequent one of its second id in
    the whole corpus) and ``count_sum`` (the corpus-wide counts of all links, added up).

    Null and empty texts, and texts that a tokenizer alters, have zeros and empty groups.
    Every row counts, copies and rows with equal ids too. Alignments are written below
    ``spark.checkpoint.dir`` and stay there for as long as the result is read.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "token-alignment")
    align_distinct(docs, byte_level, pieces).withColumn("groups", F.col("groups") if groups is None else groups) \
        .write.parquet(folder)
    aligned = spark.read.schema(ALIGNED).parquet(folder)

    # Few pairs make up most links. Every task gets their counts; only links of other pairs are shuffled by pair.
    counts = count_pairs(aligned).checkpoint()
    top = F.broadcast(counts.orderBy(F.desc("count"), "pair").limit(frequent))
    links = aligned.select("text_key", F.inline("links"))
    counted = links.join(top, "pair").unionByName(links.join(top, "pair", "left_anti").join(counts, "pair"))
    sums = counted.groupBy("text_key").agg(
        F.sum(F.expr("IF(best, n, 0)")).alias("n_best"), F.sum(F.expr("n * count")).alias("count_sum"))

    texts = aligned.drop("copies", "links").join(sums, "text_key")
    return docs.select("doc_id", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("text_key")) \
        .join(texts, "text_key", "left").drop("text_key").na.fill(0, texts.columns[1:]).na.fill("", ["groups"])
