"""Packing documents into training sequences of balanced attention cost.

A sequence of n tokens costs n tokens of linear work and n squared of attention between
the tokens of each document. Documents are taken in blocks. Within a block the most costly
document goes first, always to the sequence of lowest cost that still has room for it. A
document is cut where no sequence has room for all of it, so sequences fill up entirely.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from obsledger.llm.subwords import UNEVEN, distinct_words, encode_words
from obsledger.llm.text import text_blocks

#: Text bytes encoded together. Unlike counts, the ids of a whole block are held in memory.
BLOCK_BYTES = 2 << 20

#: Sequences that are packed together.
BLOCK_SEQUENCES = 512

#: Ways to split text into the pieces that a byte-level vocabulary of this kind merges within.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PACKED = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
          "sequence_cost double")


class ByteLevelEncoder:
    """Token ids of texts under a byte-level BPE vocabulary in the ``tokenizers`` format.

    Special tokens inside a text get their own ids, as the library does by default.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
        chars = {chr(b): b for b in shown} | {
            chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in shown)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(chars.__getitem__, piece)): n for piece, n in spec["model"]["vocab"].items()
                 if piece not in special}
        self._bpe = tiktoken.Encoding("vocabulary", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)
        self._opens = np.zeros(max([*ranks.values(), *special.values()]) + 1, bool)
        self._opens[[n for piece, n in ranks.items() if piece[:1] == b" "]] = True
        self._alone = "|".join([UNEVEN, *map(re.escape, special)])

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        texts = pc.fill_null(texts, "")
        alone = pc.match_substring_regex(texts, self._alone)
        plain = iter(self._by_word(texts.filter(pc.invert(alone))))
        return [self._whole(text.as_py()).tobytes() if one else next(plain)
                for text, one in zip(texts, alone.to_pylist())]

    def _whole(self, text: str) -> np.ndarray:
        return self._bpe.encode_to_numpy(text, allowed_special="all").astype("<u4")

    def _by_word(self, texts: pa.Array) -> list[bytes]:
        words, order, starts = distinct_words(texts)
        if not len(texts):
            return []
        ids, cuts = encode_words(words, lambda text: self._whole(" " + text), self._opens)
        # No space stands before a text's first word, so these words get entries of their own.
        first = [self._whole(words[n]) for n in order[starts[:-1]].tolist()]
        begin = np.concatenate([cuts[:-1], len(ids) + np.cumsum([0, *map(len, first[:-1])])])
        length = np.concatenate([np.diff(cuts), [*map(len, first)]])
        ids = np.concatenate([ids, *first]).astype("<u4")
        order = order.astype(np.int64)
        order[starts[:-1]] = len(words) + np.arange(len(first))
        length = length[order]
        ends = np.cumsum(length)
        data = ids[np.repeat(begin[order] - ends + length, length) + np.arange(ends[-1])].tobytes()
        bounds = (4 * np.append(0, ends[starts[1:] - 1])).tolist()
        return [data[a:b] for a, b in zip(bounds, bounds[1:])]


@functools.lru_cache(maxsize=2)
def _encoder(path: str) -> ByteLevelEncoder:
    return ByteLevelEncoder(path)


def balance(lengths: np.ndarray, capacity: int) -> tuple[list[tuple[int, int, int, int, int]], np.ndarray]:
    """Pack documents of these lengths into as few sequences as can hold their tokens.

    Returns pieces (document, start, length, sequence, offset) and each sequence's cost.
    """
    count = -(-int(lengths.sum()) // capacity)
    room = np.full(count, capacity, np.int64)
    if count:
        room[-1] = int(lengths.sum()) - (count - 1) * capacity
    cost = np.zeros(count)
    size = room.copy()
    pieces = []

    def put(doc: int, start: int, n: int, to: int) -> None:
        pieces.append((doc, start, n, to, int(size[to] - room[to])))
        room[to] -= n
        cost[to] += n + n * n / capacity

    for doc in np.argsort(-lengths, kind="stable").tolist():
        start, left = 0, int(lengths[doc])
        while left:
            open_cost = np.where(room >= min(left, capacity), cost, np.inf)
            to = int(open_cost.argmin())
            if open_cost[to] == np.inf:  # none has room for all: the emptiest takes what it can
                to = int(room.argmax())
            n = min(left, int(room[to]))
            put(doc, start, n, to)
            start, left = start + n, left - n
    return pieces, cost


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Token ids of all documents, packed into sequences of at most ``capacity`` tokens.

    Each document is encoded and closed by ``end_id``. Returns a row per piece: doc_id,
    start (ids of its document before it), length, ids (little-endian unsigned 32-bit),
    doc_tokens, sequence_id, offset (its place in the sequence), sequence_cost. All
    sequences are full but the last of each block of documents.

    A null or empty text is the closing id alone. Rows with equal ids are packed one by one.
    ``tokenizer`` is a file that every executor can read.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        next_id = TaskContext.get().partitionId() << 33
        ids: list[int | None] = []
        tokens: list[bytes] = []

        def packed() -> pa.RecordBatch:
            nonlocal next_id
            lengths = np.array([len(t) // 4 for t in tokens], np.int64)
            pieces, cost = balance(lengths, capacity)
            doc, start, length, to, offset = np.array(pieces, np.int64).reshape(-1, 5).T
            out = pa.RecordBatch.from_arrays([
                pa.array([ids[d] for d in doc.tolist()], pa.int64()), pa.array(start), pa.array(length),
                pa.array([tokens[d][4 * a:4 * (a + n)] for d, a, n, _, _ in pieces], pa.binary()),
                pa.array(lengths[doc]), pa.array(to + next_id), pa.array(offset), pa.array(cost[to]),
            ], names=[c.split()[0] for c in PACKED.split(", ")])
            next_id += len(cost)
            ids.clear(), tokens.clear()
            return out

        waiting = 0
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            for doc_id, text_ids in zip(block.column("doc_id").to_pylist(), encoder.encode(block.column("text"))):
                ids.append(doc_id)
                tokens.append(text_ids + end)
                waiting += len(tokens[-1]) // 4
                if waiting >= BLOCK_SEQUENCES * capacity:
                    yield packed()
                    waiting = 0
        if tokens:
            yield packed()

    return docs.select("doc_id", "text").mapInArrow(pack, PACKED)
