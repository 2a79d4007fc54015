"""Token counts of documents without keeping their token ids.

A sentencepiece BPE vocabulary never joins a word to the space after it, so a text's count is
the sum over its space-separated pre-tokens. Each task counts the pieces of every distinct
pre-token of a block of documents once, joins these counts to the pre-tokens of each
document by number, and adds them up. No document is shuffled.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from obsledger.llm.subwords import BLOCK_BYTES, UNEVEN, distinct_words, encode_words
from obsledger.llm.text import text_blocks, text_bytes


class PieceCounter:
    """Pieces per text under a sentencepiece model."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(n) for n in range(self._model.get_piece_size())]
        # A text must read as if a space stood before it, and no piece may reach into the next word.
        if any("▁" in piece.lstrip("▁") for piece in pieces) or len(self._model.encode("a")) != 1:
            raise ValueError(f"words can't be counted apart under {path}")
        self._opens = np.array([piece.startswith("▁") for piece in pieces])

    def count(self, texts: pa.Array) -> np.ndarray:
        texts = pc.fill_null(texts, "")
        alone = pc.or_(pc.match_substring_regex(texts, UNEVEN + "|▁"), pc.equal(texts, ""))
        counts = np.zeros(len(texts), np.int64)
        rest = alone.to_numpy(zero_copy_only=False)
        counts[rest] = [*map(len, self._model.encode(texts.filter(alone).to_pylist(), num_threads=1))]
        if not rest.all():
            words, order, starts = distinct_words(texts.filter(pc.invert(alone)))
            _, cuts = encode_words(words, lambda text: np.array(self._model.encode(text)), self._opens)
            counts[~rest] = np.add.reduceat(np.diff(cuts)[order], starts[:-1])
        return counts


@functools.lru_cache(maxsize=2)
def _counter(path: str) -> PieceCounter:
    return PieceCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every whole text.

    Counts equal the length of the library's own encoding without begin or end tokens. A
    null text counts as empty: no bytes, no tokens. Rows with equal ids are counted one by
    one. ``tokenizer`` is a sentencepiece model that every executor can read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            texts = block.column("text")
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").cast(pa.int64()), pa.array(np.diff(text_bytes(texts)[1])),
                 pa.array(counter.count(texts))], names=["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
