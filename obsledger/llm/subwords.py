"""Encoding a block of texts by its distinct words.

Subword vocabularies don't join a word to the space after it. So the words of a block can be
encoded once each, all in one text, and found again by the tokens that begin with a space.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes encoded together: the more, the fewer words are encoded again.
BLOCK_BYTES = 16 << 20

#: Texts in which a space is first, last or next to other white space; their words can't be told apart by it.
UNEVEN = r"^ | $| [\s\x0B\x1C-\x1F\x85\p{Z}]"


def distinct_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words between spaces, each word's number in order of the texts, and where each text begins."""
    words = pc.split_pattern(texts, " ")
    coded = words.flatten().dictionary_encode()
    offsets = words.offsets.to_numpy()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(), offsets - offsets[0]


def encode_words(words: list[str], encode: Callable[[str], np.ndarray], opens: np.ndarray,
                 at_once: int = 1024) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words, each as if after a space, and where each word's ids begin (one more at the end).

    ``opens`` tells for each id whether its token begins with a space.
    """
    ids = [encode(" ".join(words[k:k + at_once])) for k in range(0, len(words), at_once)]
    joined = np.concatenate([*ids, np.zeros(0, np.int64)]).astype(np.int64)
    cuts = np.append(np.flatnonzero(opens[joined]), len(joined))
    if len(cuts) != len(words) + 1:
        raise ValueError("the vocabulary joins words across spaces")
    return joined, cuts
