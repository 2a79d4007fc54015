"""Aligned tokens against a plain alignment of each document by byte offsets."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from corpus import odd_documents, prose, table, with_clashes
from obsledger.llm.token_alignment import align_tokenizers

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def tokenise():
    a, b = tokenizers.Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    letters = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [n for n in range(256) if n not in letters]
    value = {chr(n): n for n in letters} | {chr(256 + k): n for k, n in enumerate(rest)}

    def piece(n):
        name = b.id_to_piece(n)
        return bytes([int(name[1:-1], 16)]) if b.is_byte(n) else name.replace("▁", " ").encode()

    def tokens(text):
        first = a.encode(" " + text, add_special_tokens=False)
        return [(n, bytes(value[c] for c in t)) for n, t in zip(first.ids, first.tokens)], [(n, piece(n)) for n in b.encode(text)]

    return tokens


def expected(texts, tokenise):
    """Rows without doc_id, in order."""
    found = []
    for text in texts:
        a, b = tokenise(text) if text else ([], [])
        if not text or any(b"".join(t for _, t in side) != b" " + text.encode() for side in (a, b)):
            found.append((0, 0, [], []))
            continue
        groups, links, left, right, size = [], [], [], [], 0
        rest = iter(b)
        for n, token in a:
            left.append(n)
            size += len(token)
            while size > 0:
                m, other = next(rest)
                right.append(m)
                size -= len(other)
            if size == 0:
                groups.append(f"{','.join(map(str, left))}|{','.join(map(str, right))}")
                links.append((n, m))
                left, right = [], []
        found.append((len(a), len(b), groups, links))
    counts = Counter(link for *_, links in found for link in links)
    most = Counter()
    for (_, m), n in counts.items():
        most[m] = max(most[m], n)
    return [(a, b, len(groups), len(links), ";".join(groups), sum(counts[x] == most[x[1]] for x in links),
             sum(counts[x] for x in links)) for a, b, groups, links in found]


@pytest.mark.parametrize("frequent", [3, 1 << 16])
def test_documents_of_many_kinds(spark, tokenise, frequent):
    rng = random.Random(2)
    marks = ["  ", "\n\n", "é", "漢字", "🙂", "<s>", "<|endoftext|>", "<0x41>", "▁", "12345", "it's", "\0", "ﬁ", " "]
    texts = [None, "", " ", "a", *marks, "▁ alone", prose(rng, 20_000), " " * 300_000 + "x"]
    for _ in range(150):
        words = prose(rng, rng.randint(1, 50)).split()
        words.insert(rng.randrange(len(words) + 1), rng.choice(marks))
        texts += [" ".join(words)] * rng.choice([1, 1, 1, 7])
    rows = align_tokenizers(with_clashes(table(spark, texts)), BYTES, PIECES, frequent=frequent).collect()
    got = {r.doc_id: tuple(r)[1:] for r in rows}
    assert len(rows) == len(texts)
    for n, row in enumerate(expected(texts, tokenise)):
        assert got[n] == row, texts[n]


def test_odd_documents(spark, tokenise):
    docs = odd_documents(spark)
    rows = docs.collect()
    want = sorted((str(r.doc_id), *x) for r, x in zip(rows, expected([r.text for r in rows], tokenise)))
    got = align_tokenizers(docs, BYTES, PIECES)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    assert sorted((str(r.doc_id), *tuple(r)[1:]) for r in got.collect()) == want
    assert align_tokenizers(docs.limit(0), BYTES, PIECES).count() == 0
