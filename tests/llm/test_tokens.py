"""Token counts and packed sequences against the tokenizer libraries themselves."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import sentencepiece
import tokenizers

from corpus import odd_documents, prose, table, with_clashes
from obsledger.llm.packing import balance, pack_documents
from obsledger.llm.token_counts import count_tokens

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def texts():
    rng = random.Random(1)
    marks = ["  ", "\n", "\t", " ", "　", "é", "ß", "漢字", "🙂", "<s>", "</s>", "<|endoftext|>", "<unk>", "▁", "12345", "it's", "\0", "\x85", "ﬁ", "é"]
    odd = [None, "", " ", "  ", "a", " a", "a ", *marks]
    for _ in range(300):
        words = prose(rng, rng.randint(1, 60)).split()
        for _ in range(rng.randint(0, 4)):
            words.insert(rng.randrange(len(words) + 1), rng.choice(marks))
        odd.append(rng.choice([" ", " ", "", "\n"]).join(words))
    return [*odd, prose(rng, 50_000)]


def test_counts_equal_those_of_the_library(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    given = texts()
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(with_clashes(table(spark, given)), PIECES).collect()}
    assert [got[n] for n in range(len(given))] == [(len((t or "").encode()), len(model.encode(t or ""))) for t in given]


def test_packed_ids_equal_those_of_the_library(spark):
    model = tokenizers.Tokenizer.from_file(BYTES)
    given = texts()
    rows = pack_documents(with_clashes(table(spark, given)), BYTES).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        documents[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for n, text in enumerate(given):
        pieces = sorted(documents[n])
        ids = [i for _, piece, _ in pieces for i in piece]
        assert ids == [*model.encode(text or "", add_special_tokens=False).ids, 1], text
        assert [p[0] for p in pieces] == np.cumsum([0, *(len(p[1]) for p in pieces)])[:-1].tolist()
        assert {p[2] for p in pieces} == {len(ids)}
    for pieces in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(pieces))])
        assert [at for at, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 2048


def test_costs_are_balanced():
    lengths = np.random.default_rng(3).integers(1, 900, 2000)
    pieces, cost = balance(lengths, 2048)
    assert sum(p[2] for p in pieces) == lengths.sum() and len(cost) == -(-lengths.sum() // 2048)
    in_order = np.zeros(len(cost))
    for n, end in zip(lengths, np.cumsum(lengths)):
        in_order[(end - 1) // 2048] += n + n * n / 2048
    assert cost[:-1].std() < in_order[:-1].std()


def test_odd_documents(spark):
    docs = odd_documents(spark)
    assert count_tokens(docs, PIECES).count() == docs.count()
    assert pack_documents(docs, BYTES).filter("start = 0").count() == docs.count()
    assert count_tokens(docs.limit(0), PIECES).count() == pack_documents(docs.limit(0), BYTES).count() == 0
