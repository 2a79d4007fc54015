"""Cuts of repeated passages against a count of all windows, and suffix arrays against sorting."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from corpus import odd_documents, prose, table, with_clashes
from obsledger.llm import repeated_passages
from obsledger.llm.repeated_passages import cut_repeated_passages, without_repeated_passages
from obsledger.llm.scratch import Scratch
from obsledger.llm.suffix_array import common_prefixes, suffix_array


def expected_cuts(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        out.append((bytes(b for b, g in zip(d, gone) if not g), len(d), sum(gone), bytes(gone).replace(b"\0", b" ").split().__len__()))
    return out


def passages(seed):
    rng = random.Random(seed)
    shared = [prose(rng, n) for n in (60, 70, 90, 300)]
    texts = [None, "", "ab" * 700, "x" * 399, "x" * 400, "é" * 450]
    for _ in range(40):
        parts = [prose(rng, rng.randint(5, 80))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(shared)
            cut = rng.randrange(len(passage) // 3)
            parts += [passage[cut:], prose(rng, rng.randint(1, 60))]
        texts.append(" ".join(parts))
    return [*texts, texts[-1], texts[-1], texts[-2]]


@pytest.mark.parametrize("shard_bytes, crowd", [(1 << 20, 1024), (1 << 12, 1024), (1 << 12, 2)])
def test_cuts_equal_those_of_a_count_of_all_windows(spark, monkeypatch, shard_bytes, crowd):
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", shard_bytes)
    texts = passages(shard_bytes + crowd)
    got = {r.doc.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans)
           for r in cut_repeated_passages(with_clashes(table(spark, texts)), crowd=crowd).collect()}
    assert [got[n] for n in range(len(texts))] == expected_cuts(texts, 400)


def test_crowded_anchors_are_found_again_without_shuffling_texts(spark, monkeypatch):
    plans, write = [], Scratch.write

    def noted(self, rows):
        if {"first", "windows"} <= {*rows.columns} and "times" not in rows.columns:
            plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return write(self, rows)

    monkeypatch.setattr(Scratch, "write", noted)
    cut_repeated_passages(table(spark, passages(2)), crowd=2)
    assert len(plans) > 1 and not any("Join" in p for p in plans)


def test_documents_keep_their_columns_and_the_rest_of_their_text(spark):
    texts = passages(7)
    docs = with_clashes(table(spark, texts))
    left = without_repeated_passages(docs)
    assert left.columns == docs.columns
    expected = {n: kept for n, (kept, size, gone, _) in enumerate(expected_cuts(texts, 400)) if gone < size or not size}
    got = {r.doc_id: r for r in left.collect()}
    assert {n: (r.text or "").encode() for n, r in got.items()} == expected
    assert all(r.n_chars == len(r.text) for r in got.values() if r.text)


def word_run_cuts(texts, words):
    """The words of each text outside runs of ``words`` words that are found anywhere else too."""
    split = [(t or "").split() for t in texts]
    seen = Counter(tuple(w[i:i + words]) for w in split for i in range(len(w) - words + 1))
    out = []
    for w in split:
        gone = {i + k for i in range(len(w) - words + 1) if seen[tuple(w[i:i + words])] > 1 for k in range(words)}
        out.append([word for n, word in enumerate(w) if n not in gone])
    return out


@pytest.mark.parametrize("crowd", [1024, 2])
def test_runs_of_words_go_however_short_they_are(spark, crowd):
    rng = random.Random(crowd)
    letters = [rng.choice("abcdefgh") for _ in range(52)]
    shared = [prose(rng, n).split() for n in (50, 51, 52, 70)] + [letters[:50], letters[1:]]
    texts = ["", None]
    for n in range(60):
        parts = [f"start{n}"]
        for _ in range(rng.randint(0, 3)):
            parts += [*rng.choice(shared), f"between{rng.random()}", *prose(rng, rng.randint(1, 30)).split()]
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    got = {r.doc.doc_id: bytes(r.kept).decode().split()
           for r in cut_repeated_passages(table(spark, texts), length=10_000, crowd=crowd, words=51).collect()}
    assert [got[n] for n in range(len(texts))] == word_run_cuts(texts, 51)


def test_long_passages_of_few_words_go_beside_runs_of_words(spark):
    rng = random.Random(3)
    unspaced, wordy = "".join(rng.choice("的一是不了人我在有他") for _ in range(300)), prose(rng, 51)
    around = [(prose(rng, 30), prose(rng, 30)) for _ in range(4)]
    texts = [f"{a} {passage} {b}" for (a, b), passage in zip(around, (unspaced, unspaced, wordy, wordy))]
    left = {r.doc_id: r.text for r in without_repeated_passages(table(spark, texts), words=51).collect()}
    assert {n: "".join(text.split()) for n, text in left.items()} == {n: "".join((a + b).split()) for n, (a, b) in enumerate(around)}


def test_odd_documents(spark):
    docs = odd_documents(spark)
    cut = cut_repeated_passages(docs).collect()
    assert len(cut) == docs.count()
    assert all(r.n_removed == r.n_bytes for r in cut if r.n_bytes > 1000 and r.doc.doc_id != 5)
    assert cut_repeated_passages(docs.limit(0)).count() == 0


@pytest.mark.parametrize("letters", [1, 2, 5, 200])
def test_suffix_array_and_common_prefixes(letters):
    rng = np.random.default_rng(letters)
    for n in (0, 1, 2, 3, 50, 700):
        s = np.append(rng.integers(1, letters + 1, n), 0).astype(np.int32)
        order = suffix_array(s)
        assert order.tolist() == sorted(range(len(s)), key=lambda i: s[i:].tolist())
        left = np.arange(n, -1, -1)
        common = common_prefixes(s, order, left)
        for before, at in zip(order, order[1:]):
            a, b = s[before:n], s[at:n]
            same = a[:min(len(a), len(b))] == b[:min(len(a), len(b))]
            assert common[at] == (len(same) if same.all() else same.argmin())
