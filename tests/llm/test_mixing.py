"""Source mixes: exact budgets, repetition and stable results."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from corpus import odd_documents, prose, table, with_clashes
from obsledger.llm.mixing import mix_sources, mixed_documents


def targets(sizes, weights=(5, 2, 1), most=3):
    """Shares by weight; what is above a source's limit goes to the others."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[n % len(weights)] for n, s in enumerate(order)}
    fixed = {}
    while True:
        left = sum(sizes.values()) - sum(fixed.values())
        open_weight = sum(weight[s] for s in sizes if s not in fixed)
        share = {s: left * weight[s] / open_weight for s in sizes if s not in fixed}
        over = {s: float(most * sizes[s]) for s in share if share[s] > most * sizes[s]}
        if not over:
            return {**fixed, **share}
        fixed |= over


def test_sources_meet_their_targets(spark):
    rng = random.Random(1)
    docs = table(spark, [prose(rng, rng.randint(1, 300)) for _ in range(400)],
                 ["web"] * 9 + ["books", "a", None, "web", "web", "code"])
    rows = mix_sources(docs, keep=["doc_id", "source"]).collect()
    size, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        size[r.doc.source] += r.size
        taken[r.doc.source] += r.taken
        assert 0 <= r.taken <= 3 * r.size
    expected = targets(size)
    for r in rows:
        assert r.source_size == size[r.doc.source] and r.target == pytest.approx(expected[r.doc.source])
    assert all(abs(taken[s] - expected[s]) <= 1 for s in size)
    again = mix_sources(docs.repartition(5), keep=["doc_id", "source"]).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_mix_holds_the_words_taken(spark):
    rng = random.Random(2)
    docs = with_clashes(table(spark, [prose(rng, rng.randint(1, 90)) + "\n" for _ in range(60)], ["web", "web", "books", "a"]))
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = defaultdict(int)
    for r in mixed.collect():
        words[r.doc_id] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text))
        assert r.n_chars == len(r.text)
    assert words == {r.doc.doc_id: r.taken for r in mix_sources(docs).collect() if r.taken}


def test_odd_documents(spark):
    docs = odd_documents(spark)
    assert mix_sources(docs).count() == docs.count()
    assert mix_sources(docs.limit(0)).count() == mixed_documents(docs.limit(0)).count() == 0
    assert {r.taken for r in mix_sources(docs.filter("text is null")).collect()} == {0}
