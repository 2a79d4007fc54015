"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from corpus import odd_documents, prose, table, with_clashes
from obsledger.llm import near_duplicates
from obsledger.llm.components import connected_components
from obsledger.llm.near_duplicates import link_near_duplicates, min_max_bands, one_of_each, pairs_by_rare_shingles
from obsledger.llm.scratch import Scratch


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def components(texts, n, percent):
    sets, root = [shingles(t, n) for t in texts], [*range(len(texts))]

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [find(i) for i in range(len(texts))], [len(s) for s in sets]


def edited_copies(seed):
    """Texts with chains of copies, each edited a little more than the one before."""
    rng, texts = random.Random(seed), [None, "", "  ", "one", "One", "two words", "two  words\n"]
    for _ in range(25):
        words = prose(rng, rng.randint(20, 150)).split()
        for _ in range(rng.randint(1, 8)):
            texts.append(" ".join(words))
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = "edited"
    rng.shuffle(texts)
    return texts


def test_groups_equal_those_of_all_pairs(spark):
    texts = edited_copies(1)
    expected, sizes = components(texts, 4, 80)
    got = {r.doc_id: r for r in link_near_duplicates(table(spark, texts), 4, 80).collect()}
    assert [got[n].n_shingles for n in range(len(texts))] == sizes
    assert [got[n].component_id for n in range(len(texts))] == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_members_of_crowded_bands_are_compared(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CROWD", 4)
    texts = edited_copies(2)
    got = {r.doc_id: r.component_id for r in link_near_duplicates(table(spark, texts), 4, 80).collect()}
    assert [got[n] for n in range(len(texts))] == components(texts, 4, 80)[0]


def test_a_passage_that_many_share_brings_no_pairs_about(spark):
    rng = np.random.default_rng(6)
    passage = rng.integers(0, 2 ** 63, 60, dtype=np.uint64)
    sets = [np.concatenate([passage, rng.integers(0, 2 ** 63, 40, dtype=np.uint64)]) for _ in range(300)]
    sets += [np.append(s[:-10], rng.integers(0, 2 ** 63, 10, dtype=np.uint64)) for s in sets[:20]]  # 82 % in common
    members = spark.createDataFrame([(bytes([n // 256, n % 256]), bytes([n // 256, n % 256]), True, np.sort(s).tobytes())
                                     for n, s in enumerate(sets)], "node binary, root binary, apart boolean, shingles binary")
    pairs = {tuple(int.from_bytes(x) for x in row) for row in pairs_by_rare_shingles(members, 80).collect()}
    assert pairs == {pair for n in range(20) for pair in ((n, 300 + n), (300 + n, n))}


def test_extremes_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(3)
    hashes = rng.integers(0, 2 ** 63, 3000, dtype=np.uint64)
    same = 0
    for n in range(60):
        pool = rng.permutation(hashes)[:1000]
        a, b = np.sort(pool[:950]), np.sort(pool[50:])  # 90 % in common
        bands = min_max_bands(np.concatenate([a, b]), np.array([0, len(a)]))
        same += (bands[0] == bands[1]).mean()
    assert abs(same / 60 - 0.9 ** near_duplicates.ROWS) < 0.08


def test_one_document_of_each_group_stays(spark):
    texts = edited_copies(4)
    docs = with_clashes(table(spark, texts))
    kept = one_of_each(docs, 4, 80)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({*components(texts, 4, 80)[0]})


def test_odd_documents(spark):
    docs = odd_documents(spark)
    linked = link_near_duplicates(with_clashes(docs)).collect()
    assert len(linked) == docs.count()
    assert {r.component_id for r in linked if r.doc_id in (2, None) and r.n_shingles} == {1}
    kept = one_of_each(docs)
    assert sorted((r.doc_id or 0, r.text is None) for r in kept.collect() if not (r.text or "").strip()) == [
        (0, True), (3, True), (4, False), (6, False)]
    assert kept.filter("doc_id = 2").count() == 0
    assert link_near_duplicates(docs.limit(0)).count() == one_of_each(docs.limit(0)).count() == 0


def test_components_end_as_soon_as_all_are_stars(spark):
    def found(links):
        scratch = Scratch(spark, "components")
        rows = connected_components(spark.createDataFrame(links, "a long, b long"), scratch)
        return {r.node: r.root for r in rows.collect()}, len(scratch._written)

    chain, ring = [(n, n + 1) for n in range(20, 60)], [(n, 100 + (n - 99) % 9) for n in range(100, 109)]
    roots, _ = found([*chain, *ring, (7, 7)])
    assert roots == {n: 20 for n in range(20, 61)} | {n: 100 for n in range(100, 109)}
    star = [(1, 5), (6, 1), (1, 9), (3, 2)]
    assert found(star) == ({1: 1, 5: 1, 6: 1, 9: 1, 2: 2, 3: 2}, 1)
    assert found([]) == ({}, 1)
