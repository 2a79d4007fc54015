"""Quality rules against plain Python, and the weakly supervised classifier on held-out labels."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from corpus import odd_documents, prose, table, with_clashes
from obsledger.llm import weak_labels
from obsledger.llm.quality_rules import judge
from obsledger.llm.text import text_bytes


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    again = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len({*lines}), len(again))


def test_measures_of_whole_texts(spark):
    rng = random.Random(1)
    texts = [None, "", "a", "a b c d e", "a b c d e a b c d e", "x " * 50, "    \x1c é\n\n \né\né", "# $ % |<>&*\r\n#"]
    for _ in range(150):
        parts = [prose(rng, rng.randint(1, 30)) for _ in range(rng.randint(1, 6))]
        texts.append(rng.choice(["\n", " ", "\r\n"]).join(rng.choices(parts, k=8)))
    texts.append(" ".join([prose(rng, 20_000), texts[-1]]))
    got = {r.doc_id: r for r in judge(with_clashes(table(spark, texts))).collect()}
    for n, text in enumerate(texts):
        r, expected = got[n], measures(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, text
        assert r.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (r.kept and r.base_failed)


def test_labellers_are_weighed_by_their_accuracy():
    rng = np.random.default_rng(2)
    good = rng.random(20_000) < 0.7
    right = rng.random((20_000, 5)) < [0.95, 0.9, 0.85, 0.6, 0.55]
    votes = np.where(right == good[:, None], 1, -1) * (rng.random(right.shape) < 0.8)
    patterns, index, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    likely = weak_labels.fit_labellers(patterns, counts.astype(float))[index.ravel()]
    assert ((likely > 0.5) == good).mean() > max(0.93, ((votes.sum(axis=1) > 0) == good).mean())


def test_votes_and_scores_ignore_the_texts_beside():
    rng = random.Random(3)
    texts = ["", "ab", *(prose(rng, rng.randint(1, 40)) for _ in range(50)), "ab ab ab ab", "ab ab ab ab"]
    weights = np.random.default_rng(3).normal(size=weak_labels.FEATURES) * 100
    data, starts = text_bytes(pa.array(texts))
    votes, scores = weak_labels.vote(data, starts), weak_labels.score_texts(pa.array(texts), weights, 0.0)
    for n, text in enumerate(texts):
        assert (weak_labels.vote(*text_bytes(pa.array([text])))[0] == votes[n]).all()
        assert abs(weak_labels.score_texts(pa.array([text]), weights, 0.0)[0] - scores[n]) < 1e-9


def test_classifier_agrees_with_labels_it_never_saw(spark, data_dir):
    tables = data_dir / "sf0.01"
    verdicts = weak_labels.classify(spark.read.parquet(f"{tables}/documents.parquet"))
    labels = spark.read.parquet(f"{tables}/labels.parquet").dropna()
    rows = verdicts.join(labels, "doc_id").select("score", "kept", "quality").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    above = np.mean([np.mean([(g > b) + (g == b) / 2 for b in bad]) for g in good])
    assert above > 0.8
    assert np.mean([r.kept for r in rows if r.quality == 1]) > 0.95


def test_odd_documents(spark):
    docs = with_clashes(odd_documents(spark))
    assert judge(docs).count() == weak_labels.classify(docs).count() == docs.count()
    assert weak_labels.good_documents(docs).columns == docs.columns
    for empty in (judge, weak_labels.classify, weak_labels.good_documents):
        assert empty(docs.limit(0)).count() == 0
