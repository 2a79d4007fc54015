"""Quality classifier trained without labels.

Several rough labellers vote on each document: good, bad or no opinion. Expectation
maximisation over the counts of all vote patterns estimates how far each labeller can be
trusted, and with that how likely each pattern is to come from a good document. These
likelihoods then train a linear scorer over hashed character trigrams, which judges all
documents, also those on which the labellers have no opinion.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsledger.llm.text import text_blocks, text_bytes

LABELLERS = ("symbols", "capitals", "long_words", "compression", "sentences", "rare_marks")

#: Hashed features: 2 to this power.
FEATURE_BITS = 12
FEATURES = 1 << FEATURE_BITS

#: A text of fewer trigrams is weighed as if it had so many, which leaves short texts near the average.
LEAST_TRIGRAMS = 300

#: Documents that the scorer is fitted on, at most about this many: a random sample of all.
TRAINING_DOCS = 6000
#: Documents that a step of the fit works on at once.
SCORER_BLOCK = 512


def _shares(data: np.ndarray, starts: np.ndarray, chars: str) -> np.ndarray:
    """How many bytes of each text are one of ``chars``."""
    table = np.zeros(256, np.int64)
    table[list(chars.encode())] = 1
    return _sums(table[data], starts)


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    ends = np.concatenate([[0], np.cumsum(values)])
    return ends[starts[1:]] - ends[starts[:-1]]


def vote(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A row per text and a column per labeller: 1 good, -1 bad, 0 no opinion."""
    size = np.maximum(np.diff(starts), 1)
    words = 1 + _shares(data, starts, " \n")
    symbols = _shares(data, starts, "#*$%&|<>") / words
    capitals = _shares(data, starts, "ABCDEFGHIJKLMNOPQRSTUVWXYZ") / size
    marks = _shares(data, starts, "!|#$%&*=+<>{}[]^~_\\") / size
    stops = _shares(data, starts, ".!?") / words
    small = _shares(data, starts, "abcdefghijklmnopqrstuvwxyz") / size
    blank = np.isin(data, np.frombuffer(b" \n\t", np.uint8))
    gaps = np.flatnonzero(blank)
    short = np.zeros(len(data), np.int64)
    before = np.maximum(np.concatenate([[-1], gaps[:-1]])[:len(gaps)], starts[np.searchsorted(starts, gaps, "right") - 1] - 1)
    short[gaps[(gaps - before > 1) & (gaps - before < 5)]] = 1
    brief = _sums(short, starts) / words
    packed = np.array([len(zlib.compress(data[a:b].tobytes(), 1)) for a, b in zip(starts, starts[1:])]) / size

    def opinion(bad: np.ndarray, good: np.ndarray | bool = False) -> np.ndarray:
        return np.where(bad, -1, np.where(good, 1, 0))

    plain = (marks < 0.01) & (capitals < 0.2) & ((packed > 0.3) | (size < 200))
    return np.stack([
        opinion(symbols > 0.2, plain & (symbols < 0.02) & (brief > 0.1)),
        opinion(capitals > 0.4, plain & (capitals < 0.1) & (small > 0.5)),
        opinion((brief < 0.05) & (words > 10), plain & (brief > 0.15)),
        opinion((packed < 0.25) & (size > 200), plain),
        opinion((stops < 0.01) & (words > 30), plain & (stops > 0.03) & (stops < 0.4)),
        opinion(marks > 0.03, plain & (marks < 0.002)),
    ], axis=1).astype(np.int8)


def fit_labellers(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """How likely a good document is behind each vote pattern, by expectation maximisation.

    Labellers vote independently given the document's quality, each with its own rates of
    good, bad and no votes for either quality. The start is the plain majority.
    """
    seen = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)  # pattern, labeller, vote
    good = 1 / (1 + np.exp(-2.0 * patterns.sum(axis=1) - 1e-3))
    for _ in range(rounds):
        likelihood = []
        for weight in (good * counts, (1 - good) * counts):
            rates = (np.einsum("p,plv->lv", weight, seen) + 1) / (weight.sum() + 3)
            likelihood.append(np.einsum("plv,lv->p", seen, np.log(rates)) + np.log(weight.sum() + 1))
        good = 1 / (1 + np.exp(np.clip(likelihood[1] - likelihood[0], -50, 50)))
    return good


def trigrams(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashed features of each text in a row, and where each text's features begin.

    A feature is three bytes together with whether the same three stood one of the last
    distances before that a repeated word would give; letters beyond ASCII count by their bytes.
    """
    x = np.concatenate([data, np.zeros(2, np.uint8)]).astype(np.uint32)
    x = x[:-2] << 16 | x[1:-1] << 8 | x[2:]
    again = np.zeros(len(x), bool)
    inside = np.minimum(np.arange(len(x)) - np.repeat(starts[:-1], np.diff(starts)), 255).astype(np.uint8)
    for distance in range(3, 25):
        again[distance:] |= (x[distance:] == x[:-distance]) & (inside[distance:] >= distance)
    hashed = ((x + (again.astype(np.uint32) << 24)) * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS)
    counts = np.maximum(np.diff(starts) - 2, 0)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    return hashed[np.repeat(starts[:-1] - offsets[:-1], counts) + np.arange(offsets[-1])], offsets


def fit_scorer(features: np.ndarray, shares: np.ndarray, starts: np.ndarray, target: np.ndarray, rounds: int = 150,
               ridge: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression of ``target`` (between 0 and 1) on trigram shares, by accelerated gradient steps.

    ``features`` and ``shares`` hold the features that occur in each document, all documents in
    a row, and ``starts`` where each begins (one more at the end).
    """
    count, blocks, mean = len(target), [], np.zeros(FEATURES)
    for a in range(0, count, SCORER_BLOCK):
        own = starts[a:a + SCORER_BLOCK + 1]
        found, value = features[own[0]:own[-1]], shares[own[0]:own[-1]]
        mean += np.bincount(found, weights=value, minlength=FEATURES) / count
        blocks.append((np.repeat(np.arange(len(own) - 1, dtype=np.int32), np.diff(own)), found, value, target[a:a + SCORER_BLOCK]))
    scale = 1 / (np.sqrt(mean) + 0.01)
    step = 4 / (max(np.bincount(owner, weights=np.square(value * scale[found]), minlength=1).max()
                    for owner, found, value, _ in blocks) + 1)
    weights = ahead = np.zeros(FEATURES)
    bias = float(np.log((target.mean() + 1e-3) / (1 - target.mean() + 1e-3)))
    for n in range(rounds):
        scaled, slope, drift = ahead * scale, np.zeros(FEATURES), 0.0
        for owner, found, value, wanted in blocks:
            linear = np.bincount(owner, weights=value * scaled[found], minlength=len(wanted)) + bias
            error = 1 / (1 + np.exp(-np.clip(linear, -50, 50))) - wanted
            slope += np.bincount(found, weights=value * error[owner], minlength=FEATURES)
            drift += error.sum()
        new = ahead - step * (slope * scale / count * 40 + ridge * ahead)
        ahead, weights = new + n / (n + 3) * (new - weights), new
        bias -= drift / count
    return weights * scale, bias


def classify(docs: DataFrame, training_docs: int = TRAINING_DOCS, threshold: float = 0.1) -> DataFrame:
    """doc_id, ``score`` (how likely the document is good) and ``kept`` (score at least ``threshold``).

    All documents vote and are scored whole; the scorer is fitted on a random sample of
    about ``training_docs`` of them, chosen by hashing. Texts of under three bytes, null
    among them, have no trigram and score 0. Equal rows score alike.
    """
    return score(docs, *fit(docs, training_docs), threshold)


def fit(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> tuple[np.ndarray, float]:
    """Weights per trigram feature, and the bias."""

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            found, counts = np.unique(vote(*text_bytes(block.column("text"))), axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([v.tobytes() for v in found], pa.binary()), pa.array(counts)], names=["votes", "n"])

    texts = docs.select("text")
    patterns = texts.mapInArrow(votes, "votes binary, n long").groupBy("votes").agg(F.sum("n").alias("n")).collect()
    total = sum(row["n"] for row in patterns)
    if not total:
        return np.zeros(FEATURES), 0.0
    seen = np.array([np.frombuffer(row["votes"], np.int8) for row in patterns])
    likely = dict(zip((bytes(row["votes"]) for row in patterns),
                      fit_labellers(seen, np.array([float(row["n"]) for row in patterns])).tolist()))

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            data, starts = text_bytes(block.column("text"))
            features, offsets = trigrams(data, starts)
            rows = []
            for a, b in zip(offsets, offsets[1:]):
                found, n = np.unique(features[a:b], return_counts=True)
                rows.append((found.astype("<u2").tobytes(), (n / max(b - a, LEAST_TRIGRAMS)).astype("<f4").tobytes()))
            labels = [likely[v.tobytes()] for v in vote(data, starts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.binary()),
                 pa.array(labels, pa.float64())], names=["features", "shares", "good"])

    part = max(1, round(total / training_docs))
    # The id decides too, so that copies of a text are drawn one by one, not all or none.
    drawn = F.pmod(F.xxhash64("doc_id", "text", F.lit("sample")), F.lit(part)) == 0
    sample = docs.filter(drawn).select("text").limit(2 * training_docs) \
        .mapInArrow(examples, "features binary, shares binary, good double").toArrow()
    if not sample.num_rows:
        return np.zeros(FEATURES), 0.0
    found = sample["features"].to_pylist()
    return fit_scorer(np.frombuffer(b"".join(found), "<u2"), np.frombuffer(b"".join(sample["shares"].to_pylist()), "<f4"),
                      np.cumsum([0, *(len(f) // 2 for f in found)]), sample["good"].to_numpy())


def score(docs: DataFrame, weights: np.ndarray, bias: float, threshold: float = 0.1) -> DataFrame:
    """Apply a fitted scorer: doc_id, score, kept."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            good = score_texts(block.column("text"), weights, bias)
            yield pa.RecordBatch.from_arrays([block.column("doc_id").cast(pa.int64()), pa.array(good),
                                              pa.array(good >= threshold)], names=["doc_id", "score", "kept"])

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double, kept boolean")


def score_texts(texts: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    features, offsets = trigrams(*text_bytes(texts))
    count = np.diff(offsets)
    sums = np.concatenate([[0.0], np.cumsum(weights[features], dtype=np.float64)])
    linear = (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(count, LEAST_TRIGRAMS)
    return np.where(count > 0, 1 / (1 + np.exp(-np.clip(linear + bias, -50, 50))), 0.0)


def good_documents(docs: DataFrame, training_docs: int = TRAINING_DOCS, threshold: float = 0.1) -> DataFrame:
    """The rows of ``docs`` that the classifier keeps, unchanged."""
    weights, bias = fit(docs, training_docs)

    @F.arrow_udf("double")
    def good(texts: pa.Array) -> pa.Array:
        whole = pa.RecordBatch.from_arrays([texts], names=["text"])
        return pa.array(np.concatenate([np.zeros(0), *(score_texts(block.column("text"), weights, bias)
                                                       for block in text_blocks([whole], "text"))]))

    return docs.filter(good("text") >= threshold)
