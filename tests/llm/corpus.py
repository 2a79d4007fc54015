"""Small corpora that the tests build. All texts in them are made up."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b + c for a in ("ka", "lo", "mi", "ter", "sun") for b in ("ra", "ven", "do", "pil") for c in ("", "s", "net", "or")]

#: Columns that documents may bring along under names that the operators use themselves.
CLASHING = {"_id": "'x'", "_hash": "1", "size": "2", "doc": "'d'", "node": "'n'", "taken": "3", "_text": "null",
            "component": "4", "spans": "5", "target": "6"}


def prose(rng: random.Random, words: int) -> str:
    """Sentences of invented words."""
    out = []
    while len(out) < words:
        sentence = [rng.choice(WORDS) for _ in range(rng.randint(5, 12))]
        out += [sentence[0].capitalize(), *sentence[1:-1], sentence[-1] + "."]
    return " ".join(out[:words])


def table(spark, texts, sources=("web",)):
    rows = [(n, t, "en", sources[n % len(sources)], None if t is None else len(t)) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def odd_documents(spark):
    """Nulls in every column, empty texts, copies, repeated rows and one long text."""
    rng = random.Random(5)
    long, text = prose(rng, 30_000), prose(rng, 200)
    rows = [(1, text, "en", "web", 9), (1, text, "en", "web", 9), (2, text, None, None, None), (3, None, "en", "web", None),
            (4, "", "en", "books", 0), (None, text, "en", "web", 1), (None, None, None, None, None), (5, long, "en", "web", 1),
            (6, " \n\t ", "en", None, 4), (7, "é", "fr", "web", 1), (1, "Other words under the same id.", "en", "web", 30)]
    return spark.createDataFrame(rows, DOCUMENTS)


def with_clashes(docs):
    return docs.selectExpr("*", *(f"{value} AS {name}" for name, value in CLASHING.items()))
