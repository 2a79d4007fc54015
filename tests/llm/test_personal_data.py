"""Personal data against the plain patterns, and the tagger on sentences it wasn't trained on.

All names, numbers and addresses in this file are made up for the tests.
"""

from __future__ import annotations

import random
import re

import pytest

from corpus import odd_documents, prose, table, with_clashes
from obsledger.llm.personal_data import KINDS, Tagger, find_personal_data, passes_luhn, pattern_spans, tagged_spans
from obsledger.llm.personal_examples import labelled_sentences

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return {"email": True, "ip": all(int(p) <= 255 for p in text.split(".")) if kind == "ip" else False,
            "card": 12 <= len(digits) <= 19 and passes_luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def plain_spans(text):
    return sorted((m.start(), KINDS.index(kind), m.end()) for kind, pattern in PATTERNS.items()
                  for m in re.finditer(pattern, text) if holds(kind, m.group()))


@pytest.fixture(scope="module")
def tagger():
    return Tagger(labelled_sentences())


def test_patterns_in_any_mixture_of_their_characters():
    rng = random.Random(4)
    parts = ["@", ".", "..", "+", "-", " ", "(", ")", "_", "a", "b.c", "é", "1", "22", "255", "256", "007", "4111111111111111", "\n",
             "4111 1111-1111 1111", "x@y.z", "10.0.0.1", "+49 30 5550 1234"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 14)))
        assert pattern_spans(text) == plain_spans(text), text


def test_patterns_take_linear_time():
    for part in ("a", "1", "1.", "a.", "@a", "+1", "1 ", "a@"):
        pattern_spans(part * 1_000_000)


@pytest.mark.parametrize("text, kind, value", [
    ("Please call (089) 555-0177, thanks.", "phone", "(089) 555-0177"),
    ("phone: 555-0163", "phone", "555-0163"),
    ("Dear Mrs. Paula Jensen, we saw it.", "name", "Paula Jensen"),
    ("The server at 2001:db8::77 failed", "ip", "2001:db8::77"),
    ("paid with card 4222.2222.2222.2220 today", "card", "4222.2222.2222.2220"),
    ("Write to tom@fileserver now", "email", "tom@fileserver"),
])
def test_tagger_finds_unseen_values(tagger, text, kind, value):
    [(start, found, end)] = tagged_spans(tagger, [text], [[]])[0]
    assert (KINDS[found], text[start:end]) == (kind, value)


def test_tagger_on_held_out_values():
    """Trained without every fifth value, it finds most of those; it marks almost none of the plain sentences."""
    rows = [*labelled_sentences()]
    held = {v for n, v in enumerate(sorted({r[1] for r in rows if r[1]})) if n % 5 == 0}
    tagger = Tagger([r for r in rows if r[1] not in held])
    test = [r for r in rows if r[1] in held]
    found = tagged_spans(tagger, ["".join(r[:3]) for r in test], [[]] * len(test))
    right = sum((len(r[0]), KINDS.index(r[3])) in {s[:2] for s in spans} for r, spans in zip(test, found))
    assert right >= 0.75 * len(test)


def test_clean_prose_has_almost_no_spans(tagger):
    texts = [prose(random.Random(n), 300) for n in range(200)]
    assert sum(map(len, tagged_spans(tagger, texts, [[]] * len(texts)))) <= 2


def test_documents(spark):
    texts = [None, "", "é reach me: a.b@c.example, 10.1.2.3", "Dear Mr. Karl Weber, call +49 30 5550 1234", prose(random.Random(1), 50_000) + " x@y.zz"]
    rows = {r.doc_id: [tuple(s) for s in r.spans] for r in find_personal_data(with_clashes(table(spark, texts))).collect()}
    assert rows[0] == rows[1] == []
    assert rows[2] == [(12, 25, "email", True), (27, 35, "ip", True)]
    assert rows[3] == [(9, 19, "name", False), (26, 42, "phone", True)]
    assert (len(texts[4]) - 6, len(texts[4]), "email", True) in rows[4]


def test_odd_documents(spark):
    docs = odd_documents(spark)
    assert find_personal_data(docs).count() == docs.count()
    assert find_personal_data(docs.limit(0)).count() == 0
