"""Personal data in texts: fixed patterns, and a tagger for what they miss.

The tagger is a linear-chain conditional random field over the shapes of words (which kinds of
characters follow each other) and of their neighbours. It is trained within a second from a
small labelled table. Only words with a digit, an ``@`` or a capital can be personal data. The
others part a text into short runs of words, which are decoded together, many texts at once.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from obsledger.llm.personal_examples import labelled_sentences
from obsledger.llm.text import text_blocks

#: Kinds in the order in which spans with an equal start are listed. Only the tagger finds names.
KINDS = ("email", "ip", "card", "phone", "name")

#: Distinct words whose features a task remembers.
KNOWN_WORDS = 1 << 18

Span = tuple[int, int, int]  # start, number of its kind, end

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_MAILBOX = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_NAME = re.compile(r"(?:(?:^| )[^\W\d_]++(?:[.'’-][^\W\d_]*+)?+){1,5}")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit fits the others, as on payment cards."""
    doubled = "0246813579"
    return sum(int(doubled[int(d)] if n % 2 else d) for n, d in enumerate(reversed(digits))) % 10 == 0


def _is_card(text: str) -> bool:
    digits = "".join(_DIGIT.findall(text))
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def pattern_spans(text: str) -> list[Span]:
    """Mail addresses, IPv4 addresses, card numbers and international phone numbers.

    Works in time linear in the text: mailboxes are read backwards from their ``@``, and
    addresses are taken four by four from dotted runs of numbers.
    """
    found, floor = [], 0
    if "@" in text:
        for domain in _DOMAIN.finditer(text):
            start = domain.start()
            while start > floor and text[start - 1] in _MAILBOX:
                start -= 1
            if start < domain.start():
                floor = domain.end()
                found.append((start, 0, floor))
    if _DIGIT.search(text):
        for run in _DOTTED.finditer(text) if "." in text else ():
            parts = run.group().split(".")
            start = run.start()
            for k in range(0, len(parts) - 3, 4):
                size = len(".".join(parts[k:k + 4]))
                if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in parts[k:k + 4]):
                    found.append((start, 1, start + size))
                start += size + 1
        found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if m.end() - m.start() > 11 and _is_card(m.group())]
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m.group())) <= 15]
    return sorted(found)


class Words(dict):
    """Numbers of words' entries in ``entries``.

    An entry holds the features of a word (its shape, the kinds of characters in it, and the
    word itself if it is one of ``context``; 0 for features not seen in training), and whether the word can
    be personal data.
    """

    _shapes = {b: "9" if b < 58 else "A" if b < 91 else "a" for b in (*range(48, 58), *range(65, 91), *range(97, 123))}
    _long = re.compile(r"([aA])\1+|(?<=99999)9+()")
    _can_be = re.compile(r"[0-9@]|::|^\W*[A-ZÀ-ÖØ-Þ]")

    def __init__(self, context: set[str]):
        super().__init__()
        self._context = context
        self._features: dict[str, int] = {}
        self._growing = True
        self.entries: dict[tuple[int, int, int, bool], int] = {}
        self._plain = self.entries.setdefault((self._number("shape a"), self._number("kinds a"), 0, False), 0)

    def close(self) -> int:
        """Take no more features. Returns how many numbers are in use, 0 included."""
        self._growing = False
        self.clear()
        return len(self._features) + 1

    def _number(self, feature: str) -> int:
        if self._growing:
            return self._features.setdefault(feature, len(self._features) + 1)
        return self._features.get(feature, 0)

    def __missing__(self, word: str) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        if word.isalpha() and word.islower() and word not in self._context:
            self[word] = self._plain  # most words
            return self._plain
        if word.isascii():
            shape = word[:64].translate(self._shapes)
        else:
            shape = "".join("9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c for c in word[:64])
        shape = self._long.sub(r"\1", shape)
        own = word.lower()
        entry = (self._number("shape " + shape), self._number("kinds " + "".join(sorted({*shape}))),
                 self._number("word " + own) if own in self._context else 0, bool(self._can_be.search(word)))
        self[word] = number = self.entries.setdefault(entry, len(self.entries))
        return number


class Tagger:
    """A conditional random field whose labels are: none, and the first or a later word of each kind."""

    #: How far away the words are whose shapes and whose own features count.
    PLACES = (0, -1, 1, -2)

    def __init__(self, sentences: Iterable[tuple[str, str, str, str]], rounds: int = 150, ridge: float = 0.02):
        sentences = [*sentences]
        self._words = Words({word.lower() for before, _, after, _ in sentences for word in (before + after).split()})
        texts, labels = [], []
        for before, value, after, kind in sentences:
            words = (before + value + after).split()
            first, n = len(before.split()), len(value.split())
            label = np.zeros(len(words), np.int64)
            if n:
                label[first:first + n] = 2 * KINDS.index(kind) + 2
                label[first] -= 1
            texts.append(words)
            labels.append(label)
        table, ends = self._table(texts)
        self._size = self._words.close()
        features, runs, _ = self._runs(table, ends)
        self._fit(features, runs, np.concatenate(labels)[np.flatnonzero(table[:, 3])], rounds, ridge)

    def _table(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        ends = np.cumsum([*map(len, texts)], dtype=np.int64)
        numbers = np.fromiter(map(self._words.__getitem__, chain.from_iterable(texts)), np.int64)
        return np.array([*self._words.entries], np.int64).reshape(-1, 4)[numbers], ends

    def _runs(self, table: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Features of all words that can be personal data, where each run of them begins, and which words they are."""
        at = np.flatnonzero(table[:, 3])
        text = np.searchsorted(ends, at, "right")
        low, high = np.append(0, ends)[text], np.append(ends, 0)[text]
        columns = []
        for k, place in enumerate(self.PLACES):
            there = at + place
            inside = (there >= low) & (there < high)
            numbers = table[np.where(inside, there, 0), :3 if place else 2]
            columns.append(np.where(inside[:, None] & (numbers > 0), numbers + k * self._size, 0))
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) > 1) | (np.diff(text) > 0)
        return np.concatenate(columns, 1), np.flatnonzero(new), at

    @staticmethod
    def _steps(starts: np.ndarray, total: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """Runs from the longest to the shortest, and for each step the words at that place of all runs that reach it."""
        length = np.diff(np.append(starts, total))
        order = np.argsort(-length, kind="stable")
        reach = np.searchsorted(-length[order], -np.arange(length.max(initial=0)), "left")
        return length[order], [starts[order[:n]] + step for step, n in enumerate(reach.tolist())]

    def _fit(self, features: np.ndarray, starts: np.ndarray, labels: np.ndarray, rounds: int, ridge: float) -> None:
        """Raise the likelihood of the labels by gradient steps with momentum and a step size of its own per weight."""
        k = 2 * len(KINDS) + 1
        size = len(self.PLACES) * self._size + 1
        lengths, steps = self._steps(starts, len(features))
        previous = np.zeros(len(labels), np.int64)  # the word before a run has no label
        previous[1:] = labels[:-1]
        previous[starts] = 0
        last = np.append(starts[1:], len(labels)) - 1
        given_moves = np.zeros((k, k))
        np.add.at(given_moves, (previous, labels), 1)
        np.add.at(given_moves, (labels[last], 0), 1)
        given = np.zeros((size, k))
        np.add.at(given, (features, labels[:, None]), 1)

        weights = [np.zeros((size, k)), np.zeros((k, k))]
        mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for n in range(1, rounds + 1):
            expected, moves = self._expected(features, steps, lengths, *weights)
            sums = np.zeros((size, k))
            np.add.at(sums, features, expected[:, None, :])
            for i, slope in enumerate((given - sums - ridge * weights[0], given_moves - moves - ridge * weights[1])):
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                square[i] = 0.99 * square[i] + 0.01 * slope ** 2
                weights[i] = weights[i] + 0.1 * (mean[i] / (1 - 0.9 ** n)) / (np.sqrt(square[i] / (1 - 0.99 ** n)) + 1e-8)
            weights[0][0] = 0
        self._weights, self._moves = weights

    @staticmethod
    def _expected(features, steps, lengths, weights, moves) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of each word's labels, and expected numbers of moves between labels (forward and backward sums)."""
        score = weights[features].sum(1)
        ahead, back = np.zeros_like(score), np.zeros_like(score)

        def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
            top = x.max(axis, keepdims=True)
            return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)

        for n, at in enumerate(steps):
            before = moves[0] if n == 0 else log_sum(ahead[at - 1][:, :, None] + moves, 1)
            ahead[at] = before + score[at]
        total = np.zeros(len(score))
        for n in range(len(steps) - 1, -1, -1):
            at = steps[n]
            back[at] = moves[:, 0]
            more = steps[n + 1] - 1 if n + 1 < len(steps) else at[:0]
            back[more] = log_sum(moves + (score[more + 1] + back[more + 1])[:, None, :], 2)
        total = log_sum(ahead + back, 1)
        found = np.exp(ahead + back - total[:, None])
        count = np.zeros_like(moves)
        count[0] += found[steps[0]].sum(0)
        for at in steps[1:]:
            pair = ahead[at - 1][:, :, None] + moves + (score[at] + back[at])[:, None, :]
            count += np.exp(pair - total[at][:, None, None]).sum(0)
        for n, at in enumerate(steps):
            count[:, 0] += found[at[lengths[:len(at)] == n + 1]].sum(0)
        return found, count

    def tag(self, texts: list[list[str]]) -> list[tuple[int, int, int, int]]:
        """The most likely personal data in split texts: text, first word, word after the last, kind."""
        table, ends = self._table(texts)
        features, starts, at_word = self._runs(table, ends)
        if not len(starts):
            return []
        score = self._weights[features].sum(1)
        lengths, steps = self._steps(starts, len(features))
        best, came = np.zeros_like(score), np.zeros(score.shape, np.int8)
        for n, at in enumerate(steps):
            if n == 0:
                best[at] = self._moves[0] + score[at]
                continue
            ways = best[at - 1][:, :, None] + self._moves
            came[at] = ways.argmax(1)
            best[at] = ways.max(1) + score[at]
        label = np.zeros(len(score), np.int64)
        for n in range(len(steps) - 1, -1, -1):
            at = steps[n]
            ends_here = at[lengths[:len(at)] == n + 1]
            label[ends_here] = (best[ends_here] + self._moves[:, 0]).argmax(1)
            if n + 1 < len(steps):
                after = steps[n + 1]
                label[after - 1] = came[after, label[after]]
        found: list[tuple[int, int, int, int]] = []
        opens = np.zeros(len(label), bool)
        opens[starts] = True
        for k in np.flatnonzero(label).tolist():
            kind, word = (int(label[k]) - 1) // 2, int(at_word[k])
            if found and not opens[k] and label[k] % 2 == 0 and found[-1][2:] == (word, kind):
                found[-1] = (*found[-1][:2], word + 1, kind)
            else:
                found.append((0, word, word + 1, kind))
        text = np.searchsorted(ends, [f[1] for f in found], "right").tolist()
        begin = np.append(0, ends).tolist()
        return [(t, a - begin[t], b - begin[t], kind) for t, (_, a, b, kind) in zip(text, found)]


def _plausible(kind: int, text: str) -> bool:
    """Whether tagged words can be what they are taken for."""
    match KINDS[kind]:
        case "email":
            return 0 < text.find("@") < len(text) - 1
        case "ip":
            try:
                return bool(ipaddress.ip_address(text))
            except ValueError:
                return False
        case "card":
            return _is_card(text)
        case "phone":
            return 7 <= len(_DIGIT.findall(text)) <= 15
    words = text.split()
    return len({*words}) == len(words) and bool(_NAME.fullmatch(text))


def tagged_spans(tagger: Tagger, texts: list[str], known: list[list[Span]]) -> list[list[Span]]:
    """What the tagger finds in each text beside the spans already known, without the punctuation around it."""
    found: list[list[Span]] = [[] for _ in texts]
    places: tuple[int, list[re.Match]] = (-1, [])
    for n, first, after, kind in tagger.tag([text.split() for text in texts]):
        if places[0] != n:
            places = n, [*re.finditer(r"\S+", texts[n])]
        start, end = places[1][first].start(), places[1][after - 1].end()
        text = texts[n][start:end].rstrip("""'".,;:!?)]}>|""")
        core = text.lstrip("""'"[{<|""" if ")" in text else """'"[{<|(""")
        start, end = start + len(text) - len(core), start + len(text)
        if core and _plausible(kind, core) and all(b <= start or a >= end for a, _, b in known[n]):
            found[n].append((start, kind, end))
    return found


def find_personal_data(docs: DataFrame, sentences: Iterable[tuple[str, str, str, str]] | None = None) -> DataFrame:
    """doc_id and ``spans``: where each whole text holds personal data.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind`` and
    ``by_pattern``, false for what only the tagger found. Tagged spans never overlap those of
    patterns. Spans are in order of start, then kind. ``sentences`` are labelled examples (text before,
    value, text after, kind) to train the tagger from, a few hundred; a built-in table is the default.

    Null and empty texts have no spans. Every row gives a row, copies and rows with equal ids too.
    """
    tagger = Tagger(labelled_sentences() if sentences is None else sentences)
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("by_pattern", pa.bool_())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            texts = [text or "" for text in block.column("text").to_pylist()]
            known = [pattern_spans(text) for text in texts]
            spans = [sorted([(*s, True) for s in a] + [(*s, False) for s in b])
                     for a, b in zip(known, tagged_spans(tagger, texts, known))]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").cast(pa.int64()),
                 pa.array([[(a, b, KINDS[kind], sure) for a, kind, b, sure in row] for row in spans], pa.list_(span))],
                names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        find, "doc_id long, spans array<struct<start: long, end: long, kind: string, by_pattern: boolean>>")
