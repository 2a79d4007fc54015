"""Distances between sources and overused terms, against SQL that compares every term with every source."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

import obsledger.llm
from corpus import DOCUMENTS, odd_documents, with_clashes
from obsledger.llm.source_divergence import SPLIT_BYTES, audit_sources, term_counts

SQL = (Path(obsledger.llm.__file__).parent / "sql" / "source_divergence.sql").read_text()


def expected(documents):
    with duckdb.connect() as con:
        con.register("given", documents)
        con.execute("CREATE TABLE documents AS SELECT * FROM given")
        return sorted(con.execute(SQL).fetchall())


def check(docs):
    got = sorted(map(tuple, audit_sources(docs).collect()))
    assert got == expected(docs.select("doc_id", "text", "lang", "source").toArrow())
    return got


def test_given_documents(spark, data_dir):
    assert check(spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet"))


def test_odd_documents(spark):
    check(with_clashes(odd_documents(spark)))
    check(odd_documents(spark).limit(0))


def test_groups_without_terms_and_ties(spark):
    rows = [(n, t, lang, s, 1) for n, (t, lang, s) in enumerate([
        ("One two-two", "en", "a"), ("ONE two", "en", "b"), ("one é É two", "en", "c"), ("1 2 3", "en", "d"), (None, "en", None),
        ("rare", "fr", "a"), ("words", "fr", "b"), ("alone", "de", "a")])]
    got = check(spark.createDataFrame(rows, DOCUMENTS))
    assert ("fr", "a", "pair", "b", 0, 1) in got
    assert {r[1] for r in got if r[0] == "en" and r[2] == "pair"} == {"a", "b", "c", "d", ""}


@pytest.mark.parametrize("gap", [b" ", b"\0", b"9"])
def test_long_texts_are_split_between_terms(gap):
    text = gap.join([b"Word", b"other"] * (SPLIT_BYTES // 6))
    assert term_counts(text) == {b"word": SPLIT_BYTES // 6, b"other": SPLIT_BYTES // 6}
