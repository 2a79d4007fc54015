"""The whole pipeline over documents of known kinds."""

from __future__ import annotations

import random

import corpus_pipeline
from corpus import odd_documents, prose, table


def test_stages_keep_columns_and_clean_documents(spark):
    rng = random.Random(1)
    docs = table(spark, [prose(rng, 120) for _ in range(60)] + ["$$ ## %% || <> " * 30])
    for _, stage in corpus_pipeline.STAGES[:3]:
        left = stage(spark, docs, "")
        assert left.columns == docs.columns
        assert {*range(60)} <= {r.doc_id for r in left.collect()}


def test_repeated_passages_of_51_short_words_are_cut(spark):
    rng = random.Random(2)
    passage = " ".join(rng.choice("abcdefghij") for _ in range(51))
    docs = table(spark, [f"{prose(rng, 80)} {passage} {prose(rng, 80)}" for _ in range(2)])
    left = corpus_pipeline.cut_passages(spark, docs, "").collect()
    assert [len(r.text.split()) for r in left] == [160, 160]


def test_run_over_tables(spark, scratch_dir):
    for name, docs in (("odd", odd_documents(spark)), ("empty", odd_documents(spark).limit(0))):
        docs.write.parquet(f"{scratch_dir}/{name}/documents.parquet")
        packed = corpus_pipeline.run(spark, f"{scratch_dir}/{name}")
        assert {"doc_id", "ids", "sequence_id"} <= {*packed.columns}
        assert (packed.count() > 0) == (name == "odd")
