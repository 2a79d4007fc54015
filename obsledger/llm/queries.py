"""The operators of this package applied to whole tables, with production settings.

Each function takes a session and the folder that holds the tables. Where an operator returns
texts, token ids or bytes, the query reports their lengths and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsledger.llm import (chat, mixing, near_duplicates, packing, page_text, personal_data, quality_rules,
                           repeated_passages, source_divergence, token_alignment, token_counts, vector_search, weak_labels)
from obsledger.session import ensure_checkpoint_dir

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def participant_dialogues(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation as each of its participants' training example."""
    return chat.rotate_perspectives(_table(spark, root, "conversations"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return vector_search.nearest_vectors(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mix_sources(_table(spark, root, "documents")).select(
        "doc.doc_id", "size", "source_size", "target", "taken")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = packing.pack_documents(_table(spark, root, "documents"), vocabulary(BYTE_VOCABULARY))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "sequence_cost")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return quality_rules.judge(_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    text = page_text.extract_text(_table(spark, root, "pages"))
    return text.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_shared_lines")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their runs of four words."""
    return near_duplicates.link_near_duplicates(_table(spark, root, "documents"), shingle_words=4, percent=80)


def repeated_passage_cuts(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that recur."""
    cut = repeated_passages.cut_repeated_passages(_table(spark, root, "documents"), length=400)
    return cut.select("doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document, and which exceed a context of 4096."""
    counts = token_counts.count_tokens(_table(spark, root, "documents"), vocabulary(PIECE_VOCABULARY))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def weak_label_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is a good one, by a classifier trained on rough labellers."""
    return weak_labels.classify(_table(spark, root, "documents"))


def aligned_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary line up in every document."""
    aligned = token_alignment.align_tokenizers(
        _table(spark, root, "documents"), vocabulary(BYTE_VOCABULARY), vocabulary(PIECE_VOCABULARY), F.sha2("groups", 256))
    return aligned.withColumnRenamed("groups", "groups_sha256")


def source_audit(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words each overuses."""
    return source_divergence.audit_sources(_table(spark, root, "documents"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds personal data: counts and a digest of what patterns find, and all spans."""
    found = personal_data.find_personal_data(_table(spark, root, "documents"))
    sure = "filter(spans, s -> s.by_pattern)"
    written = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.selectExpr(
        "doc_id", *(f"CAST(size(filter(spans, s -> s.by_pattern AND s.kind = '{kind}')) AS LONG) AS n_{kind}"
                    for kind in ("email", "ip", "card", "phone")),
        f"sha2({written.format(sure)}, 256) AS base_sha256", f"{written.format('spans')} AS spans")
