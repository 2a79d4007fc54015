"""Queries that select uploads for runs and load their payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsledger.operators import ingest, validation
from obsledger.plans._common import tables
from obsledger.session import new_run_dir
from obsledger.sources import uploads as up
from obsledger.sources.tables import table_path

# Default predicate of ``uploads_where``: one format and one campaign.
WHERE_FORMAT = "ecn-probe-ndjson"
WHERE_CAMPAIGN = "cmp-001"


def admissible_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Uploads ready for admission: complete, fully described, not yet in the log."""
    t = tables(spark, root)
    return ingest.admissible_uploads(t.uploads, t.actions) \
        .select("upload_id", "format", "uploaded_at", "start_time", "stop_time")


def uploads_by_timespan(spark: SparkSession, root: str) -> DataFrame:
    """Admitted, valid uploads of a time-scoped run's formats lying wholly in one of its spans."""
    t = tables(spark, root)
    return up.uploads_by_timespan(t.run_scopes, t.analyzers, t.uploads, t.actions)


def uploads_by_id(spark: SparkSession, root: str) -> DataFrame:
    """The listed uploads of upload-scoped runs that pass the admission, validity and format guards."""
    t = tables(spark, root)
    return up.uploads_by_id(t.run_scopes, t.analyzers, t.uploads, t.actions)


def uploads_where(spark: SparkSession, root: str) -> DataFrame:
    """Uploads of one format and campaign, with the completeness, admission and validity guards."""
    t = tables(spark, root)
    pred = (F.col("format") == WHERE_FORMAT) & (up.extra_field("campaign") == WHERE_CAMPAIGN)
    return up.uploads_where(t.uploads, t.actions, pred) \
        .select("upload_id", "path", "seq_key", "start_time", "stop_time")


def sequence_entries(spark: SparkSession, root: str) -> DataFrame:
    """Container entries joined to the uploads naming them."""
    t = tables(spark, root)
    return up.sequence_entries(t.payloads, t.uploads)


def whole_files(spark: SparkSession, root: str) -> DataFrame:
    """Whole payload files joined to the uploads naming them."""
    t = tables(spark, root)
    return up.whole_files(t.payloads, t.uploads)


def upload_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every upload with its payload bytes, from entries and whole files together."""
    t = tables(spark, root)
    return up.upload_payloads(t.payloads, t.uploads)


def upload_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Admitted, valid uploads grouped by the file that holds them."""
    t = tables(spark, root)
    return up.upload_manifest(t.uploads, t.actions)


def payload_digests(spark: SparkSession, root: str) -> DataFrame:
    """Length, line count and SHA-256 of every payload."""
    t = tables(spark, root)
    return up.payload_digests(t.payloads)


def unmatched_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Payloads no upload names and uploads without a payload."""
    t = tables(spark, root)
    return up.unmatched_payloads(t.payloads, t.uploads)


def load_run_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Each declared run's admitted, valid uploads in scope with their raw bytes."""
    t = tables(spark, root)
    return up.load_run_uploads(t.run_scopes, t.analyzers, t.uploads, t.actions, t.payloads) \
        .select("run_id", "upload_id", "path", "content", "n_bytes")


def resolve_upload_actions(spark: SparkSession, root: str) -> DataFrame:
    """Admitting action and time range of every upload a declared run lists."""
    t = tables(spark, root)
    return validation.resolve_upload_actions(t.run_scopes, t.actions)


def missing_run_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Uploads a declared run would load whose payload bytes are missing."""
    t = tables(spark, root)
    return up.missing_payloads(t.run_scopes, t.analyzers, t.uploads, t.actions, t.payloads) \
        .select("run_id", "upload_id", "path", "entry_key")


def run_input_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per declared run, how many uploads and payload bytes it would load, by format."""
    t = tables(spark, root)
    loaded = up.load_run_uploads(t.run_scopes, t.analyzers, t.uploads, t.actions, t.payloads)
    return loaded.groupBy("run_id", "format").agg(F.count(F.lit(1)).alias("n_uploads"),
                                                  F.sum("n_bytes").cast("long").alias("n_bytes"))


def repair_upload_times(spark: SparkSession, root: str) -> DataFrame:
    """Corrected time ranges of uploads. All uploads are written with them, as a table that admission and loading can read."""
    t = tables(spark, root)
    times = up.corrected_times(t.uploads, t.payloads).checkpoint()
    kept = t.uploads.join(times, "upload_id", "left_anti")
    corrected = t.uploads.drop("start_time", "stop_time").join(times, "upload_id").select(*kept.columns)
    kept.unionByName(corrected).write.parquet(table_path(new_run_dir(spark, "upload-times"), "uploads"))
    ready = ingest.admissible_uploads(corrected, t.actions)
    return times.join(ready.select("upload_id", F.lit(True).alias("admissible")), "upload_id", "left").na.fill(False, ["admissible"])
