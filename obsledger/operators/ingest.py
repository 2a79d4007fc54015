"""Admission of uploads and validity marking: the writers of the action log.

Admission gives each complete, fully described upload that the log does not hold yet a new
``upload`` action; marking turns validity requests into ``marked_valid`` or
``marked_invalid`` actions. New ids are greater than every id in the log and increase in
arrival order (admission) or request order (marking).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsledger.functions.sequence import dense_sequence


def log_max_id(actions: DataFrame) -> Column:
    """Greatest action id in the log, -1 if it is empty, as a scalar subquery."""
    return actions.agg(F.coalesce(F.max("action_id"), F.lit(-1)).alias("m")).scalar()


def admitted_ids(actions: DataFrame) -> DataFrame:
    return actions.filter(F.col("action") == "upload").select(F.explode("upload_ids").alias("upload_id")).distinct()


def admissible_uploads(uploads: DataFrame, actions: DataFrame, extra: Column | None = None) -> DataFrame:
    """Complete uploads with format and times, not yet listed by an ``upload`` action.

    ``extra`` narrows the selection further and never widens it.
    """
    ready = uploads.filter(F.coalesce(F.col("complete"), F.lit(False)) & F.col("format").isNotNull()
                           & F.col("start_time").isNotNull() & F.col("stop_time").isNotNull())
    if extra is not None:
        ready = ready.filter(extra)
    return ready.join(admitted_ids(actions), "upload_id", "left_anti")


def admit_uploads(uploads: DataFrame, actions: DataFrame, extra: Column | None = None) -> DataFrame:
    """New upload actions for admissible uploads, ids increasing in (uploaded_at, upload_id)."""
    ready = admissible_uploads(uploads, actions, extra)
    numbered = dense_sequence(ready, [F.col("uploaded_at"), F.col("upload_id")], log_max_id(actions), "action_id")
    return numbered.select("action_id", "upload_id", F.lit("upload").alias("action"), "format",
                           "start_time", "stop_time", F.lit(True).alias("valid"))


def admissions_as_actions(admitted: DataFrame) -> DataFrame:
    """Admission rows in the action log's schema."""
    return admitted.select(
        "action_id", "action",
        F.array(F.struct(F.col("start_time").alias("start"), F.col("stop_time").alias("stop"))).alias("timespans"),
        F.array("upload_id").alias("upload_ids"), F.array("format").alias("output_formats"),
        F.lit(None).cast("array<string>").alias("output_types"), F.lit(None).cast("string").alias("analyzer_id"),
        F.lit(None).cast("long").alias("max_action_id"), F.lit(None).cast("string").alias("code_url"),
        F.lit(None).cast("string").alias("code_version"))


def applicable_requests(requests: DataFrame, actions: DataFrame) -> DataFrame:
    """Requests with a flag that name an admitted upload, with the upload's span and format."""
    ups = actions.filter(F.col("action") == "upload").select(
        F.try_element_at("upload_ids", F.lit(1)).alias("upload_id"), "action_id", F.try_element_at("timespans", F.lit(1)).alias("_sp"),
        F.try_element_at("output_formats", F.lit(1)).alias("format"))
    first = ups.groupBy("upload_id").agg(F.min_by(F.struct("_sp", "format"), "action_id").alias("_u"))
    return requests.filter(F.col("valid").isNotNull()).join(first, "upload_id").select(
        "request_id", "upload_id", "valid", "requested_at",
        F.col("_u._sp.start").alias("start_time"), F.col("_u._sp.stop").alias("stop_time"),
        F.col("_u.format").alias("format"))


def skipped_requests(requests: DataFrame, actions: DataFrame) -> DataFrame:
    """Requests that log nothing: no flag, or an upload that was never admitted."""
    admitted = admitted_ids(actions)
    no_upload = requests.join(admitted, "upload_id", "left_anti").withColumn("reason", F.lit("unknown upload"))
    no_flag = requests.filter(F.col("valid").isNull()).join(admitted, "upload_id", "left_semi") \
        .withColumn("reason", F.lit("no flag"))
    return no_upload.unionByName(no_flag)


def apply_validity_requests(requests: DataFrame, actions: DataFrame) -> DataFrame:
    """One marking action per applicable request, ids increasing with ``request_id``."""
    ok = applicable_requests(requests, actions)
    numbered = dense_sequence(ok, [F.col("request_id")], log_max_id(actions), "action_id")
    action = F.when(F.col("valid"), "marked_valid").otherwise("marked_invalid")
    return numbered.select("request_id", "action_id", "upload_id", action.alias("action"),
                           "start_time", "stop_time", "format")


def markings_as_actions(marks: DataFrame) -> DataFrame:
    return marks.select(
        "action_id", "action",
        F.array(F.struct(F.col("start_time").alias("start"), F.col("stop_time").alias("stop"))).alias("timespans"),
        F.array("upload_id").alias("upload_ids"), F.array("format").alias("output_formats"),
        F.lit(None).cast("array<string>").alias("output_types"), F.lit(None).cast("string").alias("analyzer_id"),
        F.lit(None).cast("long").alias("max_action_id"), F.lit(None).cast("string").alias("code_url"),
        F.lit(None).cast("string").alias("code_version"))
