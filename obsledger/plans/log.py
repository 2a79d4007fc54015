"""Queries over the action log: inputs, runs, staleness, coverage and bursts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsledger.operators import intervals as iv
from obsledger.operators import staleness as st
from obsledger.plans._common import tables as _t
from obsledger.sources.tables import Tables


def stale_timespans(spark: SparkSession, root: str) -> DataFrame:
    """Merged ranges per time-scoped analyzer whose inputs changed after its last current-code runs."""
    t = _t(spark, root)
    return st.stale_timespans(t.actions, t.analyzers, order="log")


def stale_timespans_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Stale ranges judging each run by the newest log entry it saw."""
    t = _t(spark, root)
    return st.stale_timespans(t.actions, t.analyzers, order="snapshot")


def stale_timespans_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Stale ranges widened to whole UTC hours and merged again."""
    t = _t(spark, root)
    return st.stale_timespans_aligned(t.actions, t.analyzers, iv.align_hourly)


def pending_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Uploads that an upload-scoped analyzer has not processed since their newest change."""
    t = _t(spark, root)
    return st.pending_uploads(t.actions, t.analyzers)


def analyzer_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Which analyzers have unprocessed data, how much, and their high-water mark."""
    t = _t(spark, root)
    return st.analyzer_backlog(t.actions, t.analyzers)


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """Newest log position reached by each analyzer's inputs and current-code runs."""
    t = _t(spark, root)
    return st.high_water_mark(t.actions, t.analyzers)


def upload_state(spark: SparkSession, root: str) -> DataFrame:
    """Admitting action, newest change and current validity of every admitted upload."""
    t = _t(spark, root)
    return st.upload_state(t.actions)


def same_code_runs(spark: SparkSession, root: str) -> DataFrame:
    """Each analyzer's newest unbroken series of runs with its current code."""
    t = _t(spark, root)
    return st.same_code_runs(t.actions, t.analyzers)


def input_actions(spark: SparkSession, root: str) -> DataFrame:
    """The log entries that feed each analyzer."""
    t = _t(spark, root)
    return st.input_actions(t.actions, t.analyzers).select("analyzer_id", "action_id", "action")


def latest_actions(spark: SparkSession, root: str) -> DataFrame:
    """Three newest inputs and three newest runs per analyzer."""
    t = _t(spark, root)
    return st.latest_actions(t.actions, t.analyzers, 3)


def input_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Merged time covered by each analyzer's input actions, invalidations included."""
    t = _t(spark, root)
    return st.input_coverage(t.actions, t.analyzers)


def run_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Merged time covered by each analyzer's logged runs, any code."""
    t = _t(spark, root)
    return st.run_coverage(t.actions)


def covered_or_declared(spark: SparkSession, root: str) -> DataFrame:
    """Time covered by logged runs united with time declared by finished, uncommitted runs."""
    t = _t(spark, root)
    return st.covered_or_declared(t.actions, t.run_scopes)


def uncovered_input_time(spark: SparkSession, root: str) -> DataFrame:
    """Input time that no run of the analyzer ever covered."""
    t = _t(spark, root)
    return st.uncovered_input_time(t.actions, t.analyzers)


def stale_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Whole input bursts (gap zero) touching a stale range, per time-scoped analyzer."""
    t = _t(spark, root)
    return st.stale_bursts(t.actions, t.analyzers)


def code_change_invalidations(spark: SparkSession, root: str) -> DataFrame:
    """Analyzers whose newest run used other code than their current code."""
    t = _t(spark, root)
    return st.code_change_invalidations(t.actions, t.analyzers)


def late_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Uploads admitted after a reading analyzer's run had already covered their time."""
    t = _t(spark, root)
    return st.late_uploads(t.actions, t.analyzers)


def align_scopes_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Every declared run span with its whole-hour alignment."""
    t = _t(spark, root)
    spans = iv.explode_spans(t.run_scopes, "timespans", ["run_id"], with_pos=True)
    return iv.align_hourly(spans, out=("aligned_start", "aligned_stop")) \
        .select("run_id", F.col("pos").cast("int"), "start", "stop", "aligned_start", "aligned_stop")


def _admitted_ranges(t: Tables) -> DataFrame:
    admitted = t.actions.filter(F.col("action") == "upload") \
        .select(F.explode("upload_ids").alias("upload_id")).distinct()
    return t.uploads.join(admitted, "upload_id", "left_semi") \
        .filter(F.col("format").isNotNull()) \
        .select("upload_id", "format", F.col("start_time").alias("start"), F.col("stop_time").alias("stop"))


def upload_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Merged time ranges per format covered by admitted uploads."""
    t = _t(spark, root)
    return iv.coalesce_intervals(_admitted_ranges(t), ["format"])


def upload_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Bursts of admitted uploads per format, gaps of at most six hours."""
    t = _t(spark, root)
    return iv.coalesce_intervals(_admitted_ranges(t), ["format"], gap=dt.timedelta(hours=6),
                                 count_col="n_uploads")


def _declared_time_runs(t: Tables) -> DataFrame:
    runs = t.run_scopes.filter(F.coalesce(F.size("timespans"), F.lit(0)) > 0)
    return iv.valid_intervals(iv.explode_spans(runs, "timespans", ["run_id", "analyzer_id"]))


def scope_touching_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Upload bursts (gap one hour) of a run's input formats that touch its declared spans."""
    t = _t(spark, root)
    bursts = iv.coalesce_intervals(_admitted_ranges(t), ["format"], gap=dt.timedelta(hours=1))
    spans = _declared_time_runs(t).join(
        t.analyzers.select("analyzer_id", F.explode("input_formats").alias("format")), "analyzer_id")
    pairs = iv.overlap_pairs(
        bursts, spans.select("run_id", "format", F.col("start").alias("_ss"), F.col("stop").alias("_se")),
        ["format"], ("start", "stop"), ("_ss", "_se"))
    return pairs.select("run_id", "format", "start", "stop").distinct()


def straddling_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Admitted uploads of a run's formats that touch its spans but lie inside none of them."""
    t = _t(spark, root)
    ups = _admitted_ranges(t).withColumnsRenamed({"start": "_us", "stop": "_ue"})
    spans = _declared_time_runs(t).join(
        t.analyzers.select("analyzer_id", F.explode("input_formats").alias("format")), "analyzer_id") \
        .select("run_id", "format", F.col("start").alias("_ss"), F.col("stop").alias("_se"))
    pairs = iv.overlap_pairs(ups, spans, ["format"], ("_us", "_ue"), ("_ss", "_se"))
    inside = (F.col("_us") >= F.col("_ss")) & (F.col("_ue") <= F.col("_se"))
    per = pairs.groupBy("run_id", "upload_id").agg(
        F.count(F.lit(1)).alias("n_spans"), F.max(inside.cast("int")).alias("_inside"))
    return per.filter(F.col("_inside") == 0).select("run_id", "upload_id", "n_spans")


def skipped_validity_requests(spark: SparkSession, root: str) -> DataFrame:
    """Validity requests that log nothing, with the reason: no flag, or an upload never admitted."""
    from obsledger.operators import ingest

    t = _t(spark, root)
    return ingest.skipped_requests(t.validity_requests, t.actions).select("request_id", "upload_id", "valid", "reason")


def analyzer_lag(spark: SparkSession, root: str) -> DataFrame:
    """How far each analyzer trails its inputs, in log positions and in seconds of data."""
    t = _t(spark, root)
    return st.analyzer_lag(t.actions, t.analyzers)
