"""Reports over uploads and current observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsledger.functions.json import json_text
from obsledger.operators import analytics, breakage
from obsledger.plans._common import tables
from obsledger.sources import raw_files


def current_condition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Currently valid observations per analyzer, condition and UTC day."""
    t = tables(spark, root)
    return analytics.current_condition_counts(t.observations)


def hourly_rtt_median(spark: SparkSession, root: str) -> DataFrame:
    """Median current tcp-rtt per target and UTC hour."""
    t = tables(spark, root)
    return analytics.hourly_rtt_median(t.observations)


def ecn_target_summary(spark: SparkSession, root: str) -> DataFrame:
    """Working versus broken ECN connectivity per target."""
    t = tables(spark, root)
    return analytics.ecn_target_summary(t.observations)


def approx_distinct_elements(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct path elements and targets per analyzer."""
    t = tables(spark, root)
    return analytics.approx_distinct_elements(t.observations)


def approx_rtt_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of current round-trip values."""
    t = tables(spark, root)
    return analytics.approx_rtt_quantiles(t.observations)


def vantage_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of upload activity per vantage point, split by gaps over one hour."""
    t = tables(spark, root)
    return analytics.vantage_sessions(t.uploads)


def daily_upload_volume(spark: SparkSession, root: str) -> DataFrame:
    """Admitted, pending, incomplete and retracted uploads per format and day."""
    t = tables(spark, root)
    return analytics.daily_upload_volume(t.uploads, t.actions)


def upload_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """How late uploads arrive after their data ends, per format and day."""
    t = tables(spark, root)
    return analytics.upload_arrival_lag(t.uploads)


def downstream_analyzers(spark: SparkSession, root: str) -> DataFrame:
    """Every analyzer depending on each upload format, with the shortest chain length."""
    t = tables(spark, root)
    return analytics.downstream_analyzers(t.analyzers)


def payload_line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per upload format, how many payload lines are readable probe records."""
    from obsledger.operators.analyzers import payload_line_quality as quality

    t = tables(spark, root)
    return quality(t.payloads, t.uploads)


def compare_vantage_failures(spark: SparkSession, root: str) -> DataFrame:
    """Vantage points with their failed probes, and those to expect from what others see of the same targets."""
    t = tables(spark, root)
    uploads = raw_files.loadable_uploads(t.uploads, t.actions).withColumn("vantage", F.expr(json_text("extra", "vantage"))) \
        .filter("vantage IS NOT NULL")
    probes = raw_files.probe_lines(uploads, t.payloads).select("vantage", "m.dip", "m.ok").filter("dip IS NOT NULL AND ok IS NOT NULL")
    return breakage.compare_failures(probes)


def locate_ecn_breakage(spark: SparkSession, root: str) -> DataFrame:
    """Path elements that could explain broken ECN connectivity."""
    return breakage.suspect_elements(tables(spark, root).observations)


def find_ecn_outages(spark: SparkSession, root: str) -> DataFrame:
    """When ECN connectivity to each target broke, and when it recovered."""
    return breakage.outages(tables(spark, root).observations)


def classify_failed_ecn_probes(spark: SparkSession, root: str) -> DataFrame:
    """Failed ECN probes, told apart by what all measurements saw of the target within a day."""
    t = tables(spark, root)
    uploads = raw_files.loadable_uploads(t.uploads, t.actions).select("upload_id", "path", "seq_key", "format")
    # Whatever has a round-trip time reached its target.
    lines = raw_files.probe_lines(uploads, t.payloads, lambda line: raw_files.measurement(line, ok_of_times="true"))
    found = lines.select("upload_id", "line_no", "format", "m.time", "m.dip", "m.ok").filter("ok IS NOT NULL")
    return breakage.classify_failures(found, "ecn-probe-ndjson")


def correlate_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Conditions that occur together on the same targets and days, with their lift over chance."""
    t = tables(spark, root)
    return breakage.correlated_conditions(t.observations, t.analyzers)


def preview_chosen_analyzer(spark: SparkSession, root: str, analyzer_id: str = "an-ecn-campaign-main",
                            spans: Sequence[tuple[str, str]] = (("2026-03-09", "2026-03-16"), ("2026-03-20", "2026-03-23"))) -> DataFrame:
    """What an ECN probe analyzer makes of its uploads, and why a commit over ``spans`` would reject a result. Nothing is stored."""
    t = tables(spark, root)
    chosen = t.analyzers.filter(F.col("analyzer_id") == analyzer_id).selectExpr("explode(array_distinct(input_formats)) AS format", "output_types")
    uploads = raw_files.loadable_uploads(t.uploads, t.actions).join(chosen, "format").select("upload_id", "path", "seq_key", "output_types")
    return breakage.preview_results(raw_files.probe_lines(uploads, t.payloads), spans)
