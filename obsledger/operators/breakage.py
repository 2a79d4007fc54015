"""Where and when connectivity fails: outages, suspect path elements, conditions that occur together, and vantage
points that see more failures than others."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsledger.operators import intervals as iv
from obsledger.operators.analytics import ECN_BROKEN, ECN_OFFLINE, ECN_WORKS
from obsledger.operators.store import current
from obsledger.operators.validation import TIMESPAN, UNDECLARED


#: Two measurements of a target this far apart at most tell about the same state of it.
NEAR = "INTERVAL 24 HOURS"


def _connectivity(observations: DataFrame) -> DataFrame:
    """Current observations with ``broken`` and ``works``, where exactly one is true."""
    return current(observations).withColumns({
        "broken": F.expr(f"coalesce(array_contains(conditions, '{ECN_BROKEN}'), false)"),
        "works": F.expr(f"coalesce(array_contains(conditions, '{ECN_WORKS}'), false)")}).filter("broken <> works")


def preview_results(lines: DataFrame, spans: Sequence[tuple[str, str]]) -> DataFrame:
    """ECN observations that probe lines would give, each with the first rule that a commit over ``spans`` rejects it by.

    ``lines`` come from ``probe_lines`` and carry the analyzer's ``output_types``. Spans are closed, and times are compared in whole seconds.
    """
    second = "date_trunc('second', m.time)"
    inside = " OR ".join([f"{second} BETWEEN TIMESTAMP'{start}' AND TIMESTAMP'{stop}'" for start, stop in spans]) or "false"
    return lines.filter("m.time IS NOT NULL AND m.sip IS NOT NULL AND m.dip IS NOT NULL AND m.ok IS NOT NULL") \
        .withColumn("condition", F.expr(f"IF(m.ok, '{ECN_WORKS}', '{ECN_BROKEN}')")).selectExpr(
            "upload_id", "line_no", "m.time", "condition",
            f"CASE WHEN NOT coalesce(array_contains(output_types, condition), false) THEN '{UNDECLARED}' "
            f"WHEN NOT ({inside}) THEN '{TIMESPAN}' END AS reason")


def compare_failures(probes: DataFrame) -> DataFrame:
    """Per vantage, its failed probes and those to expect from what other vantages see of the same targets.

    ``probes`` has vantage, dip and ok. A probe counts only if another vantage probed its target. Its expected
    failure is the share of failed ones among the others' probes, taken from the target's totals less the vantage's own.
    """
    own = probes.groupBy("dip", "vantage").agg(F.count("*").alias("n"), F.count_if(~F.col("ok")).alias("failed"))
    totals = own.groupBy("dip").agg(F.sum("n").alias("all_n"), F.sum("failed").alias("all_failed"))
    return own.join(totals, "dip").filter("all_n > n").groupBy("vantage").agg(
        F.sum("n").alias("n_probes"), F.sum("failed").alias("n_failed"),
        F.expr("sum(n * (all_failed - failed) / CAST(all_n - n AS DOUBLE))").alias("expected_failed"))


def suspect_elements(observations: DataFrame) -> DataFrame:
    """Path elements on broken ECN paths and on no working one.

    Returns element, ``n_broken`` (broken observations with it), ``n_sole`` (those in which it is the only
    suspect) and ``n_targets`` (their distinct targets). Unknown hops are left out.
    """
    seen = _connectivity(observations).selectExpr(
        "obs_id", "works", "try_element_at(path, -1) AS target", "explode(array_distinct(path)) AS element") \
        .filter("element NOT IN ('', '*')")
    suspects = seen.groupBy("element").agg(F.expr("bool_or(works)").alias("_works")).filter("NOT _works").select("element")
    found = seen.join(suspects, "element")
    alone = found.groupBy("obs_id").agg(F.count("*").alias("_suspects"))
    return found.join(alone, "obs_id").groupBy("element").agg(
        F.count("*").alias("n_broken"), F.count_if(F.col("_suspects") == 1).alias("n_sole"), F.countDistinct("target").alias("n_targets"))


def outages(observations: DataFrame) -> DataFrame:
    """Series of broken ECN observations of a target without a working one between them.

    Returns target, first_broken, last_broken, ``last_working`` before and ``recovered`` after them (null if
    never), n_broken and n_sources. Broken observations at a time when the target also worked are ignored.
    """
    seen = _connectivity(observations).selectExpr("try_element_at(path, -1) AS target", "path[0] AS source", "time_from", "works") \
        .filter("target NOT IN ('', '*')")
    # All observations of an outage have the same nearest working times.
    return iv.nearest_times(seen, ["target"], "time_from", {"working": "works"}) \
        .filter("NOT works AND NOT (working_before <=> time_from)").groupBy("target", "working_before", "working_after").agg(
            F.min("time_from").alias("first_broken"), F.max("time_from").alias("last_broken"), F.count("*").alias("n_broken"),
            F.countDistinct("source").alias("n_sources")) \
        .selectExpr("target", "first_broken", "last_broken", "working_before AS last_working", "working_after AS recovered", "n_broken", "n_sources")


def classify_failures(measurements: DataFrame, wanted: str) -> DataFrame:
    """Tell for each failed probe of format ``wanted`` whether ECN was broken or the target was offline.

    ``measurements`` has upload_id, line_no, format, time, dip and ok, true if the target was reached. It was
    broken if any measurement reached the target within a day of the failure, else offline if one of another format failed in that time.
    """
    def near(name: str) -> str:
        return f"coalesce({name}_before >= time - {NEAR}, false) OR coalesce({name}_after <= time + {NEAR}, false)"

    marks = {"reached": "ok", "missed": f"NOT ok AND NOT (format <=> '{wanted}')"}
    return iv.nearest_times(measurements, ["dip"], "time", marks).filter(f"NOT ok AND format = '{wanted}'").selectExpr(
        "upload_id", "line_no", "time", "dip",
        f"CASE WHEN {near('reached')} THEN '{ECN_BROKEN}' WHEN {near('missed')} THEN '{ECN_OFFLINE}' END AS condition")


def correlated_conditions(observations: DataFrame, analyzers: DataFrame) -> DataFrame:
    """How often two conditions occur on the same target and day, beside how often they would by chance.

    Only targets and days tested for both count: those that show a condition, or were observed by an analyzer that can report it.
    Cases with the same tested and shown conditions are counted together before pairs are formed.
    """
    seen = current(observations).selectExpr("try_element_at(path, -1) AS target", "CAST(time_from AS DATE) AS day", "analyzer_id", "conditions") \
        .filter("target NOT IN ('', '*')")
    shown = seen.selectExpr("target", "day", "explode(conditions) AS condition", "true AS shown")
    able = seen.select("target", "day", "analyzer_id").distinct() \
        .join(analyzers.selectExpr("analyzer_id", "explode(output_types) AS condition"), "analyzer_id") \
        .selectExpr("target", "day", "condition", "false AS shown")
    cases = shown.union(able).filter("condition IS NOT NULL").groupBy("target", "day", "condition").agg(F.expr("bool_or(shown)").alias("shown")) \
        .groupBy("target", "day").agg(F.array_sort(F.collect_list(F.struct("condition", "shown"))).alias("tested")) \
        .groupBy("tested").agg(F.count("*").alias("n"))
    pairs = cases.selectExpr("n", "tested", "posexplode(tested) AS (k, a)").selectExpr("n", "a", "explode(slice(tested, k + 2, size(tested))) AS b")
    return pairs.groupBy(F.col("a.condition").alias("condition_a"), F.col("b.condition").alias("condition_b")).agg(
        F.sum("n").alias("n_cases"), *[F.expr(f"sum(IF({which}, n, 0))").alias(name) for name, which in
                                       (("n_a", "a.shown"), ("n_b", "b.shown"), ("n_both", "a.shown AND b.shown"))]) \
        .withColumn("lift", F.expr("CASE WHEN n_a > 0 AND n_b > 0 THEN CAST(n_both AS DOUBLE) * n_cases / (CAST(n_a AS DOUBLE) * n_b) END"))
