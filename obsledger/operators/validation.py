"""Parsing and validation of the documents a run staged.

A staged row is one JSON object meant to hold exactly ``_id, conditions, time, path, value,
sources``. Rules are applied in order and a row reports only its first failure:

1. ``wrong fields``: not an object whose keys are exactly the six fields;
2. ``condition(s) not declared in output_types``: a condition the analyzer does not declare;
3. ``timespan``: time (instant, or both ends of a range), cut to whole seconds, not inside
   one closed span of the run's scope, a range with from after to, or a null or unreadable
   time;
4. ``path field is not a list``;
5. ``sources field is not a dict``.

``staged_docs`` keeps one row per distinct ``(run_id, raw)`` with its number of copies, and
row-level results are expanded again only where rows are listed. ``validate_docs`` takes every
staged row by itself, so a row is read, judged and counted in one pass without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsledger.operators import intervals as iv

# The six top-level fields of a staged observation, sorted.
REQUIRED_FIELDS = ["_id", "conditions", "path", "sources", "time", "value"]

WRONG_FIELDS = "wrong fields"
UNDECLARED = "condition(s) not declared in output_types"
TIMESPAN = "timespan"
PATH_NOT_LIST = "path field is not a list"
SOURCES_NOT_DICT = "sources field is not a dict"

# Errors kept per run before validation gives up listing them; one more is reported.
ERROR_CAP = 100

# Spans that are sent to every executor at most, about 40 bytes each.
BROADCAST_SPANS = 1 << 21


def _kind(path: str) -> str:
    """SQL text for the variant type of a field of the parsed document ``_v``."""
    return f"schema_of_variant(try_variant_get(_v, '{path}', 'variant'))"


def staged_docs(staged_rows: DataFrame) -> DataFrame:
    """One row per distinct (run_id, raw) with ``n_copies`` and the parsed parts."""
    return read_docs(staged_rows.groupBy("run_id", "raw").agg(F.expr("count(1)").alias("n_copies")))


def read_docs(docs: DataFrame) -> DataFrame:
    """Add the parsed parts of each document to run_id, raw and n_copies."""
    required = ", ".join(f"'{k}'" for k in REQUIRED_FIELDS)
    # The parsers stop where an object ends. As a field before another one, only a whole object can be read.
    whole = """json_object_keys(concat('{"doc":', raw, ',"end":0}')) <=> array('doc', 'end')"""
    return docs.selectExpr(
        "run_id", "raw", "n_copies", "get_json_object(raw, '$._id') AS doc_id",
        f"CASE WHEN {whole} THEN json_object_keys(raw) END AS keys", f"CASE WHEN {whole} THEN try_parse_json(raw) END AS _v",
    ).selectExpr(
        "*",
        f"keys IS NOT NULL AND array_sort(keys) = array({required}) AS fields_ok",
        f"{_kind('$.time')} AS _time_kind",
        f"{_kind('$.conditions')} AS _cond_kind",
        f"{_kind('$.path')} AS _path_kind",
        f"{_kind('$.sources')} AS _src_kind",
    )


def parsed_docs(docs: DataFrame) -> DataFrame:
    """Typed parts of staged documents: times, conditions, path, value text and sources."""
    is_range = "startswith(_time_kind, 'OBJECT')"

    def time(path: str) -> str:
        """A time with a date; a clock time alone would be taken as one of today."""
        text = f"try_variant_get(_v, '{path}', 'string')"
        return f"CASE WHEN {text} RLIKE '^ *[+-]?[0-9]{{4}}' THEN try_to_timestamp({text}) END"

    return docs.selectExpr(
        "*",
        f"{is_range} AS is_range",
        f"CASE WHEN {is_range} THEN {time('$.time.from')} "
        f"WHEN _time_kind = 'STRING' THEN {time('$.time')} END AS time_from",
        f"CASE WHEN {is_range} THEN {time('$.time.to')} END AS time_to",
        "CASE WHEN startswith(_cond_kind, 'ARRAY') "
        "THEN try_variant_get(_v, '$.conditions', 'array<string>') END AS conditions",
        "CASE WHEN startswith(_path_kind, 'ARRAY') THEN try_variant_get(_v, '$.path', 'array<string>') END AS path",
        "CASE WHEN schema_of_variant(try_variant_get(_v, '$.value', 'variant')) <> 'VOID' "
        "THEN to_json(try_variant_get(_v, '$.value', 'variant')) END AS value",
        "try_variant_get(_v, '$.sources.upl', 'array<bigint>') AS upl",
        "try_variant_get(_v, '$.sources.obs', 'array<string>') AS obs",
        "get_json_object(raw, '$.time') AS time_text",
    )


def resolve_upload_actions(run_scopes: DataFrame, actions: DataFrame) -> DataFrame:
    """Each (run, listed upload) with its admitting action id and first timespan."""
    listed = run_scopes.select("run_id", F.explode("upload_ids").alias("upload_id")).distinct()
    ups = actions.filter(F.col("action") == "upload").select(
        F.explode("upload_ids").alias("upload_id"), "action_id", F.try_element_at("timespans", F.lit(1)).alias("_sp"))
    first = ups.groupBy("upload_id").agg(F.min_by(F.struct("action_id", "_sp"), "action_id").alias("_a"))
    j = listed.join(first, "upload_id", "left")
    return j.select(
        "run_id", "upload_id", F.col("_a.action_id").alias("admit_action_id"),
        F.col("_a._sp.start").alias("start"), F.col("_a._sp.stop").alias("stop"),
        F.col("_a.action_id").isNotNull().alias("known"),
    )


def run_spans(run_scopes: DataFrame, actions: DataFrame) -> DataFrame:
    """The spans each run's staged rows must lie in: ``run_id, start, stop``.

    Time-scoped runs use their declared spans; upload-scoped runs use the time ranges of
    their listed, admitted uploads.
    """
    declared = iv.explode_spans(run_scopes, "timespans", ["run_id"])
    by_id = run_scopes.filter(F.coalesce(F.size("timespans"), F.lit(0)) <= 0)
    listed = resolve_upload_actions(by_id, actions).filter("known").select("run_id", "start", "stop")
    return declared.unionByName(listed)


def scope_checks(run_scopes: DataFrame) -> DataFrame:
    """Scope problems per run, first failing: no bound, no scope, both scopes, bad span."""
    n_sp = F.coalesce(F.size("timespans"), F.lit(0))
    n_up = F.coalesce(F.size("upload_ids"), F.lit(0))
    bad_span = F.coalesce(F.exists("timespans", lambda s: s.start.isNull() | s.stop.isNull() | (s.start > s.stop)),
                          F.lit(False))
    reason = (F.when(F.coalesce(F.col("max_action_id"), F.lit(-1)) < 0, "no snapshot bound")
              .when((n_sp <= 0) & (n_up <= 0), "no scope")
              .when((n_sp > 0) & (n_up > 0), "both scopes")
              .when(bad_span, "bad span"))
    return run_scopes.select("run_id", "analyzer_id", reason.alias("reason"))


def daily_spans(spans: DataFrame) -> DataFrame:
    """``run_id``, ``_day`` and ``_spans``: the spans of a run that reach into a day, without those inside another.

    A span begins with the day at the earliest, but keeps its end. So whatever begins on that day and lies in
    one span of the run lies in one of these.
    """
    days = iv.valid_intervals(spans).selectExpr(
        "run_id", "explode(sequence(CAST(start AS DATE), CAST(stop AS DATE))) AS _day", "start", "stop") \
        .selectExpr("run_id", "_day", "greatest(start, CAST(_day AS TIMESTAMP)) AS start", "stop") \
        .groupBy("run_id", "_day", "start").agg(F.max("stop").alias("stop"))
    earlier = "OVER (PARTITION BY run_id, _day ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return days.selectExpr("*", f"max(stop) {earlier} AS _reached").filter("_reached IS NULL OR stop > _reached") \
        .groupBy("run_id", "_day").agg(F.collect_list(F.struct("start", "stop")).alias("_spans"))


def mark_in_scope(rows: DataFrame, run_scopes: DataFrame, actions: DataFrame) -> DataFrame:
    """Add ``_in_scope``: whether a row's time, cut to whole seconds, lies inside one span of its run.

    Each row meets one list of spans, that of its run and day. The lists are broadcast unless they are very many, so
    the rows, which can be far more than all else, stay where they are.
    """
    spans = daily_spans(run_spans(run_scopes, actions)).checkpoint()
    if (spans.agg(F.sum(F.size("_spans"))).first()[0] or 0) <= BROADCAST_SPANS:
        spans = F.broadcast(spans)
    first = "date_trunc('second', time_from)"
    last = f"CASE WHEN is_range THEN date_trunc('second', time_to) ELSE {first} END"
    timed = rows.selectExpr("*", f"{first} AS _lo", f"{last} AS _hi", f"CAST({first} AS DATE) AS _day")
    inside = "coalesce(_lo <= _hi AND exists(_spans, s -> s.start <= _lo AND _hi <= s.stop), false) AS _in_scope"
    return timed.join(spans, ["run_id", "_day"], "left").selectExpr(*[iv.q(c) for c in rows.columns], inside)


def validate_docs(staged_rows: DataFrame, run_scopes: DataFrame, analyzers: DataFrame,
                  actions: DataFrame) -> DataFrame:
    """Staged docs with ``reason`` (first failed rule, null when valid), one row per staged row.

    Copies are not brought together here, as that would shuffle all that was staged.
    """
    docs = parsed_docs(read_docs(staged_rows.select("run_id", "raw", F.lit(1).cast("long").alias("n_copies"))))
    runs = run_scopes.select("run_id", "analyzer_id").join(
        analyzers.select("analyzer_id", "output_types"), "analyzer_id", "left")
    docs = docs.join(F.broadcast(runs.select("run_id", "output_types")), "run_id", "left")
    docs = mark_in_scope(docs, run_scopes, actions)
    undeclared = F.array_except(F.coalesce("conditions", F.array().cast("array<string>")),
                                F.coalesce("output_types", F.array().cast("array<string>")))
    cond_bad = F.col("conditions").isNull() | (F.size(undeclared) > 0)
    reason = (F.when(~F.col("fields_ok"), WRONG_FIELDS)
              .when(cond_bad, UNDECLARED)
              .when(~F.col("_in_scope"), TIMESPAN)
              .when(~F.coalesce(F.col("_path_kind").startswith("ARRAY"), F.lit(False)), PATH_NOT_LIST)
              .when(~F.coalesce(F.col("_src_kind").startswith("OBJECT"), F.lit(False)), SOURCES_NOT_DICT))
    return docs.withColumn("reason", reason).withColumn("undeclared", F.array_sort(F.array_distinct(undeclared)))


def expand_copies(df: DataFrame) -> DataFrame:
    """Repeat each distinct doc ``n_copies`` times, back to one row per staged row."""
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("n_copies").cast("int"))))


def staged_row_errors(checked: DataFrame) -> DataFrame:
    return expand_copies(checked.filter(F.col("reason").isNotNull())).select("run_id", "doc_id", "reason")


def validation_report(checked: DataFrame, run_scopes: DataFrame) -> DataFrame:
    """Per run: valid and failing row counts (copies counted), scope check and acceptance."""
    counts = checked.groupBy("run_id").agg(
        F.sum(F.when(F.col("reason").isNull(), F.col("n_copies")).otherwise(0)).alias("n_valid"),
        F.sum(F.when(F.col("reason").isNotNull(), F.col("n_copies")).otherwise(0)).alias("n_errors"),
    )
    scope = scope_checks(run_scopes).select("run_id", F.col("reason").isNull().alias("scope_ok"))
    out = scope.join(counts, "run_id", "left")
    return out.select(
        "run_id",
        F.coalesce("n_valid", F.lit(0)).cast("long").alias("n_valid"),
        F.coalesce("n_errors", F.lit(0)).cast("long").alias("n_errors"),
        "scope_ok",
        (F.col("scope_ok") & (F.coalesce("n_errors", F.lit(0)) == 0)).alias("accepted"),
    )


def first_errors(checked: DataFrame, cap: int = ERROR_CAP) -> DataFrame:
    """Per run, failures in (doc_id nulls first, raw) order, stopping at ``cap + 1`` rows.

    The ``cap + 1`` first distinct documents are taken with a per-run group limit, then
    copies are expanded and cut to ``cap + 1`` rows, so no run is ever sorted whole.
    """
    bad = checked.filter(F.col("reason").isNotNull())
    order = [F.col("doc_id").asc_nulls_first(), F.col("raw").asc()]
    w = Window.partitionBy("run_id").orderBy(*order)
    top = bad.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= cap + 1)
    w2 = Window.partitionBy("run_id").orderBy("_r")
    top = top.withColumn("_before", F.coalesce(F.sum("n_copies").over(w2.rowsBetween(Window.unboundedPreceding, -1)),
                                               F.lit(0)))
    rows = expand_copies(top.filter(F.col("_before") < cap + 1)) \
        .withColumn("rank", (F.col("_before") + F.col("_copy")).cast("int")) \
        .filter(F.col("rank") <= cap + 1)
    return rows.select("run_id", "rank", "doc_id", "reason")


def check_fields(staged_rows: DataFrame) -> DataFrame:
    docs = staged_docs(staged_rows).filter(~F.col("fields_ok"))
    return expand_copies(docs).select("run_id", "doc_id", F.size("keys").cast("int").alias("n_keys"))


def check_conditions(staged_rows: DataFrame, run_scopes: DataFrame, analyzers: DataFrame) -> DataFrame:
    docs = parsed_docs(staged_docs(staged_rows)).filter(F.col("_cond_kind").isin("ARRAY<STRING>", "ARRAY<VOID>")
                                                        & F.col("conditions").isNotNull())
    declared = run_scopes.select("run_id", "analyzer_id").join(
        analyzers.select("analyzer_id", "output_types"), "analyzer_id").select("run_id", "output_types")
    j = docs.join(declared, "run_id", "left")
    und = F.array_sort(F.array_distinct(F.array_except(
        "conditions", F.coalesce("output_types", F.array().cast("array<string>")))))
    bad = j.withColumn("undeclared", und).filter(F.size("undeclared") > 0)
    return expand_copies(bad).select("run_id", "doc_id", "undeclared")


def check_time_scope(staged_rows: DataFrame, run_scopes: DataFrame, actions: DataFrame) -> DataFrame:
    docs = parsed_docs(staged_docs(staged_rows)).filter(F.col("_v").isNotNull()
                                                        & F.schema_of_variant("_v").startswith("OBJECT"))
    bad = mark_in_scope(docs, run_scopes, actions).filter("NOT _in_scope")
    return expand_copies(bad).select("run_id", "doc_id", "time_text")


def check_shape(staged_rows: DataFrame) -> DataFrame:
    docs = staged_docs(staged_rows).filter(
        F.col("keys").isNotNull() & F.array_contains("keys", "path") & F.array_contains("keys", "sources"))
    reason = (F.when(~F.coalesce(F.col("_path_kind").startswith("ARRAY"), F.lit(False)), PATH_NOT_LIST)
              .when(~F.coalesce(F.col("_src_kind").startswith("OBJECT"), F.lit(False)), SOURCES_NOT_DICT))
    bad = docs.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    return expand_copies(bad).select("run_id", "doc_id", "reason")


STRING_ARRAY_KINDS = ["ARRAY<STRING>", "ARRAY<VOID>"]


def typed_staged_rows(staged_rows: DataFrame, run_scopes: DataFrame) -> DataFrame:
    """Readable staged documents of declared runs as typed observation rows, one per copy.

    Readable: exactly the six fields, ``conditions`` and ``path`` arrays of strings,
    ``sources`` an object and ``time`` an ISO text or an object with ``from`` and ``to``.
    Times keep their fractions; ``value`` is the JSON text of the value, null for JSON null.
    """
    docs = parsed_docs(staged_docs(staged_rows)).filter(
        F.col("fields_ok") & F.col("_cond_kind").isin(STRING_ARRAY_KINDS) & F.col("_path_kind").isin(STRING_ARRAY_KINDS)
        & F.col("_src_kind").startswith("OBJECT") & F.col("time_from").isNotNull()
        & (~F.col("is_range") | F.col("time_to").isNotNull()))
    docs = docs.join(run_scopes.select("run_id", "analyzer_id"), "run_id")
    return expand_copies(docs).select(
        "run_id", "doc_id", "analyzer_id", "conditions", "time_from", "time_to", "is_range", "path",
        "value", "upl", "obs")


def rows_in_scope(rows: DataFrame, run_scopes: DataFrame, actions: DataFrame) -> DataFrame:
    """Typed rows whose time, cut to whole seconds, lies inside one span of their run.

    Analyzers use it to keep what they emit inside the scope they declared, so that records
    that are dirty or lie outside their upload's range do not reject the whole run.
    """
    return mark_in_scope(rows, run_scopes, actions).filter("_in_scope").drop("_in_scope")
