"""What each analyzer must recompute, read from the action log.

The log (``actions``) is append-only and ordered by ``action_id``. An analyzer's *inputs*
are the log entries whose output formats or output types meet its input formats or input
types; its *runs* are its own ``analyze`` entries. Time-scoped analyzers are stale over the
input spans no later run has covered; upload-scoped ("direct") analyzers are stale for the
uploads whose newest change no run has seen.

Every function works for all analyzers at once and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsledger.operators import intervals as iv

def _tags(df: DataFrame, id_cols: list[str], formats: str, types: str) -> DataFrame:
    ids = [iv.q(c) for c in id_cols]
    fmt = df.selectExpr(*ids, "'f' AS kind", f"explode(array_distinct({iv.q(formats)})) AS tag")
    typ = df.selectExpr(*ids, "'t' AS kind", f"explode(array_distinct({iv.q(types)})) AS tag")
    return fmt.unionByName(typ).filter("tag IS NOT NULL")


def input_actions(actions: DataFrame, analyzers: DataFrame, exclude_own_runs: bool = False) -> DataFrame:
    """One row per (analyzer, action) where the action feeds the analyzer.

    An action feeds an analyzer if its output formats share an element with the analyzer's
    input formats, or its output types share one with its input types (exact match).
    The join is on (kind, tag); of several matching tags only the least one is kept, by a
    filter rather than a second shuffle, so each pair appears once. Returns the action's
    columns with the analyzer's ``analyzer_id`` (the action's own analyzer, if any, is
    ``run_analyzer_id``).
    """
    empty = "CAST(array() AS ARRAY<STRING>)"
    an = analyzers.selectExpr("analyzer_id AS _an", f"coalesce(input_formats, {empty}) AS _in_f",
                              f"coalesce(input_types, {empty}) AS _in_t")
    an_tags = _tags(an, ["_an", "_in_f", "_in_t"], "_in_f", "_in_t")
    act = actions.withColumnRenamed("analyzer_id", "run_analyzer_id")
    cols = act.columns
    act_tags = _tags(
        act.selectExpr("*", f"coalesce(output_formats, {empty}) AS _out_f",
                       f"coalesce(output_types, {empty}) AS _out_t"),
        [*cols, "_out_f", "_out_t"], "_out_f", "_out_t",
    )
    j = act_tags.join(an_tags, ["kind", "tag"])
    out = j.filter("CASE WHEN kind = 'f' THEN tag = array_min(array_intersect(_out_f, _in_f)) "
                   "ELSE size(array_intersect(_out_f, _in_f)) = 0 "
                   "AND tag = array_min(array_intersect(_out_t, _in_t)) END")
    if exclude_own_runs:
        out = out.filter("NOT (action = 'analyze' AND run_analyzer_id <=> _an)")
    return out.selectExpr("_an AS analyzer_id", *[iv.q(c) for c in cols])


def current_code_runs(actions: DataFrame, analyzers: DataFrame) -> DataFrame:
    """Each analyzer's newest unbroken series of runs made with its current code.

    Runs by other code hide every older run, so going back to an earlier version does not
    restore runs from before the change. Computed with an aggregate (the newest other-code
    run per analyzer) and a join, which combines map-side and never sorts a whole timeline.
    """
    cur = analyzers.selectExpr("analyzer_id", "code_url AS _cur_url", "code_version AS _cur_ver")
    runs = actions.filter("action = 'analyze'").join(cur, "analyzer_id") \
        .selectExpr("*", "code_url <=> _cur_url AND code_version <=> _cur_ver AS _same")
    cutoff = runs.filter("NOT _same").groupBy("analyzer_id").agg(F.expr("max(action_id)").alias("_cutoff"))
    kept = runs.filter("_same").join(cutoff, "analyzer_id", "left") \
        .filter("_cutoff IS NULL OR action_id > _cutoff")
    return kept.drop("_cur_url", "_cur_ver", "_same", "_cutoff")


def same_code_runs(actions: DataFrame, analyzers: DataFrame) -> DataFrame:
    """Kept current-code runs with their snapshot bound and scope sizes."""
    runs = current_code_runs(actions, analyzers)
    return runs.select(
        "analyzer_id", "action_id", "max_action_id",
        F.coalesce(F.size("timespans"), F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce(F.size("upload_ids"), F.lit(0)).cast("long").alias("n_uploads"),
    ).withColumn("n_spans", F.when(F.col("n_spans") < 0, 0).otherwise(F.col("n_spans"))) \
     .withColumn("n_uploads", F.when(F.col("n_uploads") < 0, 0).otherwise(F.col("n_uploads")))


def stale_pieces(actions: DataFrame, analyzers: DataFrame, order: str = "log",
                 inputs: DataFrame | None = None) -> DataFrame:
    """Input spans of time-scoped analyzers minus the spans of later current-code runs.

    ``order='log'`` removes a run's spans from inputs logged at or before the run itself;
    ``order='snapshot'`` judges a run by the newest entry it saw (``max_action_id``), so
    input logged while it was working stays stale, and ignores an analyzer's own runs as
    its inputs. Late inputs are never dropped: an input logged after a run over its time is
    not cut by that run. The pieces are not merged yet. ``inputs`` may pass the analyzers'
    input actions when the caller has them already.

    Of inputs with the same span only the newest matters, and of runs over the same time only the one that
    saw most. So what is joined doesn't grow with the number of times that old data were marked or run again.
    """
    timed = analyzers.filter("NOT coalesce(direct, false)")
    if inputs is None:
        inputs = input_actions(actions, timed, exclude_own_runs=(order == "snapshot"))
    in_spans = iv.explode_spans(inputs, "timespans", ["analyzer_id", "action_id"]) \
        .groupBy("analyzer_id", "start", "stop").agg(F.max("action_id").alias("action_id"))
    runs = current_code_runs(actions, timed)
    bound = "action_id" if order == "log" else "max_action_id"
    run_spans = iv.explode_spans(runs.selectExpr("analyzer_id", f"{bound} AS _bound", "timespans"),
                                 "timespans", ["analyzer_id", "_bound"])
    return iv.subtract_intervals(in_spans, iv.newest_cover(run_spans, ["analyzer_id"], "_bound"), ["analyzer_id"], ["action_id"],
                                 condition="_bound >= action_id")


def stale_timespans(actions: DataFrame, analyzers: DataFrame, order: str = "log") -> DataFrame:
    """Merged stale ranges per time-scoped analyzer: ``analyzer_id, start, stop``."""
    return iv.coalesce_intervals(stale_pieces(actions, analyzers, order), ["analyzer_id"])


def stale_timespans_aligned(actions: DataFrame, analyzers: DataFrame, align=iv.align_hourly,
                            order: str = "log") -> DataFrame:
    """Stale ranges widened by ``align`` (a DataFrame -> DataFrame on start/stop), merged again.

    ``align`` must widen each span to a superset; then aligning the unmerged pieces and
    merging once covers exactly what merging, aligning and merging again would, with one
    merge instead of two.
    """
    return iv.coalesce_intervals(align(stale_pieces(actions, analyzers, order)), ["analyzer_id"])


def input_coverage(actions: DataFrame, analyzers: DataFrame, gap=None, count_col: str | None = None) -> DataFrame:
    """Merged spans of every input action of each analyzer, marking actions included."""
    spans = iv.explode_spans(input_actions(actions, analyzers), "timespans", ["analyzer_id"])
    return iv.coalesce_intervals(spans, ["analyzer_id"], gap=gap, count_col=count_col)


def input_bursts(actions: DataFrame, analyzers: DataFrame, gap=None) -> DataFrame:
    """Each analyzer's input bursts with ``newest``, the newest input in them: ``analyzer_id, start, stop, newest``.

    The spans of each format and type are merged once, whoever reads them. An analyzer then merges only these.
    """
    def newest(spans: DataFrame, keys: list[str], bursts: DataFrame) -> DataFrame:
        inside = iv.overlap_pairs(spans.withColumnsRenamed({"start": "_s", "stop": "_e"}), bursts, keys, ("_s", "_e"), ("start", "stop"))
        return inside.groupBy(*keys, "start", "stop").agg(F.max("newest").alias("newest"))

    tagged = _tags(actions, ["action_id", "timespans"], "output_formats", "output_types").withColumnRenamed("action_id", "newest")
    spans = iv.explode_spans(tagged, "timespans", ["kind", "tag", "newest"])
    shared = newest(spans, ["kind", "tag"], iv.coalesce_intervals(spans, ["kind", "tag"], gap=gap))
    read = shared.join(_tags(analyzers, ["analyzer_id"], "input_formats", "input_types"), ["kind", "tag"]).drop("kind", "tag")
    return newest(read, ["analyzer_id"], iv.coalesce_intervals(read, ["analyzer_id"], gap=gap))


def stale_bursts(actions: DataFrame, analyzers: DataFrame, gap=None, inputs: DataFrame | None = None,
                 order: str = "log") -> DataFrame:
    """Whole input bursts (input spans grouped at most ``gap`` apart) touching a stale range.

    ``order`` judges runs as in ``stale_pieces``. By default most bursts are judged as a whole: one with an input
    newer than all runs that touch it is stale, and one that a single run covered after its newest input is
    not. Only analyzers with other bursts are paired with their inputs one by one.
    """
    timed = analyzers.filter(~F.coalesce(F.col("direct"), F.lit(False)))
    if inputs is not None or order != "log":
        inputs = input_actions(actions, timed, exclude_own_runs=(order == "snapshot")) if inputs is None else \
            inputs.join(timed.select("analyzer_id"), "analyzer_id", "left_semi")
        bursts = iv.coalesce_intervals(iv.explode_spans(inputs, "timespans", ["analyzer_id"]), ["analyzer_id"], gap=gap)
        stale = iv.coalesce_intervals(stale_pieces(actions, timed, order, inputs=inputs), ["analyzer_id"])
        return iv.touching_islands(bursts, stale, ["analyzer_id"])
    bursts = input_bursts(actions, timed, gap).checkpoint()
    runs = iv.explode_spans(current_code_runs(actions, timed).withColumnRenamed("action_id", "_run"), "timespans",
                            ["analyzer_id", "_run"], "_s", "_e")
    seen = iv.overlap_pairs(bursts, runs, ["analyzer_id"], ("start", "stop"), ("_s", "_e")) \
        .groupBy("analyzer_id", "start", "stop").agg(
            F.max("_run").alias("_last"), F.expr("bool_or(_s <= start AND stop <= _e AND _run >= newest)").alias("_covered"))
    judged = bursts.join(seen, ["analyzer_id", "start", "stop"], "left").filter("NOT coalesce(_covered, false)") \
        .selectExpr("analyzer_id", "start", "stop", "_last IS NULL OR newest > _last AS _stale").checkpoint()
    whole, unsure = judged.filter("_stale").drop("_stale"), judged.filter("NOT _stale").drop("_stale")
    if unsure.isEmpty():
        return whole
    some = timed.join(unsure, "analyzer_id", "left_semi")
    stale = iv.coalesce_intervals(stale_pieces(actions, some), ["analyzer_id"])
    return whole.unionByName(iv.touching_islands(unsure, stale, ["analyzer_id"]))


def upload_state(actions: DataFrame) -> DataFrame:
    """Per admitted upload: admitting action, newest change and current validity.

    Upload and marking actions concern the first element of their ``upload_ids``. One
    aggregate: the smallest ``upload`` id, and the newest action by ``max_by``.
    """
    marks = actions.filter(F.col("action").isin("upload", "marked_valid", "marked_invalid")) \
        .select(F.try_element_at("upload_ids", F.lit(1)).alias("upload_id"), "action_id", "action") \
        .filter(F.col("upload_id").isNotNull())
    st = marks.groupBy("upload_id").agg(
        F.min(F.when(F.col("action") == "upload", F.col("action_id"))).alias("admit_action_id"),
        F.max("action_id").alias("last_action_id"),
        F.max_by("action", "action_id").alias("_last"),
    )
    return st.filter(F.col("admit_action_id").isNotNull()).select(
        "upload_id", "admit_action_id", "last_action_id",
        (F.col("_last") != "marked_invalid").alias("valid"),
    )


def upload_state_as_of(actions: DataFrame, bound_col: str, scoped: DataFrame) -> DataFrame:
    """Validity of uploads as of a per-row log bound.

    ``scoped`` has ``upload_id`` and the bound column. Returns ``scoped`` with
    ``admit_action_id`` and ``valid_at_bound`` for uploads whose ``upload`` action lies at or
    before the bound (a negative bound means any admitted upload, with validity as of now).
    """
    marks = actions.filter(F.col("action").isin("upload", "marked_valid", "marked_invalid")) \
        .select(F.try_element_at("upload_ids", F.lit(1)).alias("upload_id"), "action_id", "action") \
        .filter(F.col("upload_id").isNotNull())
    j = scoped.join(marks, "upload_id")
    in_bound = (F.col(bound_col) < 0) | (F.col("action_id") <= F.col(bound_col))
    keys = [c for c in scoped.columns]
    agg = j.filter(in_bound).groupBy(*keys).agg(
        F.min(F.when(F.col("action") == "upload", F.col("action_id"))).alias("admit_action_id"),
        F.max_by("action", "action_id").alias("_last"),
    )
    return agg.filter(F.col("admit_action_id").isNotNull()) \
        .withColumn("valid_at_bound", F.col("_last") != "marked_invalid").drop("_last")


def pending_uploads(actions: DataFrame, analyzers: DataFrame, require_no_types: bool = True,
                    inputs: DataFrame | None = None) -> DataFrame:
    """Uploads whose newest change no current-code run of an upload-scoped analyzer has seen.

    An upload is pending unless some kept run lists it with ``max_action_id`` at least the
    upload's newest input action id. Uploads marked invalid are pending too, since their
    output must be withdrawn. A theta anti-join on (analyzer, upload). ``inputs`` may pass
    input actions the caller has already found for a superset of the analyzers.
    """
    direct = analyzers.filter(F.coalesce(F.col("direct"), F.lit(False)))
    if require_no_types:
        direct = direct.filter(F.coalesce(F.size("input_types"), F.lit(0)) <= 0)
    inputs = input_actions(actions, direct) if inputs is None else \
        inputs.join(direct.select("analyzer_id"), "analyzer_id", "left_semi")
    inputs = inputs.filter(F.try_element_at("upload_ids", F.lit(1)).isNotNull())
    last = inputs.groupBy("analyzer_id", F.try_element_at("upload_ids", F.lit(1)).alias("upload_id")) \
        .agg(F.max("action_id").alias("last_action_id"))
    runs = current_code_runs(actions, direct).select(
        "analyzer_id", F.col("max_action_id").alias("_seen"), F.explode("upload_ids").alias("upload_id"))
    return last.join(runs, (last.analyzer_id == runs.analyzer_id) & (last.upload_id == runs.upload_id)
                     & (runs._seen >= last.last_action_id), "left_anti")


def high_water_mark(actions: DataFrame, analyzers: DataFrame, inputs: DataFrame | None = None) -> DataFrame:
    """Per analyzer: newest input id, newest current-code run's snapshot bound, and the greater."""
    inputs = input_actions(actions, analyzers) if inputs is None else inputs
    inp = inputs.groupBy("analyzer_id").agg(F.max("action_id").alias("input_mark"))
    run = current_code_runs(actions, analyzers).groupBy("analyzer_id").agg(
        F.max_by("max_action_id", "action_id").alias("run_mark"))
    out = analyzers.select("analyzer_id").join(inp, "analyzer_id", "left").join(run, "analyzer_id", "left")
    return out.select(
        "analyzer_id",
        F.coalesce("input_mark", F.lit(-1)).cast("long").alias("input_mark"),
        F.coalesce("run_mark", F.lit(-1)).cast("long").alias("run_mark"),
    ).withColumn("mark", F.greatest("input_mark", "run_mark"))


def analyzer_backlog(actions: DataFrame, analyzers: DataFrame) -> DataFrame:
    """One row per analyzer: stale range count or pending upload count, mark and has_work.

    The analyzers' input actions are found once and shared by the three parts.
    """
    inputs = input_actions(actions, analyzers)
    timed = analyzers.filter("NOT coalesce(direct, false)")
    timed_inputs = inputs.join(timed.select("analyzer_id"), "analyzer_id", "left_semi")
    ranges = iv.coalesce_intervals(stale_pieces(actions, timed, inputs=timed_inputs), ["analyzer_id"]) \
        .groupBy("analyzer_id").agg(F.count(F.lit(1)).alias("_r"))
    pend = pending_uploads(actions, analyzers, require_no_types=False, inputs=inputs) \
        .groupBy("analyzer_id").agg(F.count(F.lit(1)).alias("_p"))
    mark = high_water_mark(actions, analyzers, inputs).select("analyzer_id", F.col("mark").alias("high_water_mark"))
    base = analyzers.select("analyzer_id", F.coalesce("direct", F.lit(False)).alias("_direct"))
    out = base.join(ranges, "analyzer_id", "left").join(pend, "analyzer_id", "left").join(mark, "analyzer_id", "left")
    stale_ranges = F.when(~F.col("_direct"), F.coalesce("_r", F.lit(0))).cast("long")
    pending = F.when(F.col("_direct"), F.coalesce("_p", F.lit(0))).cast("long")
    return out.select(
        "analyzer_id", stale_ranges.alias("stale_ranges"), pending.alias("pending_uploads"),
        "high_water_mark",
        (F.coalesce(stale_ranges, pending) > 0).alias("has_work"),
    )


def latest_actions(actions: DataFrame, analyzers: DataFrame, k: int = 3) -> DataFrame:
    """Per analyzer, its ``k`` newest input actions and ``k`` newest runs (any code).

    The top-k is the feature here; Spark plans ``row_number() <= k`` as a group limit that
    keeps only ``k`` rows per group before the final sort.
    """
    inp = input_actions(actions, analyzers).select("analyzer_id", F.lit("input").alias("role"), "action_id")
    runs = actions.filter(F.col("action") == "analyze").join(analyzers.select("analyzer_id"), "analyzer_id") \
        .select("analyzer_id", F.lit("run").alias("role"), "action_id")
    both = inp.unionByName(runs)
    w = Window.partitionBy("analyzer_id", "role").orderBy(F.desc("action_id"))
    return both.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k) \
        .select("analyzer_id", "role", F.col("rank").cast("int"), "action_id")


def code_change_invalidations(actions: DataFrame, analyzers: DataFrame) -> DataFrame:
    """Analyzers whose newest run used other code than theirs, hiding all earlier runs."""
    runs = actions.filter(F.col("action") == "analyze")
    newest = runs.groupBy("analyzer_id").agg(
        F.max_by(F.struct("code_url", "code_version"), "action_id").alias("_run"),
        F.count(F.lit(1)).alias("n_hidden_runs"),
    )
    j = newest.join(analyzers.select("analyzer_id", "code_url", "code_version"), "analyzer_id")
    changed = ~(F.col("_run.code_url").eqNullSafe(F.col("code_url"))
                & F.col("_run.code_version").eqNullSafe(F.col("code_version")))
    return j.filter(changed).select(
        "analyzer_id", F.col("_run.code_version").alias("run_code_version"),
        F.col("code_version").alias("current_code_version"), "n_hidden_runs")


def run_coverage(actions: DataFrame) -> DataFrame:
    """Merged spans covered by each analyzer's logged runs, whatever their code."""
    runs = actions.filter(F.col("action") == "analyze")
    return iv.coalesce_intervals(iv.explode_spans(runs, "timespans", ["analyzer_id"]), ["analyzer_id"])


def covered_or_declared(actions: DataFrame, run_scopes: DataFrame) -> DataFrame:
    """Union per analyzer of logged run spans and spans of finished, uncommitted runs."""
    logged = iv.explode_spans(actions.filter(F.col("action") == "analyze"), "timespans", ["analyzer_id"])
    declared = iv.explode_spans(run_scopes, "timespans", ["analyzer_id"])
    return iv.union_intervals(logged, declared, ["analyzer_id"])


def uncovered_input_time(actions: DataFrame, analyzers: DataFrame) -> DataFrame:
    """Merged input coverage minus merged coverage of all runs, per analyzer."""
    cover = input_coverage(actions, analyzers)
    runs = run_coverage(actions).join(analyzers.select("analyzer_id"), "analyzer_id")
    return iv.subtract_intervals(cover, runs, ["analyzer_id"])


def late_uploads(actions: DataFrame, analyzers: DataFrame) -> DataFrame:
    """Upload actions whose span an earlier run of a time-scoped reader had already covered."""
    timed = analyzers.filter(~F.coalesce(F.col("direct"), F.lit(False)))
    ups = actions.filter(F.col("action") == "upload").select(
        F.try_element_at("upload_ids", F.lit(1)).alias("upload_id"), F.col("action_id").alias("_uid"),
        F.try_element_at("output_formats", F.lit(1)).alias("format"), F.try_element_at("timespans", F.lit(1)).alias("_sp"))
    readers = timed.select("analyzer_id", F.explode("input_formats").alias("format"))
    ua = ups.join(readers, "format").select(
        "analyzer_id", "upload_id", "_uid", F.col("_sp.start").alias("_us"), F.col("_sp.stop").alias("_ue"))
    runs = iv.explode_spans(
        actions.filter(F.col("action") == "analyze").select("analyzer_id", F.col("action_id").alias("_rid"),
                                                            "timespans"),
        "timespans", ["analyzer_id", "_rid"], "_rs", "_re")
    pairs = iv.overlap_pairs(ua, runs, ["analyzer_id"], ("_us", "_ue"), ("_rs", "_re"),
                             condition="_rid < _uid")
    return pairs.groupBy("upload_id", "analyzer_id").agg(
        F.countDistinct("_rid").alias("n_runs"), F.max("_rid").alias("last_run_id"))


def analyzer_lag(actions: DataFrame, analyzers: DataFrame) -> DataFrame:
    """How far each analyzer trails its inputs, in log positions and in data time.

    ``behind_actions`` is the newest input's id minus the snapshot bound of the newest
    current-code run (never negative); ``behind_time`` is the latest stop among input spans
    minus the latest stop its current-code runs covered, null when either is missing.
    """
    marks = high_water_mark(actions, analyzers)
    inputs = iv.explode_spans(input_actions(actions, analyzers), "timespans", ["analyzer_id"])
    newest_input = inputs.groupBy("analyzer_id").agg(F.expr("max(stop)").alias("_in_stop"))
    runs = iv.explode_spans(current_code_runs(actions, analyzers), "timespans", ["analyzer_id"])
    covered = runs.groupBy("analyzer_id").agg(F.expr("max(stop)").alias("_run_stop"))
    return marks.join(newest_input, "analyzer_id", "left").join(covered, "analyzer_id", "left").selectExpr(
        "analyzer_id", "input_mark", "run_mark",
        "greatest(input_mark - run_mark, 0) AS behind_actions",
        "CAST(unix_micros(_in_stop) - unix_micros(_run_stop) AS DOUBLE) / 1e6 AS behind_time_s")
