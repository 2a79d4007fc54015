"""Checks of the whole store: integrity rules, replayed histories, and publishing it with its lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsledger.operators import staleness as st
from obsledger.operators.store import current, lineage_uploads


def broken_rules(observations: DataFrame, actions: DataFrame, analyzers: DataFrame) -> DataFrame:
    """One row per observation and rule of the store that it breaks: obs_id, analyzer_id, rule.

    * ``unlogged change``: its history names an id that is no run of its analyzer;
    * ``out of scope``: a run that changed it covered time spans, but none holds the observation's whole time;
    * ``undeclared condition``: the run that made it didn't declare one of its conditions;
    * ``unknown source``: it derives from an upload or observation that doesn't exist;
    * ``unseen source``: it derives from an upload logged after what the run that made it saw;
    * ``dropped format``: it is current, but its analyzer no longer reads the format of one of its uploads.

    Missing rows and null values break no other rule than the first and the fourth.
    """
    runs = actions.filter("action = 'analyze'").selectExpr(
        "action_id", "analyzer_id AS _by", "timespans", "output_types", "max_action_id")
    changes = observations.selectExpr("obs_id", "analyzer_id", "conditions", "time_from", "coalesce(time_to, time_from) AS time_to",
                                      "array_max(sources.upl) AS _newest", "size(action_ids) AS _n",
                                      "posexplode(action_ids) AS (_pos, _entry)") \
        .selectExpr("*", "_entry.id AS action_id", "_pos = _n - 1 AS _creation").drop("_entry").filter("action_id IS NOT NULL") \
        .join(runs.withColumnRenamed("_by", "analyzer_id").withColumn("_logged", F.lit(True)), ["action_id", "analyzer_id"], "left")
    inside = "s.start <= time_from AND time_from <= s.stop AND s.start <= time_to AND time_to <= s.stop"
    of_changes = changes.selectExpr("obs_id", "analyzer_id", f"""explode(array(
        CASE WHEN _logged IS NULL THEN 'unlogged change' END,
        CASE WHEN timespans IS NOT NULL AND NOT coalesce(exists(timespans, s -> coalesce({inside}, false)), false) THEN 'out of scope' END,
        CASE WHEN _creation AND size(array_except(filter(conditions, c -> c IS NOT NULL), output_types)) > 0
             THEN 'undeclared condition' END,
        CASE WHEN _creation AND _newest > max_action_id THEN 'unseen source' END)) AS rule""")

    admitted = actions.filter("action = 'upload'").selectExpr("action_id AS _upl", "output_formats", "true AS _known")
    uploads = observations.selectExpr("obs_id", "analyzer_id", "coalesce(action_ids[0].valid, false) AS _current",
                                      "explode(sources.upl) AS _upl").filter("_upl IS NOT NULL") \
        .join(admitted, "_upl", "left").join(analyzers.select("analyzer_id", "input_formats"), "analyzer_id", "left")
    of_uploads = uploads.selectExpr("obs_id", "analyzer_id", """explode(array(
        CASE WHEN _known IS NULL THEN 'unknown source' END,
        CASE WHEN _current AND size(array_intersect(filter(output_formats, f -> f IS NOT NULL), input_formats)) = 0
             THEN 'dropped format' END)) AS rule""")
    of_parents = observations.selectExpr("obs_id", "analyzer_id", "explode(sources.obs) AS _parent").filter("_parent IS NOT NULL") \
        .join(observations.selectExpr("obs_id AS _parent"), "_parent", "left_anti") \
        .selectExpr("obs_id", "analyzer_id", "'unknown source' AS rule")
    return of_changes.union(of_uploads).union(of_parents).filter("rule IS NOT NULL").distinct()


def committed_states(observations: DataFrame, actions: DataFrame) -> DataFrame:
    """Every observation valid as of every run of its analyzer: action_id, obs_id, analyzer_id, since_action_id.

    Histories become ranges of log positions in which an observation was valid, each listing its analyzer's runs in it.
    Of several entries with one id, the first listed counts.
    """
    # In order of ids, and the first listed of equal ones last.
    ordered = "array_sort(transform(filter(action_ids, e -> e.id IS NOT NULL), (e, k) -> named_struct('id', e.id, 'k', -k, 'valid', e.valid)))"
    ranges = observations.selectExpr("obs_id", "analyzer_id", f"{ordered} AS _h").selectExpr(
        "obs_id", "analyzer_id", "posexplode(_h) AS (_k, _e)", "_h") \
        .selectExpr("obs_id", "analyzer_id", "_e.id AS since_action_id", "_e.valid AS _valid", "get(_h, _k + 1).id - 1 AS _until")
    # One number per run. So a range costs the same however many log positions it spans.
    runs = actions.filter("action = 'analyze' AND analyzer_id IS NOT NULL").groupBy("analyzer_id").agg(F.collect_list("action_id").alias("_runs"))
    return ranges.filter("_valid").join(runs, "analyzer_id").selectExpr(
        "explode(filter(_runs, r -> r >= since_action_id AND (_until IS NULL OR r <= _until))) AS action_id", "obs_id", "analyzer_id", "since_action_id")


def changed_histories(observations: DataFrame, actions: DataFrame) -> DataFrame:
    """Observations whose history isn't what replaying their analyzer's runs gives: obs_id, analyzer_id, action_ids.

    A replay adds an entry at each run where an observation becomes valid or stops being so. So a history is
    the replayed one exactly if all its ids are runs of the analyzer, newest first, and its flags alternate, the oldest being true.
    """
    runs = actions.filter("action = 'analyze'").selectExpr("action_id AS _id", "analyzer_id")
    unknown = observations.selectExpr("obs_id", "analyzer_id", "explode(action_ids.id) AS _id").join(runs, ["_id", "analyzer_id"], "left_anti")
    n = "size(action_ids)"
    regular = (f"forall(transform(action_ids, (e, k) -> e.valid = ((({n} - k) % 2) = 1) "
               f"AND (k = 0 OR e.id < get(action_ids, k - 1).id)), ok -> coalesce(ok, false))")
    irregular = observations.filter(f"NOT {regular}").select("obs_id")
    return observations.join(unknown.select("obs_id").union(irregular), "obs_id", "left_semi").select("obs_id", "analyzer_id", "action_ids")


def with_lineage(observations: DataFrame, actions: DataFrame, uploads: DataFrame) -> DataFrame:
    """Current observations with the code that made them, the raw files they derive from, and whether any was retracted.

    Lineage follows source observations at any depth, current or not. Those in a cycle share their files.
    """
    spark = observations.sparkSession
    admitted = actions.filter("action = 'upload'").selectExpr("action_id AS _upl", "explode(upload_ids) AS upload_id") \
        .join(uploads.select("upload_id", "path"), "upload_id", "left") \
        .join(st.upload_state(actions).select("upload_id", "valid"), "upload_id", "left")
    files = current(observations).select("obs_id").join(lineage_uploads(spark, observations), "obs_id") \
        .select("obs_id", F.explode("upload_action_ids").alias("_upl")).join(admitted, "_upl") \
        .groupBy("obs_id").agg(F.array_sort(F.collect_set("path")).alias("raw_files"), F.expr("bool_or(NOT valid)").alias("has_retracted"))
    code = actions.filter("action = 'analyze'").selectExpr("action_id AS _made", "code_url", "code_version")
    return current(observations).withColumn("_made", F.expr("element_at(action_ids, -1).id")) \
        .join(code, "_made", "left").join(files, "obs_id", "left").selectExpr(
            "obs_id", "analyzer_id", "conditions", "time_from", "time_to", "path", "value", "code_url", "code_version",
            "coalesce(raw_files, CAST(array() AS ARRAY<STRING>)) AS raw_files", "coalesce(has_retracted, false) AS has_retracted")
