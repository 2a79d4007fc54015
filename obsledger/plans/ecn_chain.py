"""Two chained analyzers kept current while the upload log arrives: ECN probes, and conditions per target and day.

The first analyzer turns each line of an ECN upload into an observation that the target worked or broke.
The second finds per target and UTC day whether breakage depends on the path (both kinds occur) or on the site
(all broken). After each portion of the log, only uploads whose validity changed are loaded,
retired or revived, and only the days of targets in them are judged again.

Rows are never deleted. All observations of an upload change together, so their history is kept per
upload. The history of a target's day has a row for each change: a condition that became
valid, or the end of the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsledger.operators import intervals as iv
from obsledger.operators import staleness as st
from obsledger.session import new_run_dir
from obsledger.sources.ledger import STATE_SCHEMAS, Ledger
from obsledger.sources.raw_files import probe_lines

FORMAT = "ecn-probe-ndjson"
PROBES, DAYS = "ecn-probes", "ecn-days"
WORKS, BROKEN = "ecn.connectivity.works", "ecn.connectivity.broken"
PATH_DEPENDENT, SITE_DEPENDENT = "ecn.path.dependent", "ecn.site.dependent"


def _newest(ledger: Ledger) -> int:
    return ledger.actions().agg(F.coalesce(F.max("action_id"), F.lit(-1))).first()[0]


def _log_run(ledger: Ledger, action_id: int, bound: int, analyzer: str, types: list[str], spans: DataFrame) -> None:
    """Log a run with the merged time it covered. Data that a run wrote counts from here on."""
    merged = iv.coalesce_intervals(spans.withColumn("_k", F.lit(0)), ["_k"], gap=iv.DAY)
    run = merged.agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("timespans")).withColumns({
        "action_id": F.lit(action_id).cast("long"), "action": F.lit("analyze"), "output_types": F.array(*map(F.lit, types)),
        "analyzer_id": F.lit(analyzer), "max_action_id": F.lit(bound).cast("long")})
    missing = {f.name: F.lit(None).cast(f.dataType) for f in STATE_SCHEMAS["actions"].fields if f.name not in run.columns}
    ledger.append_actions(run.withColumns(missing), f"run-{action_id}")


def _logged(ledger: Ledger, name: str) -> DataFrame:
    return ledger.state(name).join(ledger.committed_ids(), "action_id", "left_semi")


def _last(rows: DataFrame, *keys: str) -> DataFrame:
    """The newest row of each key."""
    rest = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), "action_id").alias("_last")).select(*keys, "_last.*")


def refresh_probes(ledger: Ledger, label: str) -> DataFrame | None:
    """Load, revive or retire the uploads that a portion of the log changed. Returns them, or None if there are none."""
    bound = _newest(ledger)
    portion = ledger.spark.read.schema(STATE_SCHEMAS["actions"]).parquet(ledger.batch_path("actions", label))
    touched = portion.filter("action <> 'analyze'").select(F.explode("upload_ids").alias("upload_id")).distinct()
    now = st.upload_state(ledger.actions()).join(touched, "upload_id", "left_semi").select("upload_id", "valid")
    before = _last(_logged(ledger, "ecn_probe_history"), "upload_id").select("upload_id", F.col("valid").alias("_was"))
    changed = ledger.base("uploads").filter(f"complete AND format = '{FORMAT}'").join(now, "upload_id") \
        .join(before, "upload_id", "left").filter("valid <> coalesce(_was, false)").checkpoint()
    if changed.isEmpty():
        return None
    run = bound + 1
    # An upload is loaded when it first becomes valid, and kept.
    lines = probe_lines(changed.filter("_was IS NULL").select("upload_id", "path", "seq_key"), ledger.base("payloads"))
    probes = lines.filter("m.time IS NOT NULL AND m.sip IS NOT NULL AND m.dip IS NOT NULL AND m.ok IS NOT NULL") \
        .selectExpr("upload_id", "line_no", "m.dip", "CAST(m.time AS DATE) AS day", "m.ok", f"{run}L AS action_id")
    ledger.append_batch("ecn_probes", probes, label)
    ledger.append_batch("ecn_probe_history", changed.selectExpr("upload_id", "valid", f"{run}L AS action_id"), label)
    _log_run(ledger, run, bound, PROBES, [WORKS, BROKEN], changed.selectExpr("start_time AS start", "stop_time AS stop"))
    return changed.select("upload_id")


def refresh_days(ledger: Ledger, changed: DataFrame, label: str) -> None:
    """Judge again the days of targets that have probes in ``changed`` uploads."""
    bound = _newest(ledger)
    probes = _logged(ledger, "ecn_probes")
    stale = probes.join(changed, "upload_id", "left_semi").select("dip", "day").distinct().checkpoint()
    valid = _last(_logged(ledger, "ecn_probe_history"), "upload_id").filter("valid").select("upload_id")
    counts = probes.join(stale, ["dip", "day"], "left_semi").join(valid, "upload_id", "left_semi").groupBy("dip", "day").agg(
        F.count_if("ok").alias("n_working"), F.count_if(~F.col("ok")).alias("n_broken")).filter("n_broken > 0") \
        .selectExpr("*", f"IF(n_working > 0, '{PATH_DEPENDENT}', '{SITE_DEPENDENT}') AS condition")
    held = current_days(ledger).join(stale, ["dip", "day"], "left_semi") \
        .selectExpr("dip", "day", "struct(condition, n_working, n_broken) AS _held")
    both = stale.join(counts.selectExpr("dip", "day", "struct(condition, n_working, n_broken) AS _new"), ["dip", "day"], "left") \
        .join(held, ["dip", "day"], "left").filter("NOT (_new <=> _held)")
    changes = both.selectExpr("dip", "day", "coalesce(_new, _held) AS r", "_new IS NOT NULL AS valid").selectExpr(
        "dip", "day", "r.condition", "r.n_working", "r.n_broken", "valid", f"{bound + 1}L AS action_id")
    ledger.append_batch("ecn_days", changes, label)
    _log_run(ledger, bound + 1, bound, DAYS, [PATH_DEPENDENT, SITE_DEPENDENT],
             stale.selectExpr("CAST(day AS TIMESTAMP) AS start", "CAST(day AS TIMESTAMP) AS stop").distinct())


def current_days(ledger: Ledger) -> DataFrame:
    """What the second analyzer holds now: dip, day, condition, n_working, n_broken."""
    return _last(_logged(ledger, "ecn_days"), "dip", "day").filter("valid") \
        .select("dip", "day", "condition", "n_working", "n_broken")


def catch_up(ledger: Ledger, entries: DataFrame, label: str) -> None:
    """Take in a portion of the upload log and let both analyzers catch up."""
    ledger.take_in(entries, label)
    if ledger.has_batch("actions", label) and (changed := refresh_probes(ledger, label)) is not None:
        refresh_days(ledger, changed, label)


def replay(ledger: Ledger, log: DataFrame, portions: int = 4) -> DataFrame:
    """Feed the upload entries of a log to an empty ledger in about equal portions, in order."""
    entries = log.filter("action IN ('upload', 'marked_valid', 'marked_invalid')")
    shares = [n / portions for n in range(1, portions)]
    cuts = entries.agg(F.percentile_approx("action_id", shares)).first()[0] or []
    for n, (low, high) in enumerate(zip([None, *cuts], [*cuts, None])):
        part = entries.filter(F.lit(True) if low is None else F.col("action_id") > low) \
            .filter(F.lit(True) if high is None else F.col("action_id") <= high)
        catch_up(ledger, part, f"portion-{n}")
    return current_days(ledger)


def rebuild_ecn_chain(spark: SparkSession, root: str) -> DataFrame:
    """Conditions per target and day, after the whole upload log was replayed in four portions."""
    ledger = Ledger(spark, root, new_run_dir(spark, "ecn-chain"), log_from_base=False)
    return replay(ledger, ledger.base("actions"))
