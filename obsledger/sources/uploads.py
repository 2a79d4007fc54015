"""Selecting uploads for a run and loading their raw payloads.

An upload names its bytes in one of two ways: a container entry (``path`` of a container
plus ``seq_key``) or a whole file (``path``, with ``file_name`` its base name). Payloads
are read once and equi-joined to the uploads that name them, so every file or container is
scanned once however many uploads or runs it serves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsledger.operators import intervals as iv
from obsledger.operators import staleness as st
from obsledger.sources.raw_files import measurement, probe_lines


def _run_formats(runs: DataFrame, analyzers: DataFrame) -> DataFrame:
    return runs.join(analyzers.select("analyzer_id", F.explode("input_formats").alias("format")),
                     "analyzer_id").dropDuplicates(["run_id", "format"])


def _guard_as_of(cands: DataFrame, actions: DataFrame, bound: str, allow_unset: bool) -> DataFrame:
    """Keep (run, upload) pairs admitted at or before the bound and valid as of it."""
    scoped = cands.select("run_id", "upload_id", bound).distinct()
    state = st.upload_state_as_of(actions, bound, scoped)
    return state.filter("valid_at_bound").select("run_id", "upload_id", "admit_action_id")


def uploads_by_timespan(run_scopes: DataFrame, analyzers: DataFrame, uploads: DataFrame,
                        actions: DataFrame) -> DataFrame:
    """For time-scoped runs, admitted, valid uploads of their formats lying wholly in one span.

    The bound is the run's ``max_action_id``; a negative bound means any admitted upload
    with its validity as of now.
    """
    runs = run_scopes.filter(F.coalesce(F.size("timespans"), F.lit(0)) > 0)
    spans = iv.explode_spans(_run_formats(runs, analyzers), "timespans", ["run_id", "format", "max_action_id"],
                             "_s", "_e")
    ups = uploads.filter("complete")
    ups = iv.within_bounds(ups, "start_time", "stop_time", spans, "_s", "_e") \
        .select("upload_id", "format", F.col("start_time").alias("_us"), F.col("stop_time").alias("_ue"))
    pairs = iv.overlap_pairs(ups, spans, ["format"], ("_us", "_ue"), ("_s", "_e")) \
        .filter((F.col("_s") <= F.col("_us")) & (F.col("_ue") <= F.col("_e")))
    cands = pairs.select("run_id", "upload_id", "format", F.col("max_action_id").alias("_bound"))
    ok = _guard_as_of(cands, actions, "_bound", True)
    return ok.join(cands.select("run_id", "upload_id", "format").distinct(), ["run_id", "upload_id"]) \
        .select("run_id", "upload_id", "format", "admit_action_id")


def uploads_by_id(run_scopes: DataFrame, analyzers: DataFrame, uploads: DataFrame, actions: DataFrame) -> DataFrame:
    """For upload-scoped runs, each listed upload (once) that passes the same guards."""
    runs = run_scopes.filter(F.coalesce(F.size("upload_ids"), F.lit(0)) > 0)
    listed = runs.select("run_id", "analyzer_id", F.col("max_action_id").alias("_bound"),
                         F.explode("upload_ids").alias("upload_id")).distinct()
    ups = uploads.filter("complete")
    cands = listed.join(ups.select("upload_id", "format"), "upload_id") \
        .join(analyzers.select("analyzer_id", F.explode("input_formats").alias("format")).distinct(),
              ["analyzer_id", "format"])
    ok = _guard_as_of(cands, actions, "_bound", True)
    return ok.join(cands.select("run_id", "upload_id", "format"), ["run_id", "upload_id"]) \
        .select("run_id", "upload_id", "format", "admit_action_id")


def uploads_where(uploads: DataFrame, actions: DataFrame, predicate: Column, guards: bool = True) -> DataFrame:
    """Uploads matching a caller's predicate; completeness, admission and validity guards on by default."""
    sel = uploads.filter(predicate)
    if guards:
        valid = st.upload_state(actions).filter("valid").select("upload_id")
        sel = sel.filter(F.coalesce(F.col("complete"), F.lit(False))).join(valid, "upload_id", "left_semi")
    return sel


def extra_field(name: str) -> Column:
    """A key of the ``extra`` JSON text; null when the text is null or unreadable."""
    return F.try_variant_get(F.try_parse_json(F.col("extra")), f"$.{name}", "string")


def sequence_entries(payloads: DataFrame, uploads: DataFrame) -> DataFrame:
    """Container entries joined to the uploads naming them by (path, seq_key)."""
    entries = payloads.filter(F.col("entry_key").isNotNull())
    ups = uploads.filter(F.col("seq_key").isNotNull()).select("upload_id", "path", F.col("seq_key").alias("entry_key"))
    return entries.join(ups, ["path", "entry_key"]).select(
        "upload_id", "path", "entry_key", "content", F.length("content").cast("long").alias("n_bytes"))


def whole_files(payloads: DataFrame, uploads: DataFrame) -> DataFrame:
    """Whole payload files joined to the uploads naming them by path and base name."""
    files = payloads.filter(F.col("entry_key").isNull()) \
        .withColumn("file_name", F.substring_index("path", "/", -1))
    ups = uploads.filter(F.col("seq_key").isNull()).select("upload_id", "path", "file_name")
    return files.join(ups, ["path", "file_name"]).select(
        "upload_id", "path", "content", F.length("content").cast("long").alias("n_bytes"))


def _named_payload_key(uploads: DataFrame) -> DataFrame:
    return uploads.select("upload_id", "path", F.col("seq_key").alias("entry_key"))


def upload_payloads(payloads: DataFrame, uploads: DataFrame) -> DataFrame:
    """Every upload with its payload, container entries and whole files together."""
    ups = _named_payload_key(uploads)
    j = ups.join(payloads, (ups.path == payloads.path) & ups.entry_key.eqNullSafe(payloads.entry_key))
    return j.select(ups.upload_id, F.when(ups.entry_key.isNotNull(), "entry").otherwise("file").alias("kind"),
                    ups.path, payloads.content)


def unmatched_payloads(payloads: DataFrame, uploads: DataFrame) -> DataFrame:
    """Payload rows no upload names, and uploads naming no payload row."""
    ups = _named_payload_key(uploads)
    p = payloads.select("path", "entry_key")
    cond = (p.path == ups.path) & p.entry_key.eqNullSafe(ups.entry_key)
    orphan = p.join(ups, cond, "left_anti").select(
        F.lit("payload").alias("side"), "path", "entry_key", F.lit(None).cast("string").alias("upload_id"))
    missing = ups.join(p, cond, "left_anti").select(
        F.lit("upload").alias("side"), "path", "entry_key", "upload_id")
    return orphan.unionByName(missing)


def upload_manifest(uploads: DataFrame, actions: DataFrame) -> DataFrame:
    """Admitted, valid uploads grouped by the file holding them, so each file is read once."""
    valid = st.upload_state(actions).filter("valid").select("upload_id")
    ups = uploads.join(valid, "upload_id", "left_semi")
    return ups.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_uploads"),
        F.array_sort(F.collect_set("upload_id")).alias("upload_ids"),
        F.max(F.col("seq_key").isNotNull()).alias("is_container"),
        F.min("start_time").alias("first_start"),
        F.max("stop_time").alias("last_stop"),
    )


NEWLINE = bytearray(b"\n")


def payload_digests(payloads: DataFrame) -> DataFrame:
    """Length, line count and SHA-256 of every payload, computed on the bytes."""
    c = F.col("content")
    n = F.octet_length(c)
    # 0x0A never occurs inside a multi-byte UTF-8 sequence, so counting it in the raw bytes
    # viewed as text is exact even for invalid UTF-8.
    newlines = n - F.octet_length(F.replace(c.cast("string"), F.lit("\n"), F.lit("")))
    trailing = F.when((n > 0) & (F.substring(c, -1, 1) != F.lit(NEWLINE)), 1).otherwise(0)
    return payloads.select("path", "entry_key", n.cast("long").alias("n_bytes"),
                           (newlines + trailing).cast("long").alias("n_lines"), F.sha2(c, 256).alias("sha256"))


def scope_ok(run_scopes: DataFrame) -> Column:
    n_sp = F.coalesce(F.size("timespans"), F.lit(0))
    n_up = F.coalesce(F.size("upload_ids"), F.lit(0))
    return (F.col("max_action_id") >= 0) & ((n_sp > 0) != (n_up > 0))


def load_run_uploads(run_scopes: DataFrame, analyzers: DataFrame, uploads: DataFrame, actions: DataFrame,
                     payloads: DataFrame) -> DataFrame:
    """For each declared run, its admitted, valid uploads in scope with their payload bytes.

    Validity is taken as of the run's snapshot bound, so loading repeats exactly. Uploads
    without payload drop out; ``missing_payloads`` lists them.
    """
    runs = run_scopes.filter(scope_ok(run_scopes))
    sel = uploads_by_timespan(runs, analyzers, uploads, actions).unionByName(uploads_by_id(runs, analyzers, uploads, actions))
    named = sel.select("run_id", "upload_id", "format", "admit_action_id").join(_named_payload_key(uploads), "upload_id")
    j = named.join(payloads, (named.path == payloads.path) & named.entry_key.eqNullSafe(payloads.entry_key))
    return j.select("run_id", "upload_id", named.path, "content",
                    F.length("content").cast("long").alias("n_bytes"), "format", "admit_action_id")


def missing_payloads(run_scopes, analyzers, uploads, actions, payloads) -> DataFrame:
    """Selected (run, upload) pairs whose payload is missing."""
    runs = run_scopes.filter(scope_ok(run_scopes))
    sel = uploads_by_timespan(runs, analyzers, uploads, actions).unionByName(uploads_by_id(runs, analyzers, uploads, actions))
    named = sel.select("run_id", "upload_id").join(_named_payload_key(uploads), "upload_id")
    p = payloads.select("path", "entry_key")
    return named.join(p, (named.path == p.path) & named.entry_key.eqNullSafe(p.entry_key), "left_anti")


def corrected_times(uploads: DataFrame, payloads: DataFrame) -> DataFrame:
    """Uploads whose time range is missing or leaves out some of their measurements: upload_id, start_time, stop_time.

    The new range is the smallest that holds the old bounds and all times measured. Uploads without measurements are left alone.
    """
    lines = probe_lines(uploads.filter("complete").select("upload_id", "path", "seq_key"), payloads, measurement)
    measured = lines.groupBy("upload_id").agg(F.min("m.time").alias("_first"), F.max("m.time").alias("_last"))
    return uploads.select("upload_id", F.col("start_time").alias("_s"), F.col("stop_time").alias("_e")).join(measured, "upload_id") \
        .selectExpr("upload_id", "least(_s, _e, _first) AS start_time", "greatest(_s, _e, _last) AS stop_time", "_s", "_e") \
        .filter("NOT (_s <=> start_time AND _e <=> stop_time)").drop("_s", "_e")


def repeated_uploads(uploads: DataFrame, actions: DataFrame) -> DataFrame:
    """Valid uploads of bytes that an earlier admitted one already names in the same format: upload_id, kept_upload_id."""
    state = st.upload_state(actions).filter("valid").select("upload_id", "admit_action_id")
    valid = uploads.filter("complete AND format IS NOT NULL").join(state, "upload_id") \
        .selectExpr("upload_id", "struct(path, seq_key, format) AS _bytes", "admit_action_id")
    first = valid.groupBy("_bytes").agg(F.min(F.struct("admit_action_id", "upload_id"))["upload_id"].alias("kept_upload_id"), F.count("*").alias("_n")) \
        .filter("_n > 1").select(F.col("_bytes").alias("_same"), "kept_upload_id")
    return valid.join(first, F.col("_bytes").eqNullSafe(F.col("_same"))).filter("upload_id <> kept_upload_id") \
        .select("upload_id", "kept_upload_id")
