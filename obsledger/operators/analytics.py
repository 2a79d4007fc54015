"""Audits and reports over the store: value rules, path addresses, counts, medians, sketches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsledger.operators import intervals as iv
from obsledger.operators import staleness as st
from obsledger.operators.store import current
from obsledger.sources.uploads import extra_field

# Value rules per condition: (condition, kind, min, max); None means no bound.
VALUE_RULES = [
    ("tcp-ttl", "int", 0.0, 255.0),
    ("udp-ttl", "int", 0.0, 255.0),
    ("tcp-rtt", "float", 0.0, None),
    ("udp-rtt", "float", 0.0, None),
    ("tcp-rtt-max", "float", 0.0, None),
    ("udp-rtt-max", "float", 0.0, None),
    ("tcp-rtt-min", "float", 0.0, None),
    ("udp-rtt-min", "float", 0.0, None),
    ("tcp-rtt-median", "float", None, None),
    ("udp-rtt-median", "float", None, None),
    ("dummy", "string", None, None),
]

# Round-trip conditions reported by the quantile sketch.
RTT_CONDITIONS = ["tcp-rtt", "udp-rtt", "tcp-rtt-max", "tcp-rtt-min", "udp-rtt-max", "udp-rtt-min"]

# ECN connectivity conditions summarised per target.
ECN_WORKS = "ecn.connectivity.works"
ECN_BROKEN = "ecn.connectivity.broken"
ECN_OFFLINE = "ecn.connectivity.offline"

# A JSON number without fraction or exponent, and one with either.
INT_TEXT = r"^-?(0|[1-9][0-9]*)$"
FLOAT_TEXT = r"^-?(0|[1-9][0-9]*)(\.[0-9]+([eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+)$"
NUMBER_TEXT = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# Dotted-quad IPv4: four groups of 1 to 3 digits worth 0 to 255, leading zeros allowed.
_OCTET = r"([01]?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])"
IPV4 = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def number_value(text: Column) -> Column:
    """The JSON number in ``text`` as a double, null for anything else (NaN included)."""
    t = F.trim(text)
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast("double"))


def rules_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(VALUE_RULES, "condition string, kind string, min double, max double")


def audit_value_ranges(spark: SparkSession, observations: DataFrame) -> DataFrame:
    """(obs_id, condition) pairs whose value breaks the condition's type or range rule."""
    obs = observations.select("obs_id", "value", F.explode(F.array_distinct("conditions")).alias("condition"))
    j = obs.join(F.broadcast(rules_frame(spark)), "condition")
    t = F.trim(F.col("value"))
    num = t.try_cast("double")
    in_range = (F.col("min").isNull() | (num >= F.col("min"))) & (F.col("max").isNull() | (num <= F.col("max")))
    ok = (F.when(F.col("kind") == "int", t.rlike(INT_TEXT) & in_range)
          .when(F.col("kind") == "float", t.rlike(FLOAT_TEXT) & in_range)
          .when(F.col("kind") == "string", F.schema_of_variant(F.try_parse_json(t)) == "STRING"))
    return j.filter(~F.coalesce(ok, F.lit(False))).select("obs_id", "condition", "value")


def audit_path_addresses(observations: DataFrame) -> DataFrame:
    """Path elements that are not dotted-quad IPv4 addresses, with occurrence counts."""
    e = observations.select("obs_id", F.explode("path").alias("element"))
    bad = e.filter(~F.coalesce(F.col("element").rlike(IPV4), F.lit(False)))
    per_obs = bad.groupBy("element", "obs_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_obs.groupBy("element").agg(F.sum("_n").alias("n_occurrences"),
                                          F.count(F.lit(1)).alias("n_observations"))


def target(path: Column) -> Column:
    return F.try_element_at(path, F.lit(-1))


def current_condition_counts(observations: DataFrame) -> DataFrame:
    cur = current(observations).select(
        "obs_id", "analyzer_id", F.to_date("time_from").alias("day"), target(F.col("path")).alias("_t"),
        F.explode(F.array_distinct("conditions")).alias("condition"))
    return cur.groupBy("analyzer_id", "condition", "day").agg(
        F.count(F.lit(1)).alias("n_obs"), F.countDistinct("_t").alias("n_targets"))


def hourly_rtt_median(observations: DataFrame, condition: str = "tcp-rtt") -> DataFrame:
    """Per target and UTC hour, the exact median of current round-trip values."""
    cur = current(observations).filter(F.array_contains("conditions", condition))
    hour = F.date_trunc("hour", F.col("time_from"))
    rows = cur.select(target(F.col("path")).alias("target"), hour.alias("hour"), F.col("is_range"),
                      F.col("time_to"), number_value(F.col("value")).alias("_v"))
    rows = rows.filter(F.col("_v").isNotNull() & ~F.isnan("_v") & (F.col("_v") >= 0)
                       & (~F.col("is_range") | (F.date_trunc("hour", F.col("time_to")) == F.col("hour"))))
    return rows.groupBy("target", "hour").agg(F.count(F.lit(1)).alias("n"),
                                               F.median("_v").cast("double").alias("median_rtt"))


def ecn_target_summary(observations: DataFrame) -> DataFrame:
    cur = current(observations).filter(F.arrays_overlap("conditions", F.array(
        F.lit(ECN_WORKS), F.lit(ECN_BROKEN), F.lit(ECN_OFFLINE)))).filter(F.size("path") > 0)
    def has(c: str) -> Column:
        return F.array_contains("conditions", c).cast("long")

    g = cur.groupBy(target(F.col("path")).alias("target")).agg(
        F.sum(has(ECN_WORKS)).alias("n_works"), F.sum(has(ECN_BROKEN)).alias("n_broken"),
        F.sum(has(ECN_OFFLINE)).alias("n_offline"), F.countDistinct(F.try_element_at("path", F.lit(1))).alias("n_sources"))
    share = F.when((F.col("n_works") + F.col("n_broken")) > 0,
                   F.col("n_works") / (F.col("n_works") + F.col("n_broken")))
    return g.withColumn("works_share", share.cast("double"))


EXACT_BELOW = 1000


def _approx_distinct(df: DataFrame, key: str, value: str, out: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct count per key, made exact wherever the estimate could be small.

    HyperLogLog gives every group an estimate; groups whose estimate lies below the exact
    threshold plus five standard errors are recounted exactly, which only touches groups
    with few distinct values.
    """
    est = df.groupBy(key).agg(F.approx_count_distinct(value, rsd).alias("_est"))
    small = est.filter(F.col("_est") < EXACT_BELOW * (1 + 5 * rsd)).select(key)
    exact = df.join(small, key, "left_semi").groupBy(key).agg(F.countDistinct(value).alias("_exact"))
    return est.join(exact, key, "left").select(key, F.coalesce("_exact", "_est").cast("long").alias(out))


def approx_distinct_elements(observations: DataFrame) -> DataFrame:
    cur = current(observations)
    elems = cur.select("analyzer_id", F.explode("path").alias("_e"))
    tgts = cur.select("analyzer_id", target(F.col("path")).alias("_t"))
    a = _approx_distinct(elems, "analyzer_id", "_e", "n_elements")
    b = _approx_distinct(tgts, "analyzer_id", "_t", "n_targets")
    analyzers = cur.select("analyzer_id").distinct()
    return analyzers.join(a, "analyzer_id", "left").join(b, "analyzer_id", "left").na.fill(0)


def approx_rtt_quantiles(observations: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per round-trip condition, exact count and approximate quartiles and 99th percentile."""
    cur = current(observations).select("value", F.explode(F.array_distinct("conditions")).alias("condition")) \
        .filter(F.col("condition").isin(RTT_CONDITIONS))
    rows = cur.select("condition", number_value(F.col("value")).alias("_v")) \
        .filter(F.col("_v").isNotNull() & ~F.isnan("_v") & (F.col("_v") >= 0))
    q = F.percentile_approx("_v", [0.25, 0.5, 0.75, 0.99], accuracy)
    g = rows.groupBy("condition").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("condition", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75", "q99"])])


def vantage_sessions(uploads: DataFrame, gap: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    v = uploads.select(extra_field("vantage").alias("vantage"),
                       F.col("start_time").alias("start"), F.col("stop_time").alias("stop")) \
        .filter(F.col("vantage").isNotNull())
    return iv.coalesce_intervals(v, ["vantage"], gap=gap, count_col="n_uploads")


def daily_upload_volume(uploads: DataFrame, actions: DataFrame) -> DataFrame:
    state = st.upload_state(actions).select("upload_id", F.lit(True).alias("_adm"), F.col("valid").alias("_valid"))
    ups = uploads.filter(F.col("format").isNotNull() & F.col("start_time").isNotNull()) \
        .join(state, "upload_id", "left")
    adm = F.coalesce(F.col("_adm"), F.lit(False))
    complete = F.coalesce(F.col("complete"), F.lit(False))
    g = ups.groupBy("format", F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_total"),
        F.sum(adm.cast("long")).alias("n_admitted"),
        F.sum((adm & ~F.coalesce(F.col("_valid"), F.lit(True))).cast("long")).alias("n_retracted"),
        F.sum((complete & F.col("stop_time").isNotNull() & ~adm).cast("long")).alias("n_pending"),
        F.sum((~complete).cast("long")).alias("n_incomplete"),
    )
    return g


def upload_arrival_lag(uploads: DataFrame) -> DataFrame:
    ups = uploads.filter(F.col("format").isNotNull() & F.col("stop_time").isNotNull())
    lag = ((F.unix_micros("uploaded_at") - F.unix_micros("stop_time")) / F.lit(1e6)).alias("_lag")
    rows = ups.select("format", F.to_date("stop_time").alias("day"), lag)
    return rows.groupBy("format", "day").agg(
        F.count(F.lit(1)).alias("n_uploads"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _lag)").cast("double").alias("median_lag_s"),
        F.max("_lag").cast("double").alias("max_lag_s"),
        F.sum((F.col("_lag") > 86400).cast("long")).alias("n_late"),
    )


def downstream_analyzers(analyzers: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Per input format, every analyzer depending on it directly or through other analyzers.

    Breadth-first over the analyzer graph (b depends on a when b's input types meet a's
    output types): each round joins the newest frontier to the edges and keeps pairs not
    reached before, so ``depth`` is the shortest chain. Stops when a round adds nothing.
    """
    an = analyzers.select("analyzer_id", "input_formats", "input_types", "output_types")
    edges = an.select(F.col("analyzer_id").alias("_from"), F.explode("output_types").alias("_tag")) \
        .join(an.select(F.col("analyzer_id").alias("_to"), F.explode("input_types").alias("_tag")), "_tag") \
        .select("_from", "_to").distinct()
    reached = an.select(F.explode("input_formats").alias("format"), "analyzer_id").distinct() \
        .withColumn("depth", F.lit(1)).checkpoint()
    frontier = reached
    depth = 1
    limit = max_rounds or 1_000_000
    while depth < limit:
        nxt = frontier.join(edges, frontier.analyzer_id == edges._from) \
            .select("format", F.col("_to").alias("analyzer_id")).distinct() \
            .join(reached, ["format", "analyzer_id"], "left_anti") \
            .withColumn("depth", F.lit(depth + 1)).checkpoint()
        if nxt.limit(1).count() == 0:
            break
        reached = reached.unionByName(nxt).checkpoint()
        frontier = nxt
        depth += 1
    return reached.select("format", "analyzer_id", F.col("depth").cast("int"))
