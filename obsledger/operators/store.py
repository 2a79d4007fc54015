"""Views over the observation store: current rows, repeatable reads, history and audits.

Each observation carries ``action_ids``, its validity history newest first; the last entry
is the ``analyze`` action that created it. A row is current if its newest entry is valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsledger.functions import identity as ident


def newest_valid(df: DataFrame) -> Column:
    return F.coalesce(F.try_element_at("action_ids", F.lit(1))["valid"], F.lit(False))


def current(observations: DataFrame) -> DataFrame:
    """Observations whose newest history entry is valid."""
    return observations.filter(F.coalesce(F.try_element_at("action_ids", F.lit(1))["valid"], F.lit(False)))


def current_observations(observations: DataFrame) -> DataFrame:
    return current(observations).select(
        "obs_id", "analyzer_id", "time_from", "time_to",
        F.try_element_at("action_ids", F.lit(1))["id"].alias("since_action_id"))


def lower_median_run(actions: DataFrame) -> Column:
    """The lower median of the ids of ``analyze`` actions, as a scalar subquery."""
    return actions.filter(F.col("action") == "analyze") \
        .agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY action_id)").cast("long")).scalar()


def history_until(as_of: str) -> Column:
    """``action_ids`` entries with id at most the column ``as_of``, newest first."""
    return F.sort_array(F.filter("action_ids", lambda e: e["id"] <= F.col(as_of)), asc=False)


def observations_as_of(observations: DataFrame, as_of: Column) -> DataFrame:
    """Observations valid as of log position ``as_of``, with the entry that made them so."""
    h = observations.withColumn("_as_of", as_of).select("obs_id", "analyzer_id", history_until("_as_of").alias("_h"))
    return h.filter(F.coalesce(F.try_element_at("_h", F.lit(1))["valid"], F.lit(False))).select(
        "obs_id", "analyzer_id", F.try_element_at("_h", F.lit(1))["id"].alias("since_action_id"))


def observation_history(observations: DataFrame, as_of: Column) -> DataFrame:
    h = observations.withColumn("_as_of", as_of).select("obs_id", history_until("_as_of").alias("history"))
    return h.filter(F.size("history") > 0).select(
        "obs_id", "history", F.size("history").cast("int").alias("n_changes"),
        F.try_element_at("history", F.lit(1))["valid"].alias("valid_now"))


def observation_versions(observations: DataFrame) -> DataFrame:
    """One row per history entry; ``step`` counts from 1 for the oldest entry."""
    e = observations.select("obs_id", F.size("action_ids").alias("_n"), F.posexplode("action_ids").alias("_pos", "_e"))
    return e.select("obs_id", F.col("_e.id").alias("action_id"), F.col("_e.valid").alias("valid"),
                    (F.col("_n") - F.col("_pos")).cast("int").alias("step"))


def fingerprint_observations(observations: DataFrame) -> DataFrame:
    return ident.observation_fingerprints(observations).select("obs_id", "fingerprint")


def duplicate_observations(observations: DataFrame) -> DataFrame:
    """Identities held by two or more stored observations, with their sorted obs_ids."""
    fp = ident.observation_fingerprints(observations).withColumn("_cur", newest_valid(observations).cast("long"))
    g = fp.groupBy("fingerprint").agg(
        F.first("analyzer_id").alias("analyzer_id"),
        F.count(F.lit(1)).alias("n_members"),
        F.array_sort(F.collect_list("obs_id")).alias("obs_ids"),
        F.sum("_cur").alias("n_current"),
    )
    return g.filter(F.col("n_members") >= 2).select("analyzer_id", "n_members", "obs_ids",
                                                    F.col("n_current").cast("long"))


def retraction_impact(observations: DataFrame, actions: DataFrame) -> DataFrame:
    """Current observations that still derive directly from an upload now marked invalid."""
    from obsledger.operators.staleness import upload_state

    retracted = upload_state(actions).filter(~F.col("valid")).select("upload_id", "admit_action_id")
    admits = actions.filter(F.col("action") == "upload").select(
        F.try_element_at("upload_ids", F.lit(1)).alias("upload_id"), F.col("action_id").alias("_upl")) \
        .join(retracted.select("upload_id"), "upload_id")
    obs = current(observations).select("obs_id", "analyzer_id", F.explode(F.array_distinct("sources.upl")).alias("_upl"))
    return obs.join(admits, "_upl").select("upload_id", "obs_id", "analyzer_id").distinct()


def lineage_uploads(spark, observations: DataFrame) -> DataFrame:
    """Upload action ids each observation derives from, following ``sources.obs`` back.

    Observations with no existing parent keep their own ids and never change, so the
    iteration runs only over derived observations: the contribution of parents that are not
    derived is joined once, and each round joins the derived rows' parent links with the
    previous round's derived state until no set and no depth changes. Only parents whose own
    depth is settled count for depth, so links in a cycle add none and every iteration ends. Each round's state is
    checkpointed to the session's checkpoint folder, so the lineage plan stays short and a
    lost executor recomputes one round only.
    """
    empty_ids = F.array().cast("array<bigint>")
    base = observations.select(
        "obs_id",
        F.array_sort(F.array_distinct(F.coalesce("sources.upl", empty_ids))).alias("upl"),
        F.coalesce("sources.obs", F.array().cast("array<string>")).alias("_parents"),
    ).withColumn("depth", F.when(F.size("_parents") > 0, 1).otherwise(0))
    edges = base.select("obs_id", F.explode(F.array_distinct("_parents")).alias("parent")) \
        .join(base.select(F.col("obs_id").alias("parent")), "parent", "left_semi").checkpoint()
    derived = edges.select("obs_id").distinct()
    leaves = base.join(derived, "obs_id", "left_anti").select("obs_id", "upl", "depth")
    # What parents that are not derived give each derived row; computed once.
    from_leaves = edges.join(leaves.select(F.col("obs_id").alias("parent"), F.col("upl").alias("_pu"),
                                           F.col("depth").alias("_pd")), "parent") \
        .groupBy("obs_id").agg(F.array_distinct(F.flatten(F.collect_list("_pu"))).alias("_lu"),
                               F.max("_pd").alias("_ld"))
    own = base.join(derived, "obs_id", "left_semi").join(from_leaves, "obs_id", "left") \
        .select("obs_id", F.array_sort(F.array_distinct(F.concat("upl", F.coalesce("_lu", empty_ids)))).alias("_own"),
                F.coalesce(F.col("_ld") + 1, F.lit(1)).alias("_d0")).checkpoint()
    inner = edges.join(derived.select(F.col("obs_id").alias("parent")), "parent", "left_semi").checkpoint()
    state = own.select("obs_id", F.col("_own").alias("upl"), F.col("_d0").alias("depth"), F.lit(False).alias("settled"))
    while True:
        up = inner.join(state.select(F.col("obs_id").alias("parent"), F.col("upl").alias("_pu"),
                                     F.when(F.col("settled"), F.col("depth")).alias("_pd"), "settled"), "parent") \
            .groupBy("obs_id").agg(F.array_distinct(F.flatten(F.collect_list("_pu"))).alias("_inh"),
                                   F.max("_pd").alias("_md"), F.min("settled").alias("_ms"))
        nxt = own.join(up, "obs_id", "left").select(
            "obs_id",
            F.array_sort(F.array_distinct(F.concat("_own", F.coalesce("_inh", empty_ids)))).alias("upl"),
            F.greatest(F.col("_d0"), F.col("_md") + 1).alias("depth"),
            F.coalesce("_ms", F.lit(True)).alias("settled"),
        ).checkpoint()
        changed = nxt.join(state, ["obs_id", "upl", "depth", "settled"], "left_anti").limit(1).count()
        state = nxt
        if changed == 0:
            break
    return leaves.unionByName(state.drop("settled")).select("obs_id", F.col("upl").alias("upload_action_ids"),
                                            F.col("depth").cast("int"))


def commit_history(observations: DataFrame) -> DataFrame:
    """Per analyzer and committing action, how many rows it added, revived and retired.

    Read back from the validity histories: an observation's oldest entry is the commit that
    added it, later valid entries are revivals and invalid entries are retirements.
    """
    e = observations.select("analyzer_id", F.size("action_ids").alias("_n"),
                            F.posexplode("action_ids").alias("_pos", "_e"))
    added = F.col("_pos") == F.col("_n") - 1
    return e.groupBy("analyzer_id", F.col("_e.id").alias("action_id")).agg(
        F.count_if(added).alias("n_added"),
        F.count_if(~added & F.col("_e.valid")).alias("n_revived"),
        F.count_if(~added & ~F.col("_e.valid")).alias("n_retired"),
    )
