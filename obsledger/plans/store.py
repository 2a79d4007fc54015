"""Queries over the observation store: current rows, history, identity and merge previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsledger.operators import audit, merge, store
from obsledger.plans._common import tables
from obsledger.session import new_run_dir


def current_observations(spark: SparkSession, root: str) -> DataFrame:
    """Stored observations that are currently valid."""
    t = tables(spark, root)
    return store.current_observations(t.observations)


def observations_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Observations valid as of the lower median of the log's run ids."""
    t = tables(spark, root)
    return store.observations_as_of(t.observations, store.lower_median_run(t.actions))


def observation_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity changes newest first, up to the lower median of the log's run ids."""
    t = tables(spark, root)
    return store.observation_history(t.observations, store.lower_median_run(t.actions))


def observation_versions(spark: SparkSession, root: str) -> DataFrame:
    """One row per validity change of every observation."""
    t = tables(spark, root)
    return store.observation_versions(t.observations)


def fingerprint_observations(spark: SparkSession, root: str) -> DataFrame:
    """A digest of every observation's identity."""
    t = tables(spark, root)
    return store.fingerprint_observations(t.observations)


def duplicate_observations(spark: SparkSession, root: str) -> DataFrame:
    """Groups of observations identical in everything but their id."""
    t = tables(spark, root)
    return store.duplicate_observations(t.observations)


def retraction_impact(spark: SparkSession, root: str) -> DataFrame:
    """Current observations still derived directly from uploads now marked invalid."""
    t = tables(spark, root)
    return store.retraction_impact(t.observations, t.actions)


def lineage_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Upload actions every observation derives from, through observation sources."""
    t = tables(spark, root)
    return store.lineage_uploads(spark, t.observations)


def candidates_by_timespan(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows a time-scoped run's commit would replace."""
    t = tables(spark, root)
    return merge.time_candidates(t.run_scopes, t.observations).select("run_id", "obs_id", "valid")


def candidates_by_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows derived from an upload-scoped run's listed uploads."""
    t = tables(spark, root)
    return merge.lineage_candidates(t.run_scopes, t.observations, t.actions).select("run_id", "obs_id", "valid")


def merge_run_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Each run's staged and in-scope stored rows with their merge outcome."""
    t = tables(spark, root)
    return merge.merge_run_outcomes(t.run_scopes, t.staged_rows, t.observations, t.actions)


def commit_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per run, how many rows its merge would add, keep, retire, revive and leave dormant."""
    t = tables(spark, root)
    return merge.commit_stats(t.run_scopes, t.staged_rows, t.observations, t.actions)


def commit_history(spark: SparkSession, root: str) -> DataFrame:
    """What every commit did to the store: rows added, revived and retired, per analyzer."""
    t = tables(spark, root)
    return store.commit_history(t.observations)


def audit_store_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Every observation that breaks a rule of the store, with the rule."""
    t = tables(spark, root)
    return audit.broken_rules(t.observations, t.actions, t.analyzers)


def commit_history_replay(spark: SparkSession, root: str) -> DataFrame:
    """Observations valid as of every committed run. Those with a history that no replay gives are written to a table."""
    t = tables(spark, root)
    audit.changed_histories(t.observations, t.actions).write.parquet(f"{new_run_dir(spark, 'replay')}/changed_histories")
    return audit.committed_states(t.observations, t.actions)


def changed_histories(spark: SparkSession, root: str) -> DataFrame:
    """Observations whose stored history isn't what replaying their analyzer's runs gives."""
    t = tables(spark, root)
    return audit.changed_histories(t.observations, t.actions)


def publish_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Current observations with their code and raw files, written as a dataset of its own and read back."""
    t = tables(spark, root)
    dataset = audit.with_lineage(t.observations, t.actions, t.uploads)
    folder = new_run_dir(spark, "dataset")
    dataset.write.parquet(folder)
    return spark.read.schema(dataset.schema).parquet(folder)
