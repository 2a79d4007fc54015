"""The store as a read-only base snapshot plus the append-only state that jobs write.

A ``Ledger`` has two roots. The *base* root holds the tables as delivered (``actions``,
``observations``, ``uploads`` and so on) and is never written. The *state* root, a folder
shared by the cluster, holds everything the writing jobs add:

========================  =====================================================================
``actions/``              appended log entries; one ``batch=<label>`` folder per writing batch
``arrivals/``             by how much the ids of log entries from outside were raised, by batch
``validity_requests/``    requests that jobs added to the delivered ones
``upload_validity/``      ``(upload_id, action_id, valid)`` for every admission and marking
``ecn_probes/``           probes of the ECN chain, ``ecn_probe_history/`` the validity changes of their
                          uploads, ``ecn_days/`` every change of a target's daily condition
``observations/``         observation rows created by commits, partitioned by ``action_id``
``observation_versions/`` ``(obs_id, valid)`` history entries, partitioned by ``action_id``
``quarantine/``           failing staged rows with their reason, partitioned by ``run_id``
``staging/``              typed staged rows, partitioned by ``run_id``
``version_log/``          every validity change of the store, one row each, by ``action_id``
========================  =====================================================================

Commits write their data partitions first and their log entry last. Readers keep only
``observations`` and ``observation_versions`` partitions whose action id is in the log, so an
interrupted commit stays invisible, and a retry, which allocates the same ids from the same
log, overwrites its partitions. Log batches are named by the job and their first id (or the
stream's batch id) for the same reason, and a stream skips a batch whose folder is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsledger.session import use_utc
from obsledger.sources.tables import SCHEMAS, read_table

VALIDITY = T.StructType([
    T.StructField("upload_id", T.StringType()),
    T.StructField("action_id", T.LongType()),
    T.StructField("valid", T.BooleanType()),
])

NEW_OBSERVATION = T.StructType([f for f in SCHEMAS["observations"].fields if f.name != "action_ids"]
                               + [T.StructField("action_id", T.LongType())])

VERSION = T.StructType([
    T.StructField("obs_id", T.StringType()),
    T.StructField("valid", T.BooleanType()),
    T.StructField("action_id", T.LongType()),
])

QUARANTINE = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("raw", T.StringType()),
    T.StructField("run_id", T.LongType()),
])

STATE_SCHEMAS = {
    "actions": SCHEMAS["actions"],
    "arrivals": T.StructType([T.StructField("first_id", T.LongType()), T.StructField("shift", T.LongType())]),
    "upload_validity": VALIDITY,
    "ecn_probes": T.StructType([
        T.StructField("upload_id", T.StringType()), T.StructField("line_no", T.LongType()),
        T.StructField("dip", T.StringType()), T.StructField("day", T.DateType()), T.StructField("ok", T.BooleanType()),
        T.StructField("action_id", T.LongType())]),
    "ecn_probe_history": VALIDITY,
    "ecn_days": T.StructType([
        T.StructField("dip", T.StringType()), T.StructField("day", T.DateType()), T.StructField("condition", T.StringType()),
        T.StructField("n_working", T.LongType()), T.StructField("n_broken", T.LongType()),
        T.StructField("valid", T.BooleanType()), T.StructField("action_id", T.LongType())]),
    "observations": NEW_OBSERVATION,
    "observation_versions": VERSION,
    "quarantine": QUARANTINE,
    "validity_requests": SCHEMAS["validity_requests"],
    "skipped_requests": T.StructType(SCHEMAS["validity_requests"].fields + [T.StructField("reason", T.StringType())]),
    "applied_requests": T.StructType([
        T.StructField("request_id", T.LongType()), T.StructField("action_id", T.LongType()),
        T.StructField("upload_id", T.StringType()), T.StructField("action", T.StringType()),
        T.StructField("start_time", T.TimestampType()), T.StructField("stop_time", T.TimestampType()),
        T.StructField("format", T.StringType())]),
    "stale_pieces": T.StructType([
        T.StructField("action_id", T.LongType()), T.StructField("start", T.TimestampType()),
        T.StructField("stop", T.TimestampType()), T.StructField("analyzer_id", T.StringType())]),
    "stale_timespans": T.StructType([
        T.StructField("start", T.TimestampType()), T.StructField("stop", T.TimestampType()),
        T.StructField("analyzer_id", T.StringType())]),
    "refresh_runs": T.StructType([
        T.StructField("run_id", T.LongType()), T.StructField("analyzer_id", T.StringType()),
        T.StructField("n_valid", T.LongType()), T.StructField("n_errors", T.LongType()),
        T.StructField("accepted", T.BooleanType()), T.StructField("action_id", T.LongType()),
        T.StructField("added", T.LongType()), T.StructField("kept", T.LongType()),
        T.StructField("retired", T.LongType()), T.StructField("revived", T.LongType()),
        T.StructField("dormant", T.LongType()), T.StructField("round", T.IntegerType())]),
    "version_log": T.StructType([
        T.StructField("obs_id", T.StringType()), T.StructField("valid", T.BooleanType()),
        T.StructField("step", T.IntegerType()), T.StructField("action_id", T.LongType())]),
    "committed_runs": T.StructType([T.StructField("run_id", T.LongType()), T.StructField("action_id", T.LongType())]),
    "staging": T.StructType([
        T.StructField("doc_id", T.StringType()), T.StructField("analyzer_id", T.StringType()),
        T.StructField("conditions", T.ArrayType(T.StringType())), T.StructField("time_from", T.TimestampType()),
        T.StructField("time_to", T.TimestampType()), T.StructField("is_range", T.BooleanType()),
        T.StructField("path", T.ArrayType(T.StringType())), T.StructField("value", T.StringType()),
        T.StructField("upl", T.ArrayType(T.LongType())), T.StructField("obs", T.ArrayType(T.StringType())),
        T.StructField("run_id", T.LongType())]),
}


#: Columns that every true row of a partitioned table has. A row without stands for a partition with no rows.
ROW_MARKS = {"observations": "obs_id", "observation_versions": "obs_id", "quarantine": "reason", "staging": "analyzer_id"}


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty DataFrame whose plan knows it is empty, so joins with it can be broadcast."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


class Ledger:
    """Reads and appends the store's tables below a base root and a state root."""

    def __init__(self, spark: SparkSession, base_root: str, state_root: str, log_from_base: bool = True):
        """``log_from_base=False`` starts from an empty log, for a log that arrives as a stream."""
        use_utc(spark)
        self.spark = spark
        self.base_root = base_root.rstrip("/")
        self.state_root = state_root.rstrip("/")
        self.log_from_base = log_from_base

    # -- reading ----------------------------------------------------------------------------

    def base(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_root, name)

    def state(self, name: str) -> DataFrame:
        """A state table, empty if no job has written it yet."""
        schema = STATE_SCHEMAS[name]
        path = f"{self.state_root}/{name}"
        if not path_exists(self.spark, path):
            return empty_frame(self.spark, schema)
        rows = self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
        return rows.filter(F.col(ROW_MARKS[name]).isNotNull()) if name in ROW_MARKS else rows

    def actions(self) -> DataFrame:
        """The whole log: delivered entries and every appended batch."""
        cols = SCHEMAS["actions"].fieldNames()
        appended = self.state("actions").select(*cols)
        if not self.log_from_base:
            return appended
        return self.base("actions").select(*cols).unionByName(appended)

    def requests(self) -> DataFrame:
        """All validity requests: delivered ones, and those that jobs added."""
        return self.base("validity_requests").unionByName(self.state("validity_requests"))

    def committed_ids(self) -> DataFrame:
        return self.actions().filter(F.col("action") == "analyze").select("action_id")

    def observations(self) -> DataFrame:
        """Delivered and committed observations with their whole validity history.

        ``action_ids`` is the delivered history followed by committed version entries, newest
        first. Only entries and rows whose action is in the log count.
        """
        committed = self.committed_ids()
        new_rows = self.state("observations").join(committed, "action_id", "left_semi") \
            .withColumn("action_ids", F.array().cast("array<struct<id:bigint,valid:boolean>>")).drop("action_id")
        rows = self.base("observations").unionByName(new_rows)
        versions = self.state("observation_versions").join(committed, "action_id", "left_semi") \
            .groupBy("obs_id").agg(F.collect_list(F.struct(F.col("action_id").alias("id"), "valid")).alias("_new"))
        merged = rows.join(versions, "obs_id", "left")
        history = F.when(F.col("_new").isNull(), F.col("action_ids")).otherwise(
            F.sort_array(F.concat(F.coalesce("action_ids", F.array().cast("array<struct<id:bigint,valid:boolean>>")),
                                  "_new"), asc=False))
        return merged.withColumn("action_ids", history).drop("_new")

    def tables(self) -> dict[str, DataFrame]:
        """Every table a query reads, as the ledger sees it now."""
        out = {n: self.base(n) for n in ("analyzers", "uploads", "payloads", "validity_requests",
                                          "run_scopes", "staged_rows")}
        out["actions"] = self.actions()
        out["observations"] = self.observations()
        return out

    # -- writing ----------------------------------------------------------------------------

    def batch_path(self, name: str, label: str) -> str:
        return f"{self.state_root}/{name}/batch={label}"

    def has_batch(self, name: str, label: str) -> bool:
        """Whether a batch of a state table was written completely."""
        return path_exists(self.spark, f"{self.batch_path(name, label)}/_SUCCESS")

    def append_batch(self, name: str, rows: DataFrame, label: str) -> None:
        """Write one batch of an append-only state table; rewriting the same label replaces it."""
        rows.select(*STATE_SCHEMAS[name].fieldNames()).write.mode("overwrite").parquet(self.batch_path(name, label))

    def append_actions(self, rows: DataFrame, label: str) -> None:
        self.append_batch("actions", rows, label)

    def take_in(self, entries: DataFrame, label: str) -> None:
        """Append log entries that another writer numbered, once per label.

        This ledger's own entries may have taken their ids meanwhile. Then the whole batch is
        raised above every id in the log, in unchanged order, and so are the snapshot bounds in it, each
        like the entries it stands for. Entries with smaller ids must arrive first, and observations
        delivered with the base may only name entries of the first batch or before.
        """
        if self.has_batch("actions", label):
            return
        if not self.has_batch("arrivals", label):
            first, last = entries.agg(F.min("action_id"), F.max("action_id")).first()
            if first is None:
                return
            newest = self.actions().agg(F.coalesce(F.max("action_id"), F.lit(-1))).first()[0]
            self.append_batch("arrivals", self.spark.createDataFrame(
                [(first, max(0, newest + 1 - first))], STATE_SCHEMAS["arrivals"]), label)
        own = self.spark.read.schema(STATE_SCHEMAS["arrivals"]).parquet(self.batch_path("arrivals", label)).first()
        # One row per batch so far; a bound belongs to the last batch that began at or before it.
        shifts = self.state("arrivals").filter(F.col("first_id") <= own["first_id"])
        bounds = entries.filter("max_action_id >= 0").select("max_action_id").distinct() \
            .join(shifts, F.col("first_id") <= F.col("max_action_id")) \
            .groupBy("max_action_id").agg(F.max_by("shift", "first_id").alias("_raise"))
        raised = entries.join(bounds, "max_action_id", "left").withColumns({
            "action_id": F.col("action_id") + own["shift"],
            "max_action_id": F.col("max_action_id") + F.coalesce("_raise", F.lit(0))})
        self.append_actions(raised, label)

    def append_validity(self, rows: DataFrame, label: str) -> None:
        self.append_batch("upload_validity", rows, label)

    def write_partitions(self, name: str, rows: DataFrame, column: str, replaced: DataFrame | None = None) -> None:
        """Replace the ``column=<value>`` partitions of a state table that ``rows`` holds.

        ``replaced`` lists values of ``column`` to replace also where ``rows`` has none, so that
        nothing an interrupted job left there survives.
        """
        schema = STATE_SCHEMAS[name]
        if replaced is not None:
            rows = rows.select(*schema.fieldNames()).unionByName(replaced.select(
                *[F.col(f.name) if f.name == column else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]))
        rows.select(*schema.fieldNames()).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy(column) \
            .parquet(f"{self.state_root}/{name}")

    def committed_runs(self) -> DataFrame:
        """Runs whose commit reached the log: ``run_id, action_id``."""
        return self.state("committed_runs").join(self.committed_ids(), "action_id", "left_semi")

    def snapshot(self, out_root: str) -> None:
        """Write the store as it is now as plain tables below ``out_root``.

        The log gets every appended batch, observations get committed rows and their
        complete histories, and the other tables are copied. The snapshot can serve as the
        base of a new ledger with an empty state folder, which keeps the history join of
        ``observations()`` small after many commits. Readers of the old ledger are not
        affected; nothing below the base or state roots is changed.
        """
        for name, df in self.tables().items():
            df.write.mode("errorifexists").parquet(f"{out_root.rstrip('/')}/{name}.parquet")

    def upload_validity(self) -> DataFrame:
        """Current validity flag of every upload recorded by admission or marking."""
        logged = self.actions().select("action_id")
        return self.state("upload_validity").join(logged, "action_id", "left_semi").groupBy("upload_id").agg(
            F.max_by("valid", "action_id").alias("valid"), F.max("action_id").alias("action_id"))
