"""Readers for the store's tables.

Each table is a Parquet folder or file below a root. Schemas are fixed so that a scan never
infers, and filters and projections reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SPAN = T.StructType([T.StructField("start", T.TimestampType()), T.StructField("stop", T.TimestampType())])

SCHEMAS: dict[str, T.StructType] = {
    "analyzers": T.StructType([
        T.StructField("analyzer_id", T.StringType()),
        T.StructField("input_formats", T.ArrayType(T.StringType())),
        T.StructField("input_types", T.ArrayType(T.StringType())),
        T.StructField("output_types", T.ArrayType(T.StringType())),
        T.StructField("direct", T.BooleanType()),
        T.StructField("code_url", T.StringType()),
        T.StructField("code_version", T.StringType()),
    ]),
    "uploads": T.StructType([
        T.StructField("upload_id", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("seq_key", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("complete", T.BooleanType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("format", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("stop_time", T.TimestampType()),
        T.StructField("extra", T.StringType()),
    ]),
    "payloads": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("entry_key", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]),
    "actions": T.StructType([
        T.StructField("action_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("timespans", T.ArrayType(SPAN)),
        T.StructField("upload_ids", T.ArrayType(T.StringType())),
        T.StructField("output_formats", T.ArrayType(T.StringType())),
        T.StructField("output_types", T.ArrayType(T.StringType())),
        T.StructField("analyzer_id", T.StringType()),
        T.StructField("max_action_id", T.LongType()),
        T.StructField("code_url", T.StringType()),
        T.StructField("code_version", T.StringType()),
    ]),
    "validity_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("upload_id", T.StringType()),
        T.StructField("valid", T.BooleanType()),
        T.StructField("requested_at", T.TimestampType()),
    ]),
    "observations": T.StructType([
        T.StructField("obs_id", T.StringType()),
        T.StructField("analyzer_id", T.StringType()),
        T.StructField("conditions", T.ArrayType(T.StringType())),
        T.StructField("time_from", T.TimestampType()),
        T.StructField("time_to", T.TimestampType()),
        T.StructField("is_range", T.BooleanType()),
        T.StructField("path", T.ArrayType(T.StringType())),
        T.StructField("value", T.StringType()),
        T.StructField("sources", T.StructType([
            T.StructField("upl", T.ArrayType(T.LongType())),
            T.StructField("obs", T.ArrayType(T.StringType())),
        ])),
        T.StructField("action_ids", T.ArrayType(T.StructType([
            T.StructField("id", T.LongType()),
            T.StructField("valid", T.BooleanType()),
        ]))),
    ]),
    "run_scopes": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("analyzer_id", T.StringType()),
        T.StructField("max_action_id", T.LongType()),
        T.StructField("timespans", T.ArrayType(SPAN)),
        T.StructField("upload_ids", T.ArrayType(T.StringType())),
        T.StructField("code_url", T.StringType()),
        T.StructField("code_version", T.StringType()),
        T.StructField("finished_at", T.TimestampType()),
    ]),
    "staged_rows": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("raw", T.StringType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root`` with its fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables below one root: ``Tables(spark, root).actions``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
