"""Shared plumbing for the query callables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from obsledger.session import use_utc
from obsledger.sources.tables import Tables


def tables(spark: SparkSession, root: str) -> Tables:
    use_utc(spark)
    return Tables(spark, root)
