"""Intermediate tables of a job, kept no longer than they are needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsledger.session import new_run_dir


class Scratch:
    """Tables in a fresh folder below ``spark.checkpoint.dir``, which all executors share.

    Like a checkpoint, a table cuts the lineage and outlives a lost executor. It is compressed,
    and can be deleted once everything that reads it has been written itself.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark, self._root, self._written = spark, new_run_dir(spark, label), {}

    def write(self, rows: DataFrame) -> DataFrame:
        path = f"{self._root}/{len(self._written)}"
        rows.write.parquet(path)
        table = self._spark.read.schema(rows.schema).parquet(path)
        self._written[path] = table
        return table

    def delete(self, *tables: DataFrame) -> None:
        """Delete tables that ``write`` returned."""
        for path, table in self._written.items():
            if any(table is t for t in tables):
                folder = self._spark._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
