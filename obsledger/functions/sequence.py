"""Dense, ordered numbering of rows without a single-partition window.

A global ``row_number()`` would pull every row into one task. Instead the rows are range
partitioned on the ordering columns, so the partitions themselves are in order. Each
partition is numbered by a window, and the partition sizes are turned into offsets by a
prefix sum over one summary row per partition. The ordering columns must be unique
together. Range boundaries are sampled from the data, so one busy hour or one hot value of
the first column still spreads over many partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_sequence(df: DataFrame, order: list[Column], start: Column, out: str) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order``.

    ``start`` is a scalar column, such as a scalar subquery over the log's greatest id.
    The numbered rows are checkpointed, so the partitioning that the numbers rely on is
    computed once.
    """
    parts = df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id())
    numbered = parts.withColumn("_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*order))) \
        .checkpoint()
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offs = sizes.select("_pid", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return numbered.join(offs, "_pid").withColumn(out, (start + F.col("_off") + F.col("_rn")).cast("long")) \
        .drop("_pid", "_rn", "_off")
