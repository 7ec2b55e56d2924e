"""Global ordering helpers that never funnel a whole table through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def global_position(df: DataFrame, order: list, position_col: str = "position") -> DataFrame:
    """Adds the 1-based place of each row in ``order`` (no shared places), sorted by it.

    The table is range-partitioned and sorted (a distributed sort); each partition's row count
    gives its offset (one small row per partition); rows are then numbered within their own
    partition and shifted by that offset. No step moves the table into a single partition.
    """
    sorted_df = df.orderBy(*order).withColumn("_pid", F.spark_partition_id())
    sorted_df = sorted_df.checkpoint()
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
                            .alias("_off"))
    w = Window.partitionBy("_pid").orderBy(*order)
    numbered = sorted_df.withColumn("_r", F.row_number().over(w))
    out = numbered.join(F.broadcast(offsets), "_pid").withColumn(position_col, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_r")).cast("long"))
    return out.drop("_pid", "_r", "_off").orderBy(position_col)
