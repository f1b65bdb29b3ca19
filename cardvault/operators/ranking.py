"""Global row positions over a sorted DataFrame without a single-partition window.

A window with an ORDER BY and no PARTITION BY moves every row into one task.
Here the rows are range-partitioned and sorted by Spark, each row's place
inside its partition comes from ``monotonically_increasing_id`` (which counts
rows within a partition in output order), and each partition's starting
offset is a running sum over the per-partition row counts -- a table with one
row per partition, so joining it back is a bounded broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardvault.session import checkpoint_root


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """``df`` with a 1-based position in ``order`` over the whole table.

    ``order`` must be a total order (end with a unique column) for the ranks
    to be deterministic. The sorted rows are checkpointed so both passes over
    them see one partitioning.
    """
    checkpoint_root(df.sparkSession)
    sorted_rows = (df.sort(*order)
                   .withColumn("__pid", F.spark_partition_id())
                   .withColumn("__mono", F.monotonically_increasing_id()))
    sorted_rows = sorted_rows.checkpoint(eager=True)
    counts = sorted_rows.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"))
    ranked = sorted_rows.join(F.broadcast(offsets), "__pid")
    local = F.col("__mono") - F.shiftleft(F.col("__pid").cast("bigint"), 33)
    return (ranked.withColumn(rank_col, F.coalesce(F.col("__offset"), F.lit(0)) + local + 1)
            .drop("__pid", "__mono", "__offset"))
