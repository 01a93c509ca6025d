"""Surrogate keys in a total order, computed without a single-task global window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import reliable_checkpoint


def assign_keys(df: DataFrame, order: Sequence[Column], name: str, start: int = 1,
                partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... (plus ``start - 1``) in ``order``, without gaps.

    ``order`` must be a total order (end it with a unique key) so the ids do not depend on
    partitioning or file order. The rows are range-partitioned on the order and sorted
    within partitions; the rank inside a partition comes from the row position and the
    partition's offset from the per-partition counts, a table with one row per partition.
    The ranged rows are checkpointed once, so the counts and the ids read the same
    partitions and a lost executor cannot renumber them.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__pos", F.monotonically_increasing_id() - F.shiftleft(F.col("__pid").cast("bigint"), 33))
    )
    ranged = reliable_checkpoint(ranged)
    counts = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__offset",
        F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("__pid", F.coalesce("__offset", F.lit(0)).alias("__offset"))
    return (
        ranged.join(F.broadcast(offsets), "__pid")
        .withColumn(name, (F.col("__offset") + F.col("__pos") + F.lit(start)).cast("bigint"))
        .drop("__pid", "__pos", "__offset")
    )
