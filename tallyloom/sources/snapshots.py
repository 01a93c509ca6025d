"""Audit snapshots that hold what changed since the one before."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import reliable_checkpoint

ADDED, REMOVED = "added", "removed"


def row_digest(rows: DataFrame) -> Column:
    """A SHA-256 of all of a row's values, nulls told apart from empty texts."""
    return F.sha2(F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}), 256)


def stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table, empty before its first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_snapshot(rows: DataFrame, path: str, stamps: dict[str, Column], load_id: int) -> DataFrame:
    """Record the state of ``rows`` as the changes since the last snapshot; returns what was added to the table.

    The table at ``path`` gets a row, with action ``added``, for each that is new or changed, and one, ``removed``, for each
    that is gone or changed. Rows compare by a digest of all their values, and repeated rows by their number.
    A rerun without changes adds nothing. ``load_id`` has to grow from snapshot to snapshot.
    """
    spark, columns = rows.sparkSession, rows.columns
    now = rows.withColumn("digest", row_digest(rows)).groupBy("digest", *columns).agg(F.count("*").alias("copies"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in now.schema)
    history = stored(spark, path, f"{fields}, action string, load_id int")
    last = history.groupBy("digest").agg(F.max_by(F.struct("action", "copies"), F.struct("load_id", F.col("action") == ADDED)).alias("last"))
    known = last.filter(F.col("last.action") == ADDED).select("digest", "last.copies")
    added = now.join(known, ["digest", "copies"], "left_anti").withColumn("action", F.lit(ADDED))
    gone = known.join(now.select("digest", "copies"), ["digest", "copies"], "left_anti").select("digest", F.col("copies").alias("had"))
    before = history.filter(F.col("action") == ADDED).join(gone, "digest").filter("copies = had").dropDuplicates(["digest"]).select(
        "digest", *columns, "copies", F.lit(REMOVED).alias("action"))
    changes = reliable_checkpoint(added.select(*before.columns).unionByName(before).withColumns(
        {**stamps, "load_id": F.lit(load_id).cast("int")}))
    if not changes.isEmpty():
        changes.write.mode("append").parquet(path)
    return changes


def current_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The rows that the last snapshot holds, once each, with their number of ``copies``."""
    history = spark.read.parquet(path)
    order = F.struct("load_id", F.col("action") == ADDED)
    last = history.groupBy("digest").agg(F.max_by(F.struct(*history.columns), order).alias("last")).select("last.*")
    return last.filter(F.col("action") == ADDED)
