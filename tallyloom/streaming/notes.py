"""Note consolidation as note lines arrive, restartable and exactly once.

Each micro-batch appends its lines to a line store (one folder per batch id, overwritten
if the batch is replayed after a stop, bucketed by account hash) and then refolds only the
accounts the batch touched, from all of their stored lines; only the store's buckets that
hold touched accounts are read. Entries are kept per batch; the current entry of
an account is the one from its latest batch. Progress lives in the stream's checkpoint,
so a restart resumes after the last committed batch without losing or repeating lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from ..operators.joins import lookup_best
from ..plans.notes import build_note_entries

ENTRY_COLUMNS = ("extended_debt_code", "entry", "note_count", "source_rows", "last_note_date")


BUCKETS = 64


def _bucket(c: str) -> F.Column:
    return F.pmod(F.xxhash64(F.col(c)), F.lit(BUCKETS)).cast("int")


def _fold_batch(lines_dir: str, entries_dir: str):
    def fold(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored_as = StructType([*batch.schema, StructField("batch_id", LongType()), StructField("bucket", IntegerType())])
        batch.withColumn("bucket", _bucket("extended_debt_code")).write.mode("overwrite").partitionBy(
            "bucket").parquet(f"{lines_dir}/batch_id={batch_id}")
        touched = batch.select("extended_debt_code").distinct()
        buckets = [r[0] for r in touched.select(_bucket("extended_debt_code")).distinct().collect()]
        # A batch without lines leaves no file whose schema could be inferred.
        stored = spark.read.schema(stored_as).parquet(lines_dir).filter(
            (F.col("batch_id") <= batch_id) & F.col("bucket").isin(buckets)).drop("batch_id", "bucket")
        lines = stored.join(touched, "extended_debt_code", "left_semi")
        entries = build_note_entries(lines).select(*ENTRY_COLUMNS)
        entries.write.mode("overwrite").parquet(f"{entries_dir}/batch_id={batch_id}")
    return fold


def start_consolidation(spark: SparkSession, source_path: str, schema: StructType, state_dir: str,
                        files_per_batch: int = 1) -> StreamingQuery:
    """Consolidate note lines from Parquet files arriving under ``source_path``.

    Runs until the files present are processed (available-now trigger); call again to pick
    up later files or to resume after a stop.
    """
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_path))
    return (stream.writeStream.foreachBatch(_fold_batch(f"{state_dir}/lines", f"{state_dir}/entries"))
            .option("checkpointLocation", f"{state_dir}/checkpoint")
            .trigger(availableNow=True).start())


def current_entries(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest entry of every account folded so far."""
    entries = spark.read.parquet(f"{state_dir}/entries")
    return lookup_best(entries, ["extended_debt_code"], [F.col("batch_id").desc()]).select(*ENTRY_COLUMNS)
