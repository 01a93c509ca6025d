"""Reading extract shards that sit on storage as CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .csv_records import OK
from .splitting import CHUNK_BYTES, chunk_records, stored_chunks


def scan_extracts(spark: SparkSession, paths: Sequence[str], columns: Sequence[str], encoding: str = "UTF-8",
                  chunk_bytes: int = CHUNK_BYTES) -> tuple[DataFrame, DataFrame]:
    """Read CSV shards that share one header as text, returning (good rows, malformed rows).

    Every column is read as a string and bound by position (header names trimmed and lower-cased by the
    caller), quoted fields may span lines, and records that do not fit the header are returned with their
    file and line instead of failing the read. Several tasks read a large shard. Shards with a different header
    belong in a separate call.
    """
    chunks = stored_chunks(spark, list(paths), "utf-8-sig" if encoding.lower() in ("utf-8", "utf8", "utf-8-sig") else "cp1252", chunk_bytes)
    names = spark.read.format("binaryFile").load(list(paths)).select(
        F.xxhash64("_metadata.file_path").alias("file_id"), F.col("_metadata.file_name").alias("file_name"))
    records = chunk_records(chunks).filter("record_no > 0").join(names, "file_id")
    fits = (F.col("status") == OK) & (F.col("n_fields") == len(columns))
    good = records.filter(fits).select(*[F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(columns)], "file_name")
    return good, records.filter(~fits).select("file_name", "line_no", F.col("raw_line").alias("raw_record"))
