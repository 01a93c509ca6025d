"""Join operators: size-checked broadcasts, existence tests, best matches and idempotent inserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest dimension (rows) that is broadcast to every executor. Beyond it joins shuffle.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT, known_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is proven to be within the limit.

    ``known_rows`` lets a caller pass a bound it already checked; otherwise the rows are
    counted (meant for dimensions, never for fact tables). Over the limit the DataFrame is
    returned unhinted and Spark plans a shuffle join instead.
    """
    rows = known_rows if known_rows is not None else df.count()
    return F.broadcast(df) if rows <= row_limit else df


def insert_missing(existing: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``new`` whose key is not yet in ``existing``, each key once.

    Appending the result to ``existing`` is idempotent: a second run adds nothing.
    """
    fresh = new.join(existing.select(*keys).distinct(), list(keys), "left_anti")
    return fresh.dropDuplicates(list(keys))


def flag_exists(df: DataFrame, other_keys: DataFrame, left_key: str, right_key: str, flag: str) -> DataFrame:
    """Add a 0/1 column saying whether ``other_keys`` holds the row's key (usable under OR)."""
    hits = other_keys.select(F.col(right_key).alias("__hit_key")).distinct().withColumn("__hit", F.lit(1))
    return (
        df.join(hits, F.col(left_key) == F.col("__hit_key"), "left")
        .withColumn(flag, F.coalesce(F.col("__hit"), F.lit(0)))
        .drop("__hit_key", "__hit")
    )


def number_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Ordinal (1, 2, ...) of each row within its group."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def lookup_best(dim: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key of a non-unique table, chosen by ``order`` (first wins)."""
    return number_within(dim, keys, order, "__rn").filter("__rn = 1").drop("__rn")
