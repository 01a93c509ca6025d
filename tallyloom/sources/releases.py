"""Target tables that switch to a new load together.

A release is a folder with one folder per target table and a ledger. Every attempt to load writes into
folders of its own, which no reader looks at. One file added to the ledger then points the loaded parts of all
tables, usually their tenants, at the new attempt. Readers take the newest entry of each table and part, so they
see the old load everywhere or the new one everywhere, and an attempt that stops leaves nothing visible. Other
parts' rows are neither read nor written. The ledger also keeps each load's rows and money, counted as they were
written. Nothing is ever deleted; folders that no entry points at any more can be cleared at any time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.cleanse import update_from

LEDGER = "ledger"
BUCKETS = 64
ENTRY = ("switch long, target string, split_by string, part string, attempt string, load_id int, n_rows long, amount decimal(38,2), "
         "columns string")


@dataclass(frozen=True)
class Target:
    """Rows of a target table, the money column that the ledger adds up, if any, and the column that parts it."""

    rows: DataFrame
    amount: str | None = None
    split_by: str = "tenant_code"


def ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every entry of every load, one per load, target and part; empty before the first load."""
    try:
        return spark.read.schema(ENTRY).parquet(f"{root}/{LEDGER}")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ENTRY)


def write_attempt(target: Target, root: str, name: str, parts: list[str], attempt: str) -> list[tuple]:
    """Write one table's rows of ``parts`` where no reader looks; returns (part, rows, money) as written."""
    money = F.col(target.amount) if target.amount else F.lit(0)
    observed = Observation()
    totals = []
    for i, part in enumerate(parts):
        own = F.col(target.split_by) == part
        totals += [F.count_if(own).alias(f"n{i}"), F.sum(F.when(own, money)).cast("decimal(38,2)").alias(f"a{i}")]
    # Few files per part, and a large part by several tasks.
    rows = target.rows.filter(F.col(target.split_by).isin(parts)).hint("rebalance", target.split_by)
    rows.observe(observed, *totals).write.partitionBy(target.split_by).parquet(
        f"{root}/{name}/attempt={attempt}")
    found = observed.get
    return [(part, found[f"n{i}"], found[f"a{i}"] or Decimal(0)) for i, part in enumerate(parts)]


def release(spark: SparkSession, root: str, targets: dict[str, Target], parts: Iterable[str], load_id: int) -> DataFrame:
    """Replace ``parts`` in all ``targets`` at once and return the new entries of the ledger.

    A part without rows ends up empty. Loads of different parts may run side by side; loads of the same part
    have to follow each other.
    """
    parts, attempt, written = sorted(set(parts)), uuid.uuid4().hex, []
    for name, target in targets.items():
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in target.rows.schema if f.name != target.split_by)
        written += [(name, target.split_by, part, attempt, load_id, n, amount, columns)
                    for part, n, amount in write_attempt(target, root, name, parts, attempt)]
    switch = (ledger(spark, root).agg(F.max("switch")).first()[0] or 0) + 1
    # One file, so that it appears as a whole or not at all.
    entries = spark.createDataFrame([(switch, *row) for row in written], ENTRY)
    entries.coalesce(1).write.mode("append").parquet(f"{root}/{LEDGER}")
    return ledger(spark, root).filter(F.col("attempt") == attempt)


def current(spark: SparkSession, root: str) -> DataFrame:
    """The ledger's entries that readers see: the newest of each target and part."""
    entries = ledger(spark, root)
    newest = entries.groupBy("target", "part").agg(F.max_by(F.struct(*entries.columns), F.struct("switch", "attempt")).alias("entry"))
    return newest.select("entry.*")


def open_release(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All target tables as one moment's readers see them; later switches don't change them.

    Only the visible attempts' folders are listed. There is one entry per table and part.
    """
    tables, columns = {}, {}
    for entry in current(spark, root).orderBy("target", "switch").collect():
        columns[entry.target] = f"{entry.columns}, `{entry.split_by}` string"
        paths = tables.setdefault(entry.target, [])
        if entry.n_rows:
            paths.append(f"{root}/{entry.target}/attempt={entry.attempt}/{entry.split_by}={entry.part}")
    read = {}
    for name, paths in tables.items():
        rows = spark.read.schema(columns[name]).option("basePath", f"{root}/{name}")
        read[name] = rows.parquet(*paths).drop("attempt") if paths else spark.createDataFrame([], columns[name])
    return read


def bucket(key: str) -> Column:
    """A part for tables that are updated by key: one of BUCKETS, by the key's hash."""
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("string")


def update_release(spark: SparkSession, root: str, name: str, source: DataFrame, key: str, sets: dict[str, str], load_id: int) -> list[str]:
    """Update a released table that is split by ``bucket`` from ``source`` (unique on ``key``); returns the buckets rewritten.

    Every assignment reads the old row, as in ``update_from``. Only buckets with a value that really changes are written
    anew, so a rerun writes nothing and the files of the others stay in use.
    """
    table = open_release(spark, root)[name]
    near = table.join(source.select(key), key, "left_semi")
    after = update_from(near, source, [key], sets).select(key, F.struct(*sets).alias("after"))
    changed = near.select(key, "bucket", F.struct(*sets).alias("before")).join(after, key).filter("NOT before <=> after")
    buckets = sorted(r.bucket for r in changed.select("bucket").distinct().collect())
    if buckets:
        rows = update_from(table.filter(F.col("bucket").isin(buckets)), source, [key], sets)
        release(spark, root, {name: Target(rows, split_by="bucket")}, buckets, load_id)
    return buckets
