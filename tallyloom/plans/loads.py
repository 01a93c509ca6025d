"""Load lifecycle jobs: staging writes, archives, verified copies, target appends and purges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DecimalType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from ..functions.dates import wall_clock
from ..operators.audit import ForeignKey, purge_load, purge_report
from ..operators.joins import insert_missing
from ..session import fresh_path, reliable_checkpoint
from ..sources.sinks import align_to_target, append_rows, replace_load, round_to_millis
from .audit import load_targets
from .context import DEFAULT_CONTEXT, RunContext
from .payments import migrated_payments
from .staging import SPECS, stage, stage_note_extracts

ARCHIVE_LOAD, ARCHIVED_AT = 7, dt.datetime(2024, 6, 30, 12, 0)

# Target payment table: columns in order, timestamps held in milliseconds.
PAYMENT_TARGET = StructType([
    StructField("payment_id", LongType()), StructField("account_id", LongType()),
    StructField("amount", DecimalType(18, 2)), StructField("entered_at", TimestampNTZType()),
    StructField("payment_type", IntegerType()), StructField("reversed", BooleanType()),
    StructField("created_at", TimestampNTZType()), StructField("load_id", IntegerType()),
])

# Foreign keys among the target tables, and the order deletes run (children first).
TARGET_KEYS = (
    ForeignKey("migrate_payments", "account_id", "migrate_accounts", "account_id"),
    ForeignKey("account_costs", "account_id", "migrate_accounts", "account_id"),
    ForeignKey("payment_allocations", "zid", "migrate_payments", "zid"),
)
DELETE_ORDER = ("payment_allocations", "account_costs", "migrate_payments", "migrate_accounts")


def write_staging(spark: SparkSession, source_dir: str, root: str, load_id: int) -> dict[str, str]:
    """Stage every extract kind into its own table under ``root``, replacing this load's partitions."""
    paths = {}
    for spec in SPECS:
        path = f"{root}/{spec.table}"
        replace_load(stage(spark, source_dir, spec), path, load_id)
        paths[spec.table] = path
    return paths


def stage_all_extracts(spark: SparkSession, source_dir: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Every extract kind staged into its own typed table per tenant and load.

    The tables are written under the work folder; the result lists, per staging table,
    tenant and load, the rows and files read back from storage.
    """
    root = fresh_path(spark, "staging")
    paths = write_staging(spark, source_dir, root, ctx.load_id)
    parts = []
    for table, path in paths.items():
        parts.append(spark.read.parquet(path).groupBy("tenant_code", "load_id").agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_distinct("file_id").alias("n_files"))
            .select(F.lit(table).alias("staging_table"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def archive(staged: DataFrame, archive_path: str, catalog_path: str, table_name: str, load_id: int,
            archived_at: dt.datetime) -> DataFrame:
    """Keep each tenant's staged rows stamped with load and time; returns the new catalogue rows.

    All tenants are written in one job, partitioned by tenant and load. Then a catalogue row per tenant points
    readers at the new load, so ``archived_rows`` gives each tenant's latest load only, and the one before if a
    write stops midway. A repeated load replaces its own partitions. Rows and tenants are observed on the
    write and must match what storage holds. An extract without rows leaves the archive as it is and adds
    no catalogue row. A row without a tenant stops the archive before readers see any of it.
    """
    spark, keys = staged.sparkSession, ["tenant_code", "load_id"]
    seen = Observation(f"archive_{table_name}")
    stamped = staged.withColumns({
        "load_id": F.lit(load_id).cast("int"), "archived_at": wall_clock(archived_at)})
    stamped.observe(seen, F.count(F.lit(1)).alias("n"), F.collect_set("tenant_code").alias("tenants")).write.mode(
        "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(archive_path)
    tenants = seen.get["tenants"]
    written = stamped.limit(0)
    if tenants:
        written = archive_table(spark, archive_path).where((F.col("load_id") == load_id) & F.col("tenant_code").isin(tenants))
    entries = reliable_checkpoint(written.groupBy("tenant_code").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "tenant_code", F.lit(table_name).alias("table_name"), F.lit(load_id).cast("int").alias("load_id"),
        wall_clock(archived_at).alias("archived_at"), "n_rows"))
    total = entries.agg(F.sum("n_rows")).first()[0] or 0
    if total != seen.get["n"]:
        raise RuntimeError(f"archive of {table_name}: {seen.get['n']} rows observed, {total} written")
    append_rows(entries.withColumn("swept", F.lit(False)), catalog_path)
    return entries


def archive_table(spark: SparkSession, archive_path: str) -> DataFrame:
    """All loads of an archive. Tenant codes stay text, also where they look like numbers."""
    fields = spark.read.parquet(archive_path).schema.fields
    return spark.read.schema(StructType([
        StructField("tenant_code", StringType()) if f.name == "tenant_code" else f for f in fields])).parquet(archive_path)


def archived_rows(spark: SparkSession, archive_path: str, catalog_path: str) -> DataFrame:
    """Each tenant's rows of the load that the catalogue points at; other loads' files are not read."""
    latest = latest_archives(spark.read.parquet(catalog_path)).select("tenant_code", "load_id")
    return archive_table(spark, archive_path).join(latest, ["tenant_code", "load_id"], "left_semi")


def archive_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive each tenant's staged note extract as load 7 and return the catalogue rows."""
    root = fresh_path(spark, "archive")
    return archive(stage_note_extracts(spark, source_dir), f"{root}/note_lines", f"{root}/catalogue",
                   "note_lines", ARCHIVE_LOAD, ARCHIVED_AT)


def latest_archives(catalogue: DataFrame) -> DataFrame:
    """The catalogue's current state: each tenant's latest archive, and whether it was swept.

    The catalogue only grows: a sweep adds a row that repeats the archive's with ``swept`` set.
    """
    entry = F.struct("archived_at", "load_id", "swept", "n_rows", "table_name")
    return catalogue.groupBy("tenant_code").agg(F.max(entry).alias("e")).select("tenant_code", "e.*")


def sweep(spark: SparkSession, catalog_path: str, archive_path: str, dest_path: str, older_than: dt.datetime) -> DataFrame:
    """Copy unswept archives older than a cut-off and mark each swept only if its copy is complete.

    All due archives are copied in one job. The copy of an earlier, incomplete sweep is replaced and the
    source is never written. The destination is read back, and its count must equal the source's and the
    catalogue's. Archives that a later load replaced are not due, nor are those swept before.
    """
    catalogue = spark.read.parquet(catalog_path)
    due = reliable_checkpoint(latest_archives(catalogue).where(
        ~F.col("swept") & (F.col("archived_at") < wall_clock(older_than))))
    keys = ["tenant_code", "load_id"]
    if due.isEmpty():
        return due.select(*keys, F.lit(0).cast("bigint").alias("source_rows"), F.lit(0).cast("bigint").alias("dest_rows"), "swept")
    source = archive_table(spark, archive_path).join(due.select(*keys), keys, "left_semi")
    source.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(dest_path)
    counted = due
    for rows, name in ((source, "source_rows"), (archive_table(spark, dest_path), "dest_rows")):
        counted = counted.join(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)), keys, "left")
    counted = reliable_checkpoint(counted.fillna(0, ["source_rows", "dest_rows"]).withColumn(
        "swept", (F.col("source_rows") == F.col("dest_rows")) & (F.col("source_rows") == F.col("n_rows"))))
    append_rows(counted.where("swept").select(*catalogue.columns), catalog_path)
    return counted.select("tenant_code", "load_id", "source_rows", "dest_rows", "swept")


def copy_verified_archives(spark: SparkSession, source_dir: str, older_than: dt.datetime = dt.datetime(2024, 7, 1)
                           ) -> DataFrame:
    """Archive the staged notes, then copy every unswept archive and verify it by row count."""
    root = fresh_path(spark, "archive")
    archive(stage_note_extracts(spark, source_dir), f"{root}/note_lines", f"{root}/catalogue", "note_lines",
            ARCHIVE_LOAD, ARCHIVED_AT)
    return sweep(spark, f"{root}/catalogue", f"{root}/note_lines", f"{root}/long_term", older_than)


def append_payments_target(spark: SparkSession, source_dir: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Migrated payments appended to a millisecond target, aligned to its columns."""
    pays = migrated_payments(spark, source_dir, ctx).withColumns({
        "entered_at": round_to_millis("entered_at"), "load_id": F.lit(ctx.load_id)})
    aligned = align_to_target(pays, PAYMENT_TARGET, {"zid": "payment_id"})
    path = fresh_path(spark, "payment-target")
    spark.createDataFrame([], PAYMENT_TARGET).write.parquet(path)
    append_rows(aligned, path)
    return spark.read.schema(PAYMENT_TARGET).parquet(path)


def append_missing(existing: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """The existing target plus every new row whose key it lacks, each key once."""
    return existing.unionByName(insert_missing(existing, new, [key]))


def target_tables(spark: SparkSession, source_dir: str, ctx: RunContext = DEFAULT_CONTEXT) -> dict[str, DataFrame]:
    """The purgeable target tables of one load, each with its load_id, written once and read back."""
    targets, root = load_targets(spark, source_dir, ctx), fresh_path(spark, "targets")
    for k in DELETE_ORDER:
        targets[k].write.parquet(f"{root}/{k}")
    return {k: spark.read.parquet(f"{root}/{k}") for k in DELETE_ORDER}


def purge(tables: dict[str, DataFrame], load_id: int, out_root: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Remove one load and its dependants; survivors are written to a new location."""
    survivors, _ = purge_load(tables, TARGET_KEYS, "migrate_accounts", load_id, DELETE_ORDER)
    written = {}
    for name in DELETE_ORDER:
        survivors[name].write.mode("errorifexists").parquet(f"{out_root}/{name}")
        written[name] = survivors[name].sparkSession.read.parquet(f"{out_root}/{name}")
    # Counted as written, so that no survivor is looked for twice.
    return written, purge_report(tables, written, DELETE_ORDER)


def delete_blockers(tables: dict[str, DataFrame], principals: DataFrame, load_id: int) -> DataFrame:
    """Child rows, of any load, pointing at a row of the load to delete, per foreign key."""
    acc = tables["migrate_accounts"].filter(F.col("load_id") == load_id)
    pays = tables["migrate_payments"].join(acc.select("account_id"), "account_id", "left_semi")
    checks = [
        ("migrate_payments", "account_id", "migrate_accounts",
         tables["migrate_payments"].join(acc.select("account_id"), "account_id", "left_semi")),
        ("account_costs", "account_id", "migrate_accounts",
         tables["account_costs"].join(acc.select("account_id"), "account_id", "left_semi")),
        ("principals", "full_debt_code", "migrate_accounts",
         principals.join(acc.select("full_debt_code"), "full_debt_code", "left_semi")),
        ("payment_allocations", "zid", "migrate_payments",
         tables["payment_allocations"].join(pays.select("zid"), "zid", "left_semi")),
    ]
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(child).alias("child_table"), F.lit(col).alias("fk_column"), F.lit(parent).alias("parent_table"), "n_rows")
        for child, col, parent, df in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
