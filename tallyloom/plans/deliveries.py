"""From delivered files to target accounts: staging that is checked, quarantined and reconciled, then migration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.codes import CodeBook
from ..session import fresh_path, reliable_checkpoint
from ..sources import extracts as ex
from ..sources.releases import Target, open_release, release
from ..sources.tables import Tables
from .accounts import ACCOUNT_COLUMNS, build_accounts, stamp_audit
from .context import DEFAULT_CONTEXT, RunContext
from .staging import BIGINT, DATETIME, MONEY, PAYMENTS, TEXT, StagingSpec, loadable_files, typed_staging
from .tenants import registered_tenants

#: The account extract; the tenant comes from the file's name and the close date stays text.
ACCOUNTS = StagingSpec("ACCOUNT_EXTRACT", "debt_accounts", (
    ("full_debt_code", BIGINT), ("short_debt_code", BIGINT), ("client_code", TEXT), ("client_group", TEXT), ("debtor_code", TEXT),
    ("account_no", TEXT), ("ma_status", TEXT), ("worktype", TEXT), ("operator", TEXT), ("closed", TEXT), ("reason_closed", TEXT),
    ("cause_description", TEXT), ("result_code", TEXT), ("result_date", DATETIME), ("orig_debt", MONEY), ("debit_amts", MONEY),
    ("paid_amts", MONEY), ("comm_amt", MONEY), ("date_of_debt", DATETIME), ("recovery_start_date", DATETIME), ("last_pay_date", DATETIME),
    ("debt_ref_no", TEXT), ("debt_ref_no2", TEXT), ("debt_ref_no3", TEXT), ("debt_ref_no_4", TEXT), ("status_history", TEXT),
    ("stat_code_hist_date_time", TEXT), ("stat_code_hist_op", TEXT),
))


class ReconciliationError(RuntimeError):
    """Raised when staging holds other records of a file than were read from it."""


def stage_delivery(files: DataFrame, lookups: DataFrame, spec: StagingSpec, root: str, load_id: int) -> DataFrame:
    """Stage one kind of extract under ``root`` by tenant and return the staged rows, read back.

    Records that don't fit their header go to ``quarantine``, and files of unregistered tenants to ``skipped``, each in a
    folder per staging table. Every record read from a file has to be staged or quarantined, or the load fails.
    """
    spark = files.sparkSession
    routed = ex.route_files(files.drop("content"), (spec.keyword,)).filter("known")
    chosen = loadable_files(files, lookups, spec.keyword)
    meta = chosen.select("file_id", "tenant_code", "shard")
    routed.join(meta, "file_id", "left_anti").select("file_id", "file_name", "tenant_code").write.parquet(f"{root}/skipped/{spec.table}")

    records = ex.file_records(chosen.select("file_id", "content"))
    ex.bad_records(records).join(meta, "file_id").write.parquet(f"{root}/quarantine/{spec.table}")
    rows = typed_staging(ex.pick_columns(ex.good_records(records), [c for c, _ in spec.columns]).join(meta, "file_id"), spec)
    release(spark, root, {spec.table: Target(rows)}, registered_tenants(CodeBook(lookups)), load_id)

    staged = open_release(spark, root)[spec.table]
    read = ex.data_records(records).filter(~F.col("is_repeated_header")).groupBy("file_id").agg(F.count("*").alias("n_read"))
    kept = staged.select("file_id").unionByName(
        spark.read.parquet(f"{root}/quarantine/{spec.table}").filter("line_no > 1").select("file_id")).groupBy("file_id").agg(F.count("*").alias("n_kept"))
    wrong = read.join(kept, "file_id", "full").filter("NOT n_read <=> n_kept").orderBy("file_id").limit(10).collect()
    if wrong:
        raise ReconciliationError(f"{spec.table}: " + ", ".join(f"file {r.file_id} has {r.n_read} records, {r.n_kept} kept" for r in wrong))
    return staged


def latest_records(staged: DataFrame, key: str) -> DataFrame:
    """Of the records that share a key, the one delivered last; records without a key are left out."""
    last = F.max_by(F.struct(*staged.columns), F.struct("file_id", "line_no")).alias("record")
    return staged.filter(F.col(key).isNotNull()).groupBy(key).agg(last).select("record.*")


def build_from_files(t: Tables, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Stage the account and payment files of ``t``, and write the stamped accounts that migrate under ``root``."""
    accounts = reliable_checkpoint(latest_records(stage_delivery(t.account_files, t.code_lookups, ACCOUNTS, root, ctx.load_id), "full_debt_code"))
    payments = stage_delivery(t.extract_files, t.code_lookups, PAYMENTS, root, ctx.load_id)
    book = CodeBook(t.code_lookups)
    migrated = build_accounts(accounts, payments, book, ctx).select(*ACCOUNT_COLUMNS).join(accounts.select("full_debt_code", "file_id"), "full_debt_code")
    release(t.spark, root, {"accounts": Target(stamp_audit(migrated, ctx), "debit_amts")}, registered_tenants(book), ctx.load_id)
    return open_release(t.spark, root)["accounts"]


def migrate_from_files(spark: SparkSession, source_dir: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """The accounts to migrate, from raw account and payment files to the written account table."""
    return build_from_files(Tables(spark, source_dir), fresh_path(spark, "delivery"), ctx).select(
        "full_debt_code", "tenant_code", "file_id", "status_id", "closure_reason_id", "date_closed", "debit_amts", "paid_amts")
