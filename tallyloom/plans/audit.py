"""Reconciliation and audit jobs: retention decomposition, exclusions, orphans, control totals."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import months_before
from ..functions.text import match_key
from ..operators.audit import Metric, control_totals, find_orphans
from ..operators.cleanse import scope_to_load
from ..operators.codes import CodeBook
from ..session import fresh_path, reliable_checkpoint
from ..sources.tables import Tables
from ..sources.totals import compare_loads, recorded_totals, write_with_totals
from . import sql_parts as q
from .accounts import ACCOUNT_COLUMNS, build_accounts, reference_attributes, retention_flags
from .codes import MAP_COST_CODES_SQL, charge_rows, cost_code_maps
from .context import DEFAULT_CONTEXT, RunContext
from .notes import build_note_entries, build_treatment_entries
from .payments import build_account_costs, build_allocations, build_payments, build_principals

FLAGS = ("is_open", "recently_closed", "recent_last_pay", "recent_payment")

# Children of the account extract and their account key.
CHILD_KEYS = (
    ("debtors", "debt_code"), ("related_parties", "extended_debt_code"), ("payments", "debt_code"),
    ("invoices", "full_debt_code"), ("debt_costs", "debtor_code"), ("arrangements", "extended_debt_code"),
    ("note_lines", "extended_debt_code"), ("treatments", "full_debt_code"), ("complaints", "extended_debt_code"),
)
EXCLUSION_CHILDREN = (
    ("note_lines", "extended_debt_code"), ("treatments", "full_debt_code"), ("payments", "debt_code"),
    ("invoices", "full_debt_code"), ("arrangements", "extended_debt_code"), ("complaints", "extended_debt_code"),
)

# Control totals of the staged extracts.
STAGING_METRICS = {
    "debt_accounts": [Metric("sum", "debit_amts", "total_debt"), Metric("sum", "paid_amts", "total_paid"),
                      Metric("sum", "comm_amt", "total_commission"),
                      Metric("count", "full_debt_code", "account_count")],
    "invoices": [Metric("sum", "invoice_amount", "total_debt"), Metric("sum", "invoice_costs", "total_costs"),
                 Metric("sum", "total_paid_amount", "total_paid")],
    "payments": [Metric("sum", "payment_amount", "total_payments"), Metric("count", "zid", "payment_count"),
                 Metric("avg", "payment_amount", "avg_payment"), Metric("min", "payment_amount", "min_payment"),
                 Metric("max", "payment_amount", "max_payment")],
}

# Control totals of the migrated target tables of one load.
LOAD_METRICS = {
    "migrate_accounts": [Metric("count", "*", "accounts"), Metric("sum", "debit_amts", "total_debt"),
                         Metric("sum", "paid_amts", "total_paid")],
    "migrate_payments": [Metric("count", "*", "payments"), Metric("sum", "amount", "total_payments"),
                         Metric("sum", "amount", "total_reversed", where="reversed")],
    "account_costs": [Metric("sum", "amount", "total_costs")],
    "payment_allocations": [Metric("sum", "amount", "total_allocated")],
    "principals": [Metric("sum", "amount", "total_principal")],
}


def filter_decomposition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts per combination of passing and failing retention clauses."""
    t = Tables(spark, source_dir)
    flags = retention_flags(t.debt_accounts, t.payments)
    return flags.groupBy(*FLAGS).agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("n_accounts")).select(
        *[F.col(f).cast("int") for f in FLAGS], F.col("kept").cast("int"), "n_accounts")


def exclusion_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per legacy status: accounts, excluded, unmapped, never paid, close-date range of the excluded."""
    t = Tables(spark, source_dir)
    book = CodeBook(t.code_lookups)
    flags = retention_flags(t.debt_accounts, t.payments)
    paid_ever = t.payments.select(F.col("debt_code").alias("__paid")).distinct()
    flags = flags.join(paid_ever, F.col("full_debt_code") == F.col("__paid"), "left")
    flags = book.resolve(flags, "ma_status", "account_status", "status")
    excluded = F.col("kept") == 0
    never = excluded & F.col("last_pay_date").isNull() & F.col("__paid").isNull()
    return flags.groupBy("ma_status").agg(
        F.count(F.lit(1)).alias("n_accounts"), F.count_if(excluded).alias("n_excluded"),
        F.count_if(F.col("status_resolution") == "unmapped").alias("n_unmapped"),
        F.count_if(never).alias("n_never_paid"),
        F.min(F.when(excluded, F.col("close_date"))).alias("min_close"),
        F.max(F.when(excluded, F.col("close_date"))).alias("max_close"))


def exclusion_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child rows left behind with the accounts retention excludes."""
    t = Tables(spark, source_dir)
    excluded = retention_flags(t.debt_accounts, t.payments).filter(F.col("kept") == 0).select(
        F.col("full_debt_code").alias("__x"))
    parts = []
    for table, key in EXCLUSION_CHILDREN:
        rows = getattr(t, table).join(excluded, F.col(key) == F.col("__x"), "left_semi")
        total = F.sum("payment_amount").cast("decimal(38,2)") if table == "payments" else F.lit(None).cast(
            "decimal(38,2)")
        parts.append(rows.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(key).alias("n_accounts"),
                              total.alias("total_amount")).select(F.lit(table).alias("child_table"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_money(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every payment, charge and invoice with its money: migrated, or left behind for a named reason.

    Rows are summed per account first, so that an account of any size is one row when accounts join.
    """
    t = Tables(spark, source_dir)
    book = CodeBook(t.code_lookups)

    def entry(outcome: str, n: Column, amount: Column) -> Column:
        return F.struct(F.lit(outcome).alias("outcome"), n.cast("long").alias("n"), amount.cast("decimal(38,2)").alias("amount"))

    # Payments that share a zid are copies of one.
    n, one, every = F.col("n"), F.col("one"), F.col("every")
    amount = F.coalesce("payment_amount", F.lit(0))
    pays = t.payments.groupBy("zid", "debt_code", F.col("transaction_no").isNull().alias("unnumbered")).agg(
        F.count(F.lit(1)).alias("n"), F.min(amount).alias("one"), F.sum(amount).alias("every"))
    outcomes = F.when(F.col("unnumbered"), F.array(entry("no_transaction", n, every))).otherwise(
        F.array(entry("migrated", F.lit(1), one), entry("repeated", n - 1, every - one)))
    pays = pays.select(F.lit("payments").alias("source"), F.col("debt_code").alias("full_debt_code"), F.inline(outcomes)).filter("n > 0")

    mapped, excluded = cost_code_maps(book)
    known = excluded.select("alias_key", F.lit("code_excluded").alias("outcome")).join(mapped, "alias_key", "left_anti").unionByName(
        mapped.select("alias_key", F.lit("migrated").alias("outcome")))
    charges = charge_rows(t.debt_costs).filter("amount != 0").join(book.small(known), match_key("code") == F.col("alias_key"), "left")
    charges = charges.select(F.lit("costs").alias("source"), F.col("debtor_code").alias("full_debt_code"),
                             F.coalesce("outcome", F.lit("code_unmapped")).alias("outcome"), F.lit(1).alias("n"), "amount")
    bills = t.invoices.select(F.lit("invoices").alias("source"), "full_debt_code", F.lit("migrated").alias("outcome"),
                              F.lit(1).alias("n"), F.coalesce("invoice_amount", F.lit(0)).alias("amount"))
    sums = [F.sum("n").alias("n_rows"), F.sum("amount").cast("decimal(38,2)").alias("amount")]
    money = pays.unionByName(charges).unionByName(bills).groupBy("source", "full_debt_code", "outcome").agg(*sums)
    accounts = retention_flags(t.debt_accounts, t.payments).select("full_debt_code", "tenant_code", "kept")
    outcome = F.when(F.col("kept").isNull(), "orphan").when(F.col("kept") == 0, "not_retained").otherwise(F.col("outcome"))
    return money.join(accounts, "full_debt_code", "left").withColumn("outcome", outcome).withColumnRenamed("n_rows", "n").groupBy(
        "source", "tenant_code", "outcome").agg(*sums)


def find_orphans_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child rows whose non-NULL account key has no account, per child table."""
    t = Tables(spark, source_dir)
    parents = t.debt_accounts.select("full_debt_code")
    parts = [find_orphans(getattr(t, table), key, parents, "full_debt_code", table) for table, key in CHILD_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_accounts(accounts: DataFrame, path: str) -> None:
    """Write the account table of a load, partitioned by load."""
    accounts.select(*ACCOUNT_COLUMNS).write.mode("errorifexists").partitionBy("load_id").parquet(path)


def reconcile_keys(spark: SparkSession, source_dir: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Accounts retention expects against those present in the written account table."""
    t = Tables(spark, source_dir)
    path = fresh_path(spark, "accounts")
    write_accounts(build_accounts(t.debt_accounts, t.payments, CodeBook(t.code_lookups), ctx), path)
    actual = scope_to_load(spark.read.parquet(path), ctx.load_id).select(
        F.col("full_debt_code").alias("__a")).distinct()
    flags = retention_flags(t.debt_accounts, t.payments).select("full_debt_code", "kept")
    joined = flags.join(actual, F.col("full_debt_code") == F.col("__a"), "full")
    return joined.agg(
        F.count_if(F.col("kept") == 1).alias("n_expected"), F.count_if(F.col("__a").isNotNull()).alias("n_actual"),
        F.count_if((F.col("kept") == 1) & F.col("__a").isNull()).alias("n_missing"),
        F.count_if((F.col("kept") == 0) & F.col("__a").isNotNull()).alias("n_unexpected"),
        F.count_if(F.col("full_debt_code").isNull() & F.col("__a").isNotNull()).alias("n_unknown"))


def staging_control_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Configured control totals of the staged extracts, one row per metric."""
    t = Tables(spark, source_dir)
    parts = [control_totals(getattr(t, table), metrics, table) for table, metrics in STAGING_METRICS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_targets(spark: SparkSession, source_dir: str, ctx: RunContext = DEFAULT_CONTEXT) -> dict[str, DataFrame]:
    """The migrated target tables of one load."""
    t = Tables(spark, source_dir)
    book = CodeBook(t.code_lookups)
    acc = reliable_checkpoint(build_accounts(t.debt_accounts, t.payments, book, ctx))
    pays = build_payments(t.payments, acc, book)
    princ = build_principals(t.invoices, acc)
    costs = build_account_costs(t.debt_costs, acc, book)
    stamp = F.lit(ctx.load_id).cast("int").alias("load_id")
    return {
        "migrate_accounts": acc.select(*ACCOUNT_COLUMNS),
        "migrate_payments": pays.select("*", stamp),
        "account_costs": costs.select("*", stamp),
        "payment_allocations": build_allocations(pays, princ, costs).select("*", stamp),
        "principals": princ.select("*", stamp),
    }


def load_metrics(spark: SparkSession, source_dir: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Control totals over the migrated target tables of one load."""
    targets = load_targets(spark, source_dir, ctx)
    parts = [control_totals(scope_to_load(targets[name], ctx.load_id), metrics, name, "target")
             for name, metrics in LOAD_METRICS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_load(spark: SparkSession, source_dir: str, root: str, ctx: RunContext) -> None:
    """Write one load's target tables under ``root``, with their control totals in its ledger."""
    targets = load_targets(spark, source_dir, ctx)
    write_with_totals({name: (targets[name], metrics) for name, metrics in LOAD_METRICS.items()}, f"{root}/tables", f"{root}/totals", ctx.load_id)


def compare_runs(spark: SparkSession, source_dir: str, ctx: RunContext = DEFAULT_CONTEXT, months: int = 3) -> DataFrame:
    """What a later cut-over date changes: the control totals of two whole loads, ``months`` apart, side by side.

    Accounts that closed or were last paid long enough before the later date are no longer retained, and their
    payments, costs and principals stay behind with them.
    """
    root = fresh_path(spark, "compared-loads")
    later = replace(ctx, as_of=months_before(ctx.as_of, -months), load_id=ctx.load_id + 1)
    for run in (ctx, later):
        write_load(spark, source_dir, root, run)
    return compare_loads(recorded_totals(spark, f"{root}/totals"), ctx.load_id, later.load_id)


def run_summary(spark: SparkSession, source_dir: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Per-table statistics with staging and load totals for one run, saved as a table and a CSV file.

    Rows are (scope, table_name, result_column, value, load_id): scope 'staging' for the
    extract totals, 'load' for the target totals and 'run' for the grand totals of rows
    and money across each scope. The load's target tables are written, and their totals observed
    on the way. The summary is written to the work folder as Parquet and as one CSV file and read back.
    """
    path = fresh_path(spark, "run-summary")
    write_load(spark, source_dir, path, ctx)
    staged = staging_control_totals(spark, source_dir).select(F.lit("staging").alias("scope"), "*")
    loaded = recorded_totals(spark, f"{path}/totals").select(F.lit("load").alias("scope"), "table_name", "result_column", "value")
    both = staged.unionByName(loaded)
    totals = both.filter(F.col("result_column").isin("account_count", "payment_count", "accounts", "payments",
                                                     "total_payments", "total_debt")).groupBy("scope", "result_column").agg(
        F.sum("value").cast("decimal(38,2)").alias("value")).select(
        F.lit("run").alias("scope"), F.concat(F.lit("all_"), F.col("scope")).alias("table_name"), "result_column",
        "value")
    summary = both.unionByName(totals).withColumn("load_id", F.lit(ctx.load_id))
    summary.write.mode("errorifexists").parquet(f"{path}/table")
    summary.coalesce(1).write.mode("errorifexists").option("header", True).csv(f"{path}/csv")
    return spark.read.parquet(f"{path}/table")


def load_footprint(spark: SparkSession, source_dir: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Rows and distinct accounts each target table holds for one load."""
    t = Tables(spark, source_dir)
    targets = load_targets(spark, source_dir, ctx)
    acc_keys = targets["migrate_accounts"].select("full_debt_code")
    pays = targets["migrate_payments"].select("zid", "full_debt_code")
    more = {
        "reference_attributes": reference_attributes(spark, source_dir).select("full_debt_code"),
        "treatment_entries": build_treatment_entries(t.treatments.join(acc_keys, "full_debt_code", "left_semi"))
        .select("full_debt_code"),
        "consolidate_notes": build_note_entries(t.note_lines).join(
            acc_keys.withColumnRenamed("full_debt_code", "extended_debt_code"), "extended_debt_code", "left_semi")
        .select(F.col("extended_debt_code").alias("full_debt_code")),
    }
    parts = []
    for name, df in targets.items():
        keyed = df.join(pays, "zid").select("full_debt_code") if name == "payment_allocations" else df
        parts.append(keyed.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("full_debt_code").alias(
            "n_accounts")).select(F.lit(name).alias("target"), "*"))
    for name, df in more.items():
        parts.append(df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("full_debt_code").alias(
            "n_accounts")).select(F.lit(name).alias("target"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_distinct(c: str, lg_k: int = 14) -> F.Column:
    """HLL sketch estimate of distinct non-NULL values (about 0.8% relative error at lg_k 14).

    Values are compared through their text form with a fixed prefix, so every type is
    sketched the same way and an empty string still counts as a value.
    """
    text = F.concat(F.lit("~"), F.col(c).cast("string"))
    return F.hll_sketch_estimate(F.hll_sketch_agg(text, lg_k))


def column_profile(df: DataFrame, table: str, lg_k: int = 14) -> DataFrame:
    """Exact row and null counts and approximate distinct counts of every column, in one scan.

    The sketches merge across partitions, so the aggregate is partial per task and only
    one small sketch per column and task reaches the final merge.
    """
    aggs = []
    for c in df.columns:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__n"), approx_distinct(c, lg_k).alias(f"{c}__d")]
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n_nulls"),
                        F.col(f"{c}__d").cast("double").alias("approx_distinct")) for c in df.columns]
    return wide.select(F.lit(table).alias("table_name"), F.col("__rows").alias("n_rows"), F.inline(F.array(*entries)))


def staging_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row, null and approximate distinct counts of every column of the large staged tables."""
    t = Tables(spark, source_dir)
    out = column_profile(t.note_lines, "note_lines").unionByName(column_profile(t.payments, "payments"))
    return out.select("table_name", "column_name", "n_rows", "n_nulls", "approx_distinct")


# --- cross-check SQL ------------------------------------------------------------------

def audit_sql(flags_sql: str, retained_sql: str) -> dict[str, str]:
    """Cross-check SQL of the audit jobs, given the retention flags and retained accounts SQL."""
    out = {}
    out["reconcile_money"] = f"""
WITH f AS (SELECT full_debt_code, tenant_code, greatest(is_open, recently_closed, recent_last_pay, recent_payment) AS kept
           FROM ({flags_sql})),
charges AS (SELECT debtor_code, column_name, amount FROM (
  UNPIVOT (SELECT debtor_code, COLUMNS('^chg_') FROM debt_costs) ON COLUMNS('^chg_') INTO NAME column_name VALUE amount)),
money AS (
  SELECT 'payments' AS source, debt_code AS k, payment_amount AS amount,
    CASE WHEN transaction_no IS NULL THEN 'no_transaction'
         WHEN row_number() OVER (PARTITION BY zid) > 1 THEN 'repeated' ELSE 'migrated' END AS outcome
  FROM payments
  UNION ALL
  SELECT 'costs', c.debtor_code, c.amount,
    CASE s.status WHEN 'mapped' THEN 'migrated' WHEN 'excluded' THEN 'code_excluded' ELSE 'code_unmapped' END
  FROM charges c JOIN ({MAP_COST_CODES_SQL}) s USING (column_name) WHERE c.amount <> 0
  UNION ALL
  SELECT 'invoices', full_debt_code, invoice_amount, 'migrated' FROM invoices)
SELECT source, tenant_code,
  CASE WHEN kept IS NULL THEN 'orphan' WHEN kept = 0 THEN 'not_retained' ELSE outcome END AS outcome,
  count(*) AS n_rows, CAST(sum(coalesce(amount, 0)) AS DECIMAL(38,2)) AS amount
FROM money LEFT JOIN f ON f.full_debt_code = money.k GROUP BY ALL"""
    out["filter_decomposition"] = f"""
SELECT CAST(is_open AS INTEGER) AS is_open, CAST(recently_closed AS INTEGER) AS recently_closed,
  CAST(recent_last_pay AS INTEGER) AS recent_last_pay, CAST(recent_payment AS INTEGER) AS recent_payment,
  CAST(greatest(is_open, recently_closed, recent_last_pay, recent_payment) AS INTEGER) AS kept, count(*) AS n_accounts
FROM ({flags_sql}) GROUP BY ALL"""
    j, _, _, res = q.resolved_sql("account_status", "f.ma_status")
    out["exclusion_breakdown"] = f"""
WITH f AS (SELECT *, greatest(is_open, recently_closed, recent_last_pay, recent_payment) AS kept FROM ({flags_sql}))
SELECT f.ma_status, count(*) AS n_accounts, count(*) FILTER (WHERE kept = 0) AS n_excluded,
  count(*) FILTER (WHERE {res} = 'unmapped') AS n_unmapped,
  count(*) FILTER (WHERE kept = 0 AND last_pay_date IS NULL
                   AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.debt_code = f.full_debt_code)) AS n_never_paid,
  min(close_date) FILTER (WHERE kept = 0) AS min_close, max(close_date) FILTER (WHERE kept = 0) AS max_close
FROM f {j} GROUP BY f.ma_status"""
    excluded = (f"(SELECT full_debt_code FROM debt_accounts WHERE full_debt_code NOT IN "
                f"(SELECT full_debt_code FROM ({retained_sql})))")
    parts = []
    for table, key in EXCLUSION_CHILDREN:
        total = "CAST(sum(payment_amount) AS DECIMAL(38,2))" if table == "payments" else "CAST(NULL AS DECIMAL(38,2))"
        parts.append(f"SELECT '{table}' AS child_table, count(*) AS n_rows, count(DISTINCT {key}) AS n_accounts, "
                     f"{total} AS total_amount FROM {table} WHERE {key} IN {excluded}")
    out["exclusion_impact"] = " UNION ALL ".join(parts)
    parts = []
    for table, key in CHILD_KEYS:
        parts.append(f"SELECT '{table}' AS child_table, count(*) AS n_rows, count(DISTINCT {key}) AS n_keys "
                     f"FROM {table} WHERE {key} IS NOT NULL AND {key} NOT IN (SELECT full_debt_code FROM debt_accounts)")
    out["find_orphans"] = " UNION ALL ".join(parts)
    out["reconcile_keys"] = f"""
SELECT (SELECT count(*) FROM ({retained_sql})) AS n_expected, (SELECT count(*) FROM ({retained_sql})) AS n_actual,
  CAST(0 AS BIGINT) AS n_missing, CAST(0 AS BIGINT) AS n_unexpected, CAST(0 AS BIGINT) AS n_unknown"""
    rows = []
    for table, metrics in STAGING_METRICS.items():
        for m in metrics:
            if m.expression == "invoice_costs":
                value, source = "0", ""
            else:
                value = f"coalesce(round(CAST({m.function}({m.expression}) AS DECIMAL(38,6)), 2), 0)"
                source = f" FROM {table}"
            rows.append(f"SELECT '{table}' AS table_name, '{m.result}' AS result_column, "
                        f"CAST({value} AS DECIMAL(38,2)) AS value{source}")
    out["staging_control_totals"] = " UNION ALL ".join(rows)
    return out
