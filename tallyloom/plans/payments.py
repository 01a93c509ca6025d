"""Money jobs: bank transactions, payments, principals, costs and payment allocations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_legacy_datetime
from ..functions.numbers import parse_money
from ..functions.text import clean_value, remove_chars, strip_ws
from ..operators.codes import CodeBook
from ..operators.keys import assign_keys
from ..operators.reshape import explode_aligned
from ..session import fresh_path, reliable_checkpoint
from ..sources.tables import Tables
from . import sql_parts as q
from .accounts import build_accounts, retained_accounts
from .codes import charge_rows, cost_code_maps
from .context import DEFAULT_CONTEXT, RunContext

PRINCIPAL, COST, OVERPAYMENT = 1, 2, 4
DIRECT, TRUST = 2, 1
#: What tells bank transactions apart, in the order of their ids.
TRANSACTION_VALUES = ("transaction_no", "entered_at", "effective_date", "amount", "method_id")


def invoice_key(c) -> F.Column:
    """Invoice reference with every CR, LF and space removed (case kept)."""
    return F.translate(c, "\r\n ", "")


def _nonzero(c: str) -> F.Column:
    return F.col(c).isNotNull() & (F.col(c) != 0)


def transaction_values(payments: DataFrame, retained: DataFrame, book: CodeBook) -> DataFrame:
    """The payments of retained accounts with the values of the bank transaction they came in with."""
    pays = payments.join(retained.select(F.col("full_debt_code").alias("debt_code")), "debt_code", "left_semi")
    pays = book.resolve(pays, "payment_method", "payment_method", "method")
    return pays.select(
        "zid", "transaction_no", F.coalesce("payment_amount", F.lit(0)).cast("decimal(18,2)").alias("amount"),
        "effective_date", "method_id", F.col("date_time_entered").alias("entered_at"))


def build_bank_transactions(payments: DataFrame, retained: DataFrame, book: CodeBook) -> DataFrame:
    return transaction_values(payments, retained, book).drop("zid").distinct()


def bank_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct bank transactions behind the payments of migrated accounts."""
    t = Tables(spark, source_dir)
    return build_bank_transactions(t.payments, retained_accounts(t.debt_accounts, t.payments), CodeBook(t.code_lookups))


def build_payments(payments: DataFrame, accounts: DataFrame, book: CodeBook) -> DataFrame:
    """Target payments of migrated accounts, one per zid (repeated zids are copies)."""
    acc = accounts.select(F.col("full_debt_code").alias("debt_code"), "account_id", "tenant_code")
    pays = payments.filter(F.col("transaction_no").isNotNull()).dropDuplicates(["zid"]).join(acc, "debt_code")
    pays = book.resolve_operator(pays.withColumn("__op", clean_value("payment_operator")), "__op", "op")
    return pays.select(
        "zid", F.col("debt_code").alias("full_debt_code"), "account_id", "transaction_no",
        F.col("payment_amount").alias("amount"), F.col("date_time_entered").alias("entered_at"),
        F.when(F.upper(strip_ws("payment_code")) == "PAYD", DIRECT).otherwise(TRUST).cast("int").alias("payment_type"),
        F.col("rev_code").isNotNull().alias("reversed"),
        F.col("op_contact_id").alias("operator_contact_id"),
        invoice_key(F.col("z_ref")).alias("invoice_key"),
        "allocated_principal", "allocated_cost", "allocated_overpayment", "tenant_code",
    )


PAYMENT_COLUMNS = (
    "zid", "full_debt_code", "account_id", "transaction_no", "amount", "entered_at", "payment_type", "reversed",
    "operator_contact_id", "invoice_key", "allocated_principal", "allocated_cost", "allocated_overpayment",
)


def migrated_payments(spark: SparkSession, source_dir: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    t = Tables(spark, source_dir)
    book = CodeBook(t.code_lookups)
    return build_payments(t.payments, build_accounts(t.debt_accounts, t.payments, book, ctx), book)


def migrate_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target payments: direct or trust, reversal flag, operator and allocation parts."""
    return migrated_payments(spark, source_dir).select(*PAYMENT_COLUMNS)


def link_bank_transactions(spark: SparkSession, source_dir: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Write the bank transactions under ids of their own, and the payments with the id they came in with.

    Returns each payment's transaction and how many payments share it.
    """
    t = Tables(spark, source_dir)
    book = CodeBook(t.code_lookups)
    accounts = build_accounts(t.debt_accounts, t.payments, book, ctx)
    numbered = t.payments.filter(F.col("transaction_no").isNotNull())
    values = transaction_values(numbered.dropDuplicates(["zid"]), accounts, book)
    transactions_path, payments_path = fresh_path(spark, "bank-transactions"), fresh_path(spark, "linked-payments")
    assign_keys(values.drop("zid").distinct(), [F.col(c).asc_nulls_first() for c in TRANSACTION_VALUES],
                "bank_transaction_id").write.parquet(transactions_path)
    transactions = spark.read.parquet(transactions_path)
    same = [values[c].eqNullSafe(transactions[c]) for c in TRANSACTION_VALUES]
    links = values.join(transactions, same).select("zid", "bank_transaction_id")
    build_payments(numbered, accounts, book).join(links, "zid").write.parquet(payments_path)
    linked = spark.read.parquet(payments_path).select("zid", "bank_transaction_id")
    return linked.join(linked.groupBy("bank_transaction_id").agg(F.count(F.lit(1)).alias("n_payments")), "bank_transaction_id").select(
        "zid", "bank_transaction_id", "n_payments")


def build_principals(invoices: DataFrame, retained: DataFrame) -> DataFrame:
    inv = invoices.join(retained.select("full_debt_code"), "full_debt_code", "left_semi")
    return inv.select(
        "full_debt_code", invoice_key(F.col("invoice_number")).alias("invoice_key"),
        F.col("invoice_amount").alias("amount"),
        F.coalesce("total_paid_amount", F.lit(0)).cast("decimal(18,2)").alias("paid"),
        F.coalesce("outstanding", F.lit(0)).cast("decimal(18,2)").alias("balance"),
        "invoice_date", "entry_date")


def principals(spark: SparkSession, source_dir: str) -> DataFrame:
    """One principal per invoice line of a migrated account."""
    t = Tables(spark, source_dir)
    return build_principals(t.invoices, retained_accounts(t.debt_accounts, t.payments))


def principals_multivalue(spark: SparkSession, source_dir: str) -> DataFrame:
    """One principal per amount in the aligned invoice lists of a retained account; apostrophes are dropped.

    An account's lists count only with amounts and dates. An amount that is no number gives no principal.
    """
    t = Tables(spark, source_dir)
    lists = ("invoice_number", "invoice_date", "invoice_paid", "invoice_balance")
    rows = t.account_records.filter("invoice_lists.invoice_amount IS NOT NULL AND invoice_lists.invoice_date IS NOT NULL")
    rows = rows.dropDuplicates(["zid"]).select(F.col("extended_debt_code").alias("full_debt_code"), "zid", "invoice_lists.*").join(
        retained_accounts(t.debt_accounts, t.payments).select("full_debt_code"), "full_debt_code", "left_semi")
    rows = explode_aligned(rows, "invoice_amount", lists, keep=["full_debt_code", "zid", "account_no", "invoice_description"])
    rows = rows.withColumns({c: remove_chars(c, "'") for c in ("invoice_amount", *lists)})
    return rows.select(
        "full_debt_code", "zid", F.col("position").cast("int"), "account_no", "invoice_description",
        invoice_key(F.col("invoice_number")).alias("invoice_key"), parse_legacy_datetime("invoice_date").cast("date").alias("invoice_date"),
        parse_money("invoice_amount").alias("amount"), parse_money("invoice_paid").alias("paid"),
        parse_money("invoice_balance").alias("balance")).filter(F.col("amount").isNotNull())


def statement_invoices(spark: SparkSession, source_dir: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """One target invoice per statement line of a retained account; the invoice total stays empty."""
    t = Tables(spark, source_dir)
    inv = t.invoices.join(retained_accounts(t.debt_accounts, t.payments).select("full_debt_code"),
                          "full_debt_code", "left_semi")
    return inv.select("full_debt_code", invoice_key(F.col("invoice_number")).alias("invoice_key"),
                      "invoice_date", "entry_date", strip_ws("description").alias("description"),
                      F.lit(None).cast("decimal(18,2)").alias("invoice_total"),
                      F.lit(ctx.load_id).alias("load_id"))


def build_staging_costs(costs: DataFrame, book: CodeBook) -> DataFrame:
    """One long row per non-zero charge with its cost type and master cost."""
    rows = charge_rows(costs).filter(_nonzero("amount"))
    mapped, _ = cost_code_maps(book)
    out = rows.join(book.small(mapped), F.regexp_replace("code", "[^A-Z0-9]", "") == F.col("alias_key"), "left")
    return out.select("debtor_code", "code", "column_name", "amount", "paid",
                      F.col("cost_type_id").cast("int"), F.col("master_cost_id").cast("int"))


def staging_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide charge extract as long rows, one per non-zero charge."""
    t = Tables(spark, source_dir)
    return build_staging_costs(t.debt_costs, CodeBook(t.code_lookups))


def build_account_costs(costs: DataFrame, accounts: DataFrame, book: CodeBook) -> DataFrame:
    staged = build_staging_costs(costs, book).filter(F.col("cost_type_id").isNotNull())
    acc = accounts.select(F.col("full_debt_code").alias("debtor_code"), "account_id",
                          F.col("recovery_start_date").alias("cost_date"))
    return staged.join(acc, "debtor_code").select(
        F.col("debtor_code").alias("full_debt_code"), "code", "account_id", "cost_type_id", "master_cost_id",
        "amount", "paid", "cost_date")


def account_costs(spark: SparkSession, source_dir: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """One target cost per mapped non-zero charge of a migrated account."""
    t = Tables(spark, source_dir)
    book = CodeBook(t.code_lookups)
    return build_account_costs(t.debt_costs, build_accounts(t.debt_accounts, t.payments, book, ctx), book)


def build_allocations(payments: DataFrame, principal_rows: DataFrame, costs: DataFrame) -> DataFrame:
    """Principal, cost and overpayment parts of each payment.

    Principal parts go to every principal of the account with the same invoice key
    (ignoring case); the cost part goes once to the account's cost with the smallest code.
    """
    pays = payments.select("zid", "full_debt_code", "account_id", "invoice_key", "allocated_principal",
                           "allocated_cost", "allocated_overpayment")
    keyed = pays.filter(_nonzero("allocated_principal")).withColumn("__k", F.upper("invoice_key"))
    princ = keyed.join(
        principal_rows.select("full_debt_code", F.col("invoice_key").alias("target"),
                              F.upper("invoice_key").alias("__k")),
        ["full_debt_code", "__k"], "inner")
    princ = princ.select(
        "zid", F.lit(PRINCIPAL).alias("alloc_type"), "target", "account_id",
        F.col("allocated_principal").alias("amount"))
    first_cost = costs.groupBy("account_id").agg(F.min("code").alias("target"))
    cost = pays.filter(_nonzero("allocated_cost")).join(first_cost, "account_id").select(
        "zid", F.lit(COST).alias("alloc_type"), "target", "account_id", F.col("allocated_cost").alias("amount"))
    over = pays.filter(_nonzero("allocated_overpayment")).select(
        "zid", F.lit(OVERPAYMENT).alias("alloc_type"), F.lit(None).cast("string").alias("target"), "account_id",
        F.col("allocated_overpayment").alias("amount"))
    return princ.unionByName(cost).unionByName(over).withColumn("alloc_type", F.col("alloc_type").cast("int"))


def payment_allocations(spark: SparkSession, source_dir: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Each migrated payment split into its non-zero principal, cost and overpayment parts."""
    t = Tables(spark, source_dir)
    book = CodeBook(t.code_lookups)
    acc = reliable_checkpoint(build_accounts(t.debt_accounts, t.payments, book, ctx))
    pays = build_payments(t.payments, acc, book)
    princ = build_principals(t.invoices, acc)
    costs = build_account_costs(t.debt_costs, acc, book)
    return build_allocations(pays, princ, costs)


# --- cross-check SQL ------------------------------------------------------------------


def payment_sql(retained_sql: str, accounts_sql: str) -> dict[str, str]:
    """Cross-check SQL of the money jobs, given the SQL of retained and migrated accounts."""
    out = {}
    j, _, ident, _ = q.resolved_sql("payment_method", "p.payment_method")
    out["bank_transactions"] = f"""
SELECT DISTINCT p.transaction_no, CAST(coalesce(p.payment_amount, 0) AS DECIMAL(18,2)) AS amount, p.effective_date,
  {ident} AS method_id, p.date_time_entered AS entered_at
FROM payments p {j} WHERE p.debt_code IN (SELECT full_debt_code FROM ({retained_sql}))"""
    out["link_bank_transactions"] = f"""
WITH b AS (
  SELECT *, row_number() OVER (ORDER BY transaction_no, entered_at NULLS FIRST, effective_date NULLS FIRST, amount,
                               method_id NULLS FIRST) AS bank_transaction_id
  FROM ({out["bank_transactions"]}) WHERE transaction_no IS NOT NULL),
p AS (
  SELECT DISTINCT p.zid, p.transaction_no, coalesce(p.payment_amount, 0) AS amount, p.effective_date, {ident} AS method_id,
    p.date_time_entered AS entered_at
  FROM payments p {j} WHERE p.debt_code IN (SELECT full_debt_code FROM ({retained_sql})))
SELECT p.zid, b.bank_transaction_id, count(*) OVER (PARTITION BY b.bank_transaction_id) AS n_payments
FROM p JOIN b ON p.transaction_no = b.transaction_no AND p.amount = b.amount
  AND p.effective_date IS NOT DISTINCT FROM b.effective_date AND p.method_id IS NOT DISTINCT FROM b.method_id
  AND p.entered_at IS NOT DISTINCT FROM b.entered_at"""
    oj, contact, _ = q.operator_resolution_sql(q.clean_sql("p.payment_operator"))
    pays = f"""
SELECT p.zid, p.debt_code AS full_debt_code, acc.account_id, p.transaction_no, p.payment_amount AS amount,
  p.date_time_entered AS entered_at,
  CAST(CASE WHEN upper({q.strip_sql('p.payment_code')}) = 'PAYD' THEN 2 ELSE 1 END AS INTEGER) AS payment_type,
  p.rev_code IS NOT NULL AS reversed, {contact} AS operator_contact_id,
  replace(replace(replace(p.z_ref, chr(13), ''), chr(10), ''), ' ', '') AS invoice_key,
  p.allocated_principal, p.allocated_cost, p.allocated_overpayment
FROM (SELECT DISTINCT * FROM payments WHERE transaction_no IS NOT NULL) p
JOIN ({accounts_sql}) acc ON acc.full_debt_code = p.debt_code {oj}"""
    out["migrate_payments"] = pays
    princ = f"""
SELECT full_debt_code, replace(replace(replace(invoice_number, chr(13), ''), chr(10), ''), ' ', '') AS invoice_key,
  invoice_amount AS amount, CAST(coalesce(total_paid_amount, 0) AS DECIMAL(18,2)) AS paid,
  CAST(coalesce(outstanding, 0) AS DECIMAL(18,2)) AS balance, invoice_date, entry_date
FROM invoices WHERE full_debt_code IN (SELECT full_debt_code FROM ({retained_sql}))"""
    out["principals"] = princ
    staged = f"""
WITH c AS (
  SELECT debtor_code, column_name, upper(substr(column_name, 5)) AS code, amount
  FROM (UNPIVOT (SELECT debtor_code, COLUMNS('^chg_') FROM debt_costs) ON COLUMNS('^chg_') INTO NAME column_name VALUE amount)),
pd AS (
  SELECT debtor_code, upper(substr(column_name, 6)) AS code, amount AS paid
  FROM (UNPIVOT (SELECT debtor_code, COLUMNS('^paid_') FROM debt_costs) ON COLUMNS('^paid_') INTO NAME column_name VALUE amount)),
m AS (
  SELECT {q.match_key_sql('alias')} AS alias_key, arg_min(lookup_id, (lookup_id, label, pos)) AS cost_type_id,
    arg_min(parent_id, (lookup_id, label, pos)) AS master_cost_id
  FROM (SELECT lookup_id, label, parent_id, unnest(aliases) AS alias, generate_subscripts(aliases, 1) AS pos
        FROM code_lookups WHERE domain = 'cost_code' AND lookup_id IS NOT NULL) GROUP BY 1)
SELECT c.debtor_code, c.code, c.column_name, c.amount, pd.paid, CAST(m.cost_type_id AS INTEGER) AS cost_type_id,
  CAST(m.master_cost_id AS INTEGER) AS master_cost_id
FROM c LEFT JOIN pd USING (debtor_code, code) LEFT JOIN m ON {q.match_key_sql('c.code')} = m.alias_key
WHERE c.amount <> 0"""
    out["staging_costs"] = staged
    costs = f"""
SELECT s.debtor_code AS full_debt_code, s.code, acc.account_id, s.cost_type_id, s.master_cost_id, s.amount, s.paid,
  a.recovery_start_date AS cost_date
FROM ({staged}) s JOIN ({accounts_sql}) acc ON acc.full_debt_code = s.debtor_code
JOIN debt_accounts a ON a.full_debt_code = s.debtor_code WHERE s.cost_type_id IS NOT NULL"""
    out["account_costs"] = costs
    out["payment_allocations"] = f"""
WITH p AS ({pays}), pr AS ({princ}), co AS ({costs})
SELECT p.zid, 1 AS alloc_type, pr.invoice_key AS target, p.account_id, p.allocated_principal AS amount
FROM p JOIN pr ON pr.full_debt_code = p.full_debt_code AND upper(pr.invoice_key) = upper(p.invoice_key)
WHERE p.allocated_principal <> 0
UNION ALL
SELECT p.zid, 2, (SELECT min(code) FROM co WHERE co.account_id = p.account_id), p.account_id, p.allocated_cost
FROM p WHERE p.allocated_cost <> 0 AND EXISTS (SELECT 1 FROM co WHERE co.account_id = p.account_id)
UNION ALL
SELECT p.zid, 4, NULL, p.account_id, p.allocated_overpayment FROM p WHERE p.allocated_overpayment <> 0"""
    return out
