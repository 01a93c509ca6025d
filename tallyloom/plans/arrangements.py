"""Arrangement jobs: instalment plans, their schedules and reminder methods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_day_first_date
from ..functions.numbers import parse_money
from ..functions.text import remove_chars, strip_ws
from ..operators.codes import CodeBook, Policy
from ..operators.reshape import explode_aligned
from ..sources.tables import Tables
from . import sql_parts as q
from .accounts import build_accounts, retained_accounts, with_account_ids
from .context import DEFAULT_CONTEXT, RunContext

IN_PROGRESS, SUCCESSFUL, FAILED = 1, 2, 4
SMS, EMAIL = 1, 2


def plan_status(agreed: str, paid: str, due: str, as_of, failed_when: str = "future") -> F.Column:
    """Successful when nothing is left to pay; Failed by the due-date test; else In Progress.

    The source marks an unpaid plan Failed when its last instalment date lies after
    ``as_of`` (``failed_when='future'``, kept by default although it looks inverted);
    ``failed_when='overdue'`` marks plans whose last date has passed instead.
    """
    left = F.col(agreed) - F.coalesce(F.col(paid), F.lit(0))
    due_day, today = F.to_date(F.col(due)), F.lit(as_of.date())
    late = due_day > today if failed_when == "future" else due_day < today
    return (F.when(left <= 0, SUCCESSFUL).when((left > 0) & late, FAILED).otherwise(IN_PROGRESS)).cast("int")


def build_arrangements(arr: DataFrame, book: CodeBook, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Target arrangements from arrangement rows with their account ids."""
    arr = book.resolve(arr, "arrangement_type", "arrangement_type", "type", Policy(blank_label="Payment Plan"))
    arr = book.resolve(arr, "frequency", "frequency", "frequency")
    arr = book.resolve(arr, "payment_method", "payment_method", "method")
    return arr.select("full_debt_code", "account_id", "type_id", "frequency_id", "method_id", "agreed_amount",
                      "total_paid", "first_instal_date", "last_instal_date",
                      plan_status("agreed_amount", "total_paid", "last_instal_date", ctx.as_of).alias("status_id"))


def migrated_arrangements(t: Tables, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    book = CodeBook(t.code_lookups)
    acc = build_accounts(t.debt_accounts, t.payments, book, ctx).select(
        F.col("full_debt_code").alias("extended_debt_code"), "account_id")
    return t.arrangements.join(acc, "extended_debt_code").withColumnRenamed("extended_debt_code", "full_debt_code")


def arrangements_target(spark: SparkSession, source_dir: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Target arrangements with canonical type, frequency and method and a derived status."""
    t = Tables(spark, source_dir)
    return build_arrangements(migrated_arrangements(t, ctx), CodeBook(t.code_lookups), ctx)


def deal_arrangements(spark: SparkSession, source_dir: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """One-off settlements as arrangements; they have no frequency. Records that repeat a zid are copies."""
    t = Tables(spark, source_dir)
    book = CodeBook(t.code_lookups)
    accounts = with_account_ids(retained_accounts(t.debt_accounts, t.payments)).select("full_debt_code", "account_id")
    deals = t.account_records.filter(F.col("deals").isNotNull()).dropDuplicates(["zid"]).select(
        F.col("extended_debt_code").alias("full_debt_code"), "zid", "deals.*").join(accounts, "full_debt_code")
    deals = book.resolve(deals, "payment_method", "payment_method", "method")
    return deals.select(
        "zid", "full_debt_code", "account_id", book.label_id("arrangement_type", "Settlement").cast("int").alias("type_id"),
        F.lit(None).cast("int").alias("frequency_id"), "method_id", F.col("deal_amount").alias("agreed_amount"), "total_paid",
        "total_outstanding", "no_instalments", "first_instalment", "last_instal_date",
        plan_status("deal_amount", "total_paid", "due_date", ctx.as_of).alias("status_id"))


def build_schedules(arrangements: DataFrame) -> DataFrame:
    """Aligned instalment amount and date lists to schedule rows; each source row on its own."""
    rows = arrangements.filter(F.col("instalment_amount").isNotNull() & F.col("instalment_date").isNotNull())
    rows = rows.withColumns({"instalment_amount": remove_chars("instalment_amount", "'"),
                             "instalment_date": remove_chars("instalment_date", "'")})
    rows = explode_aligned(rows, "instalment_amount", ["instalment_date"],
                           keep=["full_debt_code", "first_instal_date"])
    amount = parse_money("instalment_amount")
    return rows.select("full_debt_code", "first_instal_date", F.col("position").cast("int"), amount.alias("amount"),
                       parse_day_first_date("instalment_date").alias("due_date"), amount.alias("due_to_date"))


def instalment_schedules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schedule rows from each arrangement's aligned instalment lists."""
    return build_schedules(migrated_arrangements(Tables(spark, source_dir)))


def arrangement_reminders(spark: SparkSession, source_dir: str) -> DataFrame:
    """An email (2) or SMS (1) reminder method for each reminder flag set to Y."""
    arr = migrated_arrangements(Tables(spark, source_dir))

    def flag(c: str) -> F.Column:
        return F.coalesce(F.upper(strip_ws(c)) == "Y", F.lit(False))

    email = arr.filter(flag("email_reminder_flag")).select(
        "full_debt_code", "first_instal_date", F.lit(EMAIL).alias("method"), F.col("email_address").alias("value"))
    sms = arr.filter(flag("sms_reminder_flag")).select(
        "full_debt_code", "first_instal_date", F.lit(SMS).alias("method"), F.col("sms_mobile").alias("value"))
    return email.unionByName(sms).withColumn("method", F.col("method").cast("int"))


def _flag_sql(c: str) -> str:
    return f"coalesce(upper({q.strip_sql(c)}) = 'Y', false)"


def arrangement_sql(accounts_sql: str) -> dict[str, str]:
    """Cross-check SQL of the arrangement jobs, given the SQL of migrated accounts."""
    arr = (f"(SELECT a.* RENAME (extended_debt_code AS full_debt_code), m.account_id FROM arrangements a "
           f"JOIN ({accounts_sql}) m ON m.full_debt_code = a.extended_debt_code)")
    tj, _, tid, _ = q.resolved_sql("arrangement_type", "a.arrangement_type", blank_label="Payment Plan", m="mt")
    fj, _, fid, _ = q.resolved_sql("frequency", "a.frequency", m="mf")
    pj, _, pid, _ = q.resolved_sql("payment_method", "a.payment_method", m="mp")
    out = {}
    out["arrangements_target"] = f"""
SELECT a.full_debt_code, a.account_id, {tid} AS type_id, {fid} AS frequency_id, {pid} AS method_id, a.agreed_amount,
  a.total_paid, a.first_instal_date, a.last_instal_date,
  CAST(CASE WHEN a.agreed_amount - coalesce(a.total_paid, 0) <= 0 THEN 2
       WHEN a.agreed_amount - coalesce(a.total_paid, 0) > 0 AND CAST(a.last_instal_date AS DATE) > DATE '2024-06-30'
       THEN 4 ELSE 1 END AS INTEGER) AS status_id
FROM {arr} a {tj} {fj} {pj}"""
    amount = (f"CASE WHEN regexp_full_match({q.strip_sql('amt')}, '[+-]?[0-9]+([.][0-9]+)?') "
              f"THEN TRY_CAST(TRY_CAST({q.strip_sql('amt')} AS DECIMAL(38,18)) AS DECIMAL(18,2)) END")
    dstr = q.strip_sql("string_split(replace(instalment_date, chr(39), ''), '|')[pos]")
    due = (f"CASE WHEN regexp_full_match({dstr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
           f"THEN CAST(try_strptime({dstr}, '%d/%m/%Y') AS DATE) END")
    out["instalment_schedules"] = f"""
SELECT full_debt_code, first_instal_date, CAST(pos - 1 AS INTEGER) AS position, {amount} AS amount, {due} AS due_date,
  {amount} AS due_to_date
FROM (SELECT a.*, unnest(string_split(replace(instalment_amount, chr(39), ''), '|')) AS amt,
             generate_subscripts(string_split(replace(instalment_amount, chr(39), ''), '|'), 1) AS pos
      FROM {arr} a WHERE instalment_amount IS NOT NULL AND instalment_date IS NOT NULL)"""
    flag = _flag_sql
    out["arrangement_reminders"] = f"""
SELECT full_debt_code, first_instal_date, 2 AS method, email_address AS value FROM {arr} a
WHERE {flag('email_reminder_flag')}
UNION ALL
SELECT full_debt_code, first_instal_date, 1, sms_mobile FROM {arr} a WHERE {flag('sms_reminder_flag')}"""
    return out
