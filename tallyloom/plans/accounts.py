"""Account jobs: retention, surrogate ids and the target account table with its satellites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_iso_datetime, parse_legacy_datetime, wall_clock
from ..functions.lists import list_item, split_list
from ..functions.text import strip_ws
from ..operators.codes import CodeBook, Policy, clean_operator
from ..operators.joins import flag_exists
from ..operators.keys import assign_keys
from ..operators.reshape import unpivot_typed
from ..session import fresh_path
from ..sources.releases import BUCKETS, Target, bucket, open_release, release, update_release
from ..sources.tables import Tables
from . import sql_parts as q
from .context import DEFAULT_CONTEXT, RunContext

RETENTION_CLAUSES = ("open", "recently_closed", "recent_last_pay", "recent_payment")


def retention_flags(accounts: DataFrame, payments: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Accounts with their parsed close date and one 0/1 flag per retention clause.

    A clause that cannot be evaluated because of NULLs is 0, so the flags never fall into
    three-valued logic; the filter, the audit and the decomposition share these flags.
    Payments are reduced to the distinct account keys with a recent entry before the join.
    """
    close_limit, pay_limit = wall_clock(ctx.close_limit), wall_clock(ctx.pay_limit)
    recent = payments.filter(F.col("date_time_entered") > pay_limit).select("debt_code")
    flagged = accounts.withColumn("close_date", parse_legacy_datetime("closed"))
    flagged = flag_exists(flagged, recent, "full_debt_code", "debt_code", "recent_payment")

    def as_int(c):
        return F.coalesce(c, F.lit(False)).cast("int")

    return flagged.withColumns({
        "is_open": as_int(F.col("close_date").isNull()),
        "recently_closed": as_int(F.col("close_date") > close_limit),
        "recent_last_pay": as_int(F.col("last_pay_date") > pay_limit),
    }).withColumn("kept", F.greatest("is_open", "recently_closed", "recent_last_pay", "recent_payment"))


def retained_accounts(accounts: DataFrame, payments: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Accounts kept by retention, all source columns plus close_date and kept_by."""
    flagged = retention_flags(accounts, payments, ctx)
    kept_by = (
        F.when(F.col("is_open") == 1, "open")
        .when(F.col("recently_closed") == 1, "recently_closed")
        .when(F.col("recent_last_pay") == 1, "recent_last_pay")
        .otherwise("recent_payment")
    )
    return (
        flagged.filter(F.col("kept") == 1)
        .withColumn("kept_by", kept_by)
        .drop("is_open", "recently_closed", "recent_last_pay", "recent_payment", "kept")
    )


def with_account_ids(retained: DataFrame) -> DataFrame:
    """Surrogate account ids in insert order: last payment newest first (NULL last), then key."""
    return assign_keys(
        retained,
        [F.col("last_pay_date").desc_nulls_last(), F.col("full_debt_code").asc()],
        "account_id",
    )


def build_accounts(accounts: DataFrame, payments: DataFrame, book: CodeBook,
                   ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """The target account rows of one load (see :func:`migrate_accounts`)."""
    kept = with_account_ids(retained_accounts(accounts, payments, ctx))
    kept = book.resolve(kept, "ma_status", "account_status", "status")
    kept = book.resolve(kept, "reason_closed", "closure_reason", "reason", Policy(unmapped_label="Other"))
    kept = book.resolve_operator(kept.withColumn("__op", clean_operator("operator")), "__op", "manager")
    products = book.small(book.built(
        "products",
        book.domain("product").filter(F.col("lookup_id").isNotNull())
        .groupBy(F.upper(F.rtrim("label")).alias("__product_key"))
        .agg(F.min("lookup_id").alias("product_id"))
    ))
    kept = kept.join(products, F.upper(F.rtrim("worktype")) == F.col("__product_key"), "left")
    status_id = F.when(F.col("status_resolution").isin("blank", "unmapped"),
                       F.lit(ctx.creation_status_id)).otherwise(F.col("status_id"))
    return kept.select(
        "account_id", "full_debt_code", "tenant_code",
        status_id.cast("int").alias("status_id"),
        F.col("product_id").cast("int"),
        F.col("reason_id").alias("closure_reason_id"),
        F.col("manager_contact_id"),
        F.col("close_date").alias("date_closed"),
        "orig_debt", "debit_amts", "paid_amts",
        F.lit(ctx.load_id).cast("int").alias("load_id"),
        # kept for the satellites built from the account table
        "debtor_code", "last_pay_date", "recovery_start_date", "result_code", "result_date",
        "status_history", "stat_code_hist_date_time", "stat_code_hist_op",
    )


ACCOUNT_COLUMNS = (
    "account_id", "full_debt_code", "tenant_code", "status_id", "product_id",
    "closure_reason_id", "manager_contact_id", "date_closed", "orig_debt", "debit_amts",
    "paid_amts", "load_id",
)


#: Columns that ``stamp_audit`` adds besides load_id.
STAMPS = ("session_id", "created_by", "created_at", "is_active")


def stamp_audit(df: DataFrame, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Load, session, creator, creation time and active status columns of a target row."""
    return df.withColumns({
        "load_id": F.lit(ctx.load_id).cast("int"),
        "session_id": F.lit(ctx.session_id).cast("int"),
        "created_by": F.lit(ctx.creator),
        "created_at": wall_clock(ctx.as_of),
        "is_active": F.lit(True),
    })


# --- jobs ---------------------------------------------------------------------------


def retention_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts to migrate: open, recently closed, recently paid, or with a recent payment."""
    t = Tables(spark, source_dir)
    return retained_accounts(t.debt_accounts, t.payments).select(
        "full_debt_code", "close_date", "kept_by")


def assign_account_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surrogate ids 1..n of the retained accounts in insert order."""
    t = Tables(spark, source_dir)
    return with_account_ids(retained_accounts(t.debt_accounts, t.payments)).select(
        "full_debt_code", "account_id")


def migrated_accounts(spark: SparkSession, source_dir: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Target accounts with the source columns that later jobs need."""
    t = Tables(spark, source_dir)
    return build_accounts(t.debt_accounts, t.payments, CodeBook(t.code_lookups), ctx)


def migrate_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The target account table of load 1: id, canonical codes, manager and money."""
    return migrated_accounts(spark, source_dir).select(*ACCOUNT_COLUMNS)


def release_accounts(spark: SparkSession, source_dir: str, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> None:
    """Write the stamped account table, its last contacts and names still empty, so that parts of it can be updated."""
    rows = stamp_audit(migrated_accounts(spark, source_dir, ctx).select(*ACCOUNT_COLUMNS), ctx).withColumns({
        "last_contact_at": F.lit(None).cast("timestamp_ntz"), "account_name": F.lit(None).cast("string"), "bucket": bucket("full_debt_code")})
    release(spark, root, {"accounts": Target(rows, "debit_amts", "bucket")}, [str(i) for i in range(BUCKETS)], ctx.load_id)


def set_last_contacts(spark: SparkSession, source_dir: str, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> list[str]:
    """Set each written account's latest logged contact; returns the parts of the table that changed."""
    logged = Tables(spark, source_dir).account_records.groupBy(F.col("extended_debt_code").alias("full_debt_code")).agg(
        F.max("contact_log.contact_date").alias("at"))
    return update_release(spark, root, "accounts", logged, "full_debt_code", {"last_contact_at": "src.at"}, ctx.load_id)


def set_account_names(spark: SparkSession, source_dir: str, root: str, ctx: RunContext = DEFAULT_CONTEXT) -> list[str]:
    """Set each written account's name from its primary debtor; returns the parts of the table that changed."""
    names = account_names(spark, source_dir).select("full_debt_code", "account_name")
    return update_release(spark, root, "accounts", names, "full_debt_code", {"account_name": "src.account_name"}, ctx.load_id)


def last_contact_dates(spark: SparkSession, source_dir: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Write the target accounts, stamped, set the date of their latest logged contact, and return those dates."""
    root = fresh_path(spark, "accounts")
    release_accounts(spark, source_dir, root, ctx)
    set_last_contacts(spark, source_dir, root, ctx)
    return open_release(spark, root)["accounts"].select("full_debt_code", "account_id", "last_contact_at")


def reference_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four legacy debt reference numbers of retained accounts as string attributes."""
    t = Tables(spark, source_dir)
    kept = retained_accounts(t.debt_accounts, t.payments)
    names = ["debt_ref_no", "debt_ref_no2", "debt_ref_no3", "debt_ref_no_4"]
    long = kept.select(
        "full_debt_code",
        F.inline(F.array(*[F.struct(F.lit(n).alias("attribute_name"), F.col(n).alias("raw")) for n in names])),
    )
    value = F.trim(F.translate("raw", "\r\n", ""))
    return (
        long.withColumn("value_string", value)
        .filter(F.col("value_string").isNotNull() & (F.col("value_string") != ""))
        .select("full_debt_code", "attribute_name", "value_string")
    )


def debt_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide client information of retained accounts as typed attributes of the catalogue's groups.

    Fields that the catalogue doesn't name, and names without a field, give nothing; NULL values neither.
    """
    t = Tables(spark, source_dir)
    book = CodeBook(t.code_lookups)
    kept = retained_accounts(t.debt_accounts, t.payments).select("full_debt_code")
    wide = t.account_details.filter(F.col("debt_info").isNotNull()).select("full_debt_code", "debt_info.*").join(
        kept, "full_debt_code", "left_semi")
    slots = {"string": "string", "int": "int", "decimal(18,2)": "decimal", "timestamp_ntz": "datetime", "timestamp": "datetime"}
    values = unpivot_typed(wide, ["full_debt_code"], [(c, c, slots[kind]) for c, kind in wide.dtypes if c != "full_debt_code"])
    fields = t.catalogue.filter(F.col("attribute_fields").isNotNull()).select("attribute_fields.*").distinct()
    groups = book.label_ids("attribute_group").select(F.col("label").alias("group_label"), F.col("lookup_id").alias("group_id"))
    return values.withColumnRenamed("attribute_name", "column_name").join(fields.join(groups, "group_label", "left"), "column_name").select(
        "full_debt_code", "group_label", F.col("group_id").cast("int"), "attribute_name",
        "value_string", "value_int", "value_decimal", "value_datetime")


def account_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each migrated account's last collection outcome: one-second activity and entry text."""
    t = Tables(spark, source_dir)
    book = CodeBook(t.code_lookups)
    acc = migrated_accounts(spark, source_dir).withColumn("code", strip_ws("result_code"))
    acc = acc.filter(F.col("code").isNotNull() & (F.col("code") != ""))
    outcomes = book.small(
        book.domain("result_code").filter(F.col("lookup_id").isNotNull())
        .groupBy(F.upper("label").alias("__rc_key"))
        .agg(F.min("lookup_id").alias("outcome_id"), F.min_by("description", "lookup_id").alias("__desc"))
    )
    acc = acc.join(outcomes, F.upper("code") == F.col("__rc_key"), "left")
    return acc.select(
        "full_debt_code", "account_id", "code", F.col("outcome_id").cast("int"),
        F.col("result_date").alias("started_at"),
        (F.col("result_date") + F.expr("INTERVAL 1 SECOND")).alias("ended_at"),
        F.concat(F.lit("Result: "), F.col("code"), F.lit(" - "), F.coalesce("__desc", F.lit(""))).alias("entry"),
    )


def account_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account name from the primary debtor: person's name, else the organisation's name."""
    t = Tables(spark, source_dir)
    acc = migrated_accounts(spark, source_dir).select(
        "full_debt_code", "account_id", F.col("debtor_code").alias("__acc_debtor"))
    debtors = t.debtors.select(
        F.col("debt_code").alias("full_debt_code"), "debtor_code", "first_name", "company_surname", "abn")
    linked = debtors.join(acc.select("full_debt_code", "__acc_debtor"), "full_debt_code")
    first_name, surname = strip_ws("first_name"), strip_ws("company_surname")
    is_org = F.coalesce(strip_ws("abn") != "", F.lit(False))
    person = F.concat_ws(" ", F.when(first_name != "", first_name), F.when(surname != "", surname))
    named = linked.withColumn("__name", F.when(is_org, surname).otherwise(person))
    primary = named.groupBy("full_debt_code").agg(
        F.min_by("__name", F.struct((F.col("debtor_code") != F.col("__acc_debtor")), F.col("debtor_code"))).alias("__name"))
    out = acc.join(primary, "full_debt_code", "left")
    return out.select("full_debt_code", "account_id",
                      F.when(F.col("__name") != "", F.col("__name")).alias("account_name"))


def status_history(spark: SparkSession, source_dir: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """One row per status-history position, with canonical status, time and operator."""
    t = Tables(spark, source_dir)
    book = CodeBook(t.code_lookups)
    acc = migrated_accounts(spark, source_dir, ctx).filter(F.col("status_history").isNotNull())
    rows = acc.select(
        "full_debt_code",
        F.posexplode(split_list("status_history")).alias("position", "__status"),
        split_list("stat_code_hist_date_time").alias("__times"),
        split_list("stat_code_hist_op").alias("__ops"),
    )
    rows = rows.withColumns({
        "status_code": strip_ws("__status"),
        "changed_at": parse_iso_datetime(list_item(F.col("__times"), "position")),
        "__op": clean_operator(list_item(F.col("__ops"), "position")),
    })
    rows = book.resolve(rows, "status_code", "account_status", "st")
    rows = book.resolve_operator(rows, "__op", "op")
    status_id = F.when(F.col("st_resolution").isin("blank", "unmapped"),
                       F.lit(ctx.creation_status_id)).otherwise(F.col("st_id"))
    op_id = F.when(F.col("__ops").isNull() | (F.size("__ops") <= F.col("position")), F.lit(None)).otherwise(
        F.col("op_contact_id"))
    return rows.select("full_debt_code", F.col("position").cast("int"), "status_code",
                       status_id.cast("int").alias("status_id"), "changed_at",
                       op_id.cast("int").alias("operator_contact_id"))


def attribute_group_instances(accounts: DataFrame, groups: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One instance per (account, attribute group), skipping pairs already present.

    The groups are a fixed lookup domain; they are gathered into one array by a scalar
    subquery and exploded on each account row, so no join pairs the two tables. A rerun
    against its own output adds nothing.
    """
    group_list = groups.agg(F.array_sort(F.collect_list(F.struct("group_id", "group_label")))).scalar()
    pairs = accounts.select("*", F.inline(group_list))
    if existing is not None:
        pairs = pairs.join(existing.select("account_id", "group_id"), ["account_id", "group_id"], "left_anti")
    return pairs


def attribute_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every attribute group enabled for each migrated account, one instance per pair."""
    t = Tables(spark, source_dir)
    book = CodeBook(t.code_lookups)
    acc = migrated_accounts(spark, source_dir).select("full_debt_code", "account_id", "tenant_code")
    groups = (book.domain("attribute_group").filter(F.col("lookup_id").isNotNull())
              .select(F.col("lookup_id").alias("group_id"), F.col("label").alias("group_label")))
    return attribute_group_instances(acc, groups).select(
        "full_debt_code", "account_id", "tenant_code", F.col("group_id").cast("int"), "group_label")


def workflow_lines(spark: SparkSession, source_dir: str, workflows: dict[str, int] | None = None,
                   ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """One workflow line per migrated account with its tenant entity's default workflow.

    ``workflows`` names each tenant's default workflow, which the extracts don't hold; a tenant without one
    has none.
    """
    t = Tables(spark, source_dir)
    book = CodeBook(t.code_lookups)
    acc = migrated_accounts(spark, source_dir, ctx).select("account_id", "full_debt_code", "tenant_code", "load_id")
    entities = book.domain("tenant").groupBy(F.col("label").alias("tenant_code")).agg(F.min("lookup_id").cast("int").alias("entity_id"))
    defaults = spark.createDataFrame(list((workflows or {}).items()), "tenant_code string, workflow_id int")
    tenants = book.small(entities.join(defaults, "tenant_code", "left"))
    return acc.join(tenants, "tenant_code", "left").select(
        "account_id", "full_debt_code", "tenant_code", "entity_id", "workflow_id", F.lit(1).alias("line_no"), "load_id")


# --- cross-check SQL ------------------------------------------------------------------

_CLOSE_LIMIT = "TIMESTAMP '2023-05-30 12:00:00'"
_PAY_LIMIT = "TIMESTAMP '2023-12-30 12:00:00'"

RETENTION_FLAGS_SQL = f"""
SELECT a.*, {q.legacy_datetime_sql('a.closed')} AS close_date,
  CASE WHEN {q.legacy_datetime_sql('a.closed')} IS NULL THEN 1 ELSE 0 END AS is_open,
  CASE WHEN {q.legacy_datetime_sql('a.closed')} > {_CLOSE_LIMIT} THEN 1 ELSE 0 END AS recently_closed,
  CASE WHEN a.last_pay_date > {_PAY_LIMIT} THEN 1 ELSE 0 END AS recent_last_pay,
  CASE WHEN EXISTS (SELECT 1 FROM payments p WHERE p.debt_code = a.full_debt_code
                    AND p.date_time_entered > {_PAY_LIMIT}) THEN 1 ELSE 0 END AS recent_payment
FROM debt_accounts a
"""

RETAINED_ACCOUNTS_SQL = f"""
SELECT full_debt_code, close_date,
  CASE WHEN is_open = 1 THEN 'open' WHEN recently_closed = 1 THEN 'recently_closed'
       WHEN recent_last_pay = 1 THEN 'recent_last_pay' ELSE 'recent_payment' END AS kept_by
FROM ({RETENTION_FLAGS_SQL}) f
WHERE is_open + recently_closed + recent_last_pay + recent_payment > 0
"""

ACCOUNT_IDS_SQL = f"""
SELECT f.full_debt_code,
  row_number() OVER (ORDER BY a.last_pay_date DESC NULLS LAST, a.full_debt_code) AS account_id
FROM ({RETAINED_ACCOUNTS_SQL}) f JOIN debt_accounts a USING (full_debt_code)
"""

_st_join, _st_label, _st_id, _st_res = q.resolved_sql("account_status", "a.ma_status")
_rc_join, _rc_label, _rc_id, _rc_res = q.resolved_sql("closure_reason", "a.reason_closed", unmapped_label="Other", m="m2")
_op_join, _op_id, _op_res = q.operator_resolution_sql(q.clean_sql("a.operator"))

MIGRATED_ACCOUNTS_SQL = f"""
SELECT i.account_id, a.full_debt_code, a.tenant_code,
  CAST(CASE WHEN ({_st_res}) IN ('blank', 'unmapped') THEN 1 ELSE {_st_id} END AS INTEGER) AS status_id,
  CAST((SELECT min(lookup_id) FROM code_lookups pr WHERE pr.domain = 'product' AND pr.lookup_id IS NOT NULL
        AND upper(rtrim(pr.label)) = upper(rtrim(a.worktype))) AS INTEGER) AS product_id,
  {_rc_id} AS closure_reason_id,
  {_op_id} AS manager_contact_id,
  r.close_date AS date_closed, a.orig_debt, a.debit_amts, a.paid_amts, 1 AS load_id
FROM debt_accounts a
JOIN ({RETAINED_ACCOUNTS_SQL}) r USING (full_debt_code)
JOIN ({ACCOUNT_IDS_SQL}) i USING (full_debt_code)
{_st_join}
{_rc_join}
{_op_join}
"""

LAST_CONTACT_DATES_SQL = f"""
SELECT i.full_debt_code, i.account_id, max(r.contact_log.contact_date) AS last_contact_at
FROM ({ACCOUNT_IDS_SQL}) i LEFT JOIN account_records r ON r.extended_debt_code = i.full_debt_code GROUP BY ALL
"""

REFERENCE_ATTRIBUTES_SQL = f"""
WITH kept AS (SELECT a.* FROM debt_accounts a JOIN ({RETAINED_ACCOUNTS_SQL}) r USING (full_debt_code)),
long AS (
  SELECT full_debt_code, 'debt_ref_no' AS attribute_name, debt_ref_no AS raw FROM kept
  UNION ALL SELECT full_debt_code, 'debt_ref_no2', debt_ref_no2 FROM kept
  UNION ALL SELECT full_debt_code, 'debt_ref_no3', debt_ref_no3 FROM kept
  UNION ALL SELECT full_debt_code, 'debt_ref_no_4', debt_ref_no_4 FROM kept)
SELECT full_debt_code, attribute_name, trim(replace(replace(raw, chr(13), ''), chr(10), ''), ' ') AS value_string
FROM long WHERE trim(replace(replace(raw, chr(13), ''), chr(10), ''), ' ') <> ''
"""

ACCOUNT_OUTCOMES_SQL = f"""
WITH acc AS (
  SELECT m.full_debt_code, m.account_id, {q.strip_sql('a.result_code')} AS code, a.result_date
  FROM ({MIGRATED_ACCOUNTS_SQL}) m JOIN debt_accounts a USING (full_debt_code)),
rc AS (SELECT upper(label) AS k, min(lookup_id) AS outcome_id, arg_min(description, lookup_id) AS descr
       FROM code_lookups WHERE domain = 'result_code' AND lookup_id IS NOT NULL GROUP BY 1)
SELECT acc.full_debt_code, acc.account_id, acc.code, CAST(rc.outcome_id AS INTEGER) AS outcome_id,
  acc.result_date AS started_at, acc.result_date + INTERVAL 1 SECOND AS ended_at,
  'Result: ' || acc.code || ' - ' || coalesce(rc.descr, '') AS entry
FROM acc LEFT JOIN rc ON upper(acc.code) = rc.k
WHERE acc.code IS NOT NULL AND acc.code <> ''
"""

ACCOUNT_NAMES_SQL = f"""
WITH acc AS (
  SELECT m.full_debt_code, m.account_id, a.debtor_code AS acc_debtor
  FROM ({MIGRATED_ACCOUNTS_SQL}) m JOIN debt_accounts a USING (full_debt_code)),
named AS (
  SELECT d.debt_code AS full_debt_code, d.debtor_code, acc.acc_debtor,
    CASE WHEN coalesce({q.strip_sql('d.abn')} <> '', false) THEN {q.strip_sql('d.company_surname')}
         ELSE concat_ws(' ', nullif({q.strip_sql('d.first_name')}, ''), nullif({q.strip_sql('d.company_surname')}, ''))
    END AS name
  FROM debtors d JOIN acc ON d.debt_code = acc.full_debt_code),
primary_ AS (
  SELECT full_debt_code, arg_min(name, (CASE WHEN debtor_code = acc_debtor THEN 0 ELSE 1 END, debtor_code)) AS name
  FROM named GROUP BY 1)
SELECT acc.full_debt_code, acc.account_id, nullif(p.name, '') AS account_name
FROM acc LEFT JOIN primary_ p USING (full_debt_code)
"""

_sh_join, _sh_label, _sh_id, _sh_res = q.resolved_sql("account_status", "i.status_code")
_sh_op_join, _sh_op_id, _sh_op_res = q.operator_resolution_sql(q.clean_sql("i.ops[i.pos]"))
_SH_TIME = q.strip_sql("i.times[i.pos]")

STATUS_HISTORY_SQL = f"""
WITH acc AS (
  SELECT m.full_debt_code, a.status_history, a.stat_code_hist_date_time, a.stat_code_hist_op
  FROM ({MIGRATED_ACCOUNTS_SQL}) m JOIN debt_accounts a USING (full_debt_code) WHERE a.status_history IS NOT NULL),
i AS (
  SELECT full_debt_code, pos, {q.strip_sql('item')} AS status_code,
    string_split(stat_code_hist_date_time, '|') AS times, string_split(stat_code_hist_op, '|') AS ops
  FROM (SELECT acc.*, unnest(string_split(status_history, '|')) AS item,
               generate_subscripts(string_split(status_history, '|'), 1) AS pos FROM acc))
SELECT i.full_debt_code, CAST(i.pos - 1 AS INTEGER) AS position, i.status_code,
  CAST(CASE WHEN ({_sh_res}) IN ('blank', 'unmapped') THEN 1 ELSE {_sh_id} END AS INTEGER) AS status_id,
  CASE WHEN regexp_full_match({_SH_TIME}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
       THEN try_strptime({_SH_TIME}, '%Y-%m-%d %H:%M:%S') END AS changed_at,
  CAST(CASE WHEN i.ops IS NULL OR len(i.ops) < i.pos THEN NULL ELSE {_sh_op_id} END AS INTEGER) AS operator_contact_id
FROM i {_sh_join} {_sh_op_join}
"""

ATTRIBUTE_GROUPS_SQL = f"""
SELECT m.full_debt_code, m.account_id, m.tenant_code, CAST(g.lookup_id AS INTEGER) AS group_id, g.label AS group_label
FROM ({MIGRATED_ACCOUNTS_SQL}) m
JOIN (SELECT * FROM code_lookups WHERE domain = 'attribute_group' AND lookup_id IS NOT NULL) g ON true
"""
