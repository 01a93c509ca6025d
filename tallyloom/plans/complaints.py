"""Complaint jobs: complaints with mapped lookups and their numbered issue groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import is_blank, strip_ws
from ..operators.codes import CodeBook, Policy
from ..operators.families import with_children, write_linked
from ..operators.reshape import unpivot_repeating
from ..session import fresh_path
from ..sources.tables import Tables
from . import sql_parts as q
from .accounts import STAMPS, retained_accounts, stamp_audit
from .context import DEFAULT_CONTEXT, RunContext
from .messages import account_ids

ISSUE_GROUPS = [[(f"cmp_issue_{n}", "issue"), (f"cmp_sub_issue_{n}", "sub_issue")] for n in (1, 2, 3)]
CLOSED_STATUSES = ("CLOSED", "RESOLVED")


def build_issues(complaints: DataFrame, book: CodeBook) -> DataFrame:
    """One row per complaint issue group with a non-blank issue: root and dependent sub-cause."""
    rows = unpivot_repeating(complaints, ["zid"], ISSUE_GROUPS)
    rows = rows.filter(~is_blank("issue")).withColumns({"issue": strip_ws("issue"), "sub_issue": strip_ws("sub_issue")})
    rows = book.resolve(rows, "issue", "complaint_root", "root")
    subs = book.small(book.domain("complaint_sub").filter(F.col("lookup_id").isNotNull()).groupBy(
        F.upper("label").alias("__sub_key"), F.col("parent_id").alias("__sub_parent")).agg(
        F.min("lookup_id").alias("sub_id")))
    rows = rows.join(subs, (F.upper("sub_issue") == F.col("__sub_key")) & (F.col("root_id") == F.col("__sub_parent")),
                     "left")
    return rows.select("zid", F.col("position").cast("int"), "issue", F.col("root_id").cast("int"), "sub_issue",
                       F.col("sub_id").cast("int"))


def complaint_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each complaint's three numbered issue groups as issue rows with root and sub-cause."""
    t = Tables(spark, source_dir)
    kept = retained_accounts(t.debt_accounts, t.payments).select(F.col("full_debt_code").alias("extended_debt_code"))
    complaints = t.complaints.join(kept, "extended_debt_code", "left_semi")
    return build_issues(complaints, CodeBook(t.code_lookups))


def build_complaints(t: Tables, accounts: DataFrame, path: str, ctx: RunContext = DEFAULT_CONTEXT) -> dict[str, DataFrame]:
    """Write the complaints of ``accounts`` (full_debt_code, account_id) with all that hangs on them.

    The tables are complaints, account_links (the account that a complaint began with), issues (up to three,
    each with its root cause and sub-cause) and history (its status at migration). All carry complaint_id and
    the load's stamps. A blank source takes the fallback complainant rather than dropping the complaint. A
    complaint is closed when its mapped status says so, and then has a closing date. The first issue's causes
    stand on the complaint too.
    """
    book = CodeBook(t.code_lookups)
    rows = t.complaints.dropDuplicates(["zid"]).withColumnRenamed("extended_debt_code", "full_debt_code").join(accounts, "full_debt_code")
    rows = book.resolve(rows, "cmp_source", "complainant", "complainant", Policy(blank_label="Unknown", unmapped_label="Unknown"))
    rows = book.resolve(rows, "cmp_status", "complaint_status", "status")
    closed = F.coalesce(F.upper("status_label").isin(*CLOSED_STATUSES), F.lit(False))

    def issues(keyed: DataFrame) -> DataFrame:
        found = build_issues(keyed.select(F.col("complaint_id").alias("zid"), *[c for g in ISSUE_GROUPS for c, _ in g]), book)
        return found.withColumnRenamed("zid", "complaint_id")

    def complaints(keyed: DataFrame) -> DataFrame:
        first = issues(keyed).filter(F.col("position") == 1).select("complaint_id", "root_id", "sub_id")
        return keyed.join(first, "complaint_id", "left").select(
            "complaint_id", "zid", "full_debt_code", "account_id", "complainant_id", "status_id", closed.alias("is_closed"),
            F.when(closed, F.col("cmp_status_date")).alias("closed_at"), strip_ws("cmp_impact").alias("impact"), "root_id", "sub_id")

    def account_links(keyed: DataFrame) -> DataFrame:
        return keyed.select("complaint_id", "account_id", F.lit(True).alias("is_originating"))

    def history(keyed: DataFrame) -> DataFrame:
        return keyed.select("complaint_id", F.col("cmp_status_date").alias("at"), strip_ws("cmp_status").alias("status"),
                            F.lit("Migrated").alias("action"))

    tables = {"complaints": complaints, "account_links": account_links, "issues": issues, "history": history}
    return write_linked(rows, [F.col("zid")], "complaint_id", path,
                        {name: lambda keyed, build=build: stamp_audit(build(keyed), ctx) for name, build in tables.items()})


def complaints_target(spark: SparkSession, source_dir: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """The written complaints of migrated accounts, each with its account links, issues and history."""
    t = Tables(spark, source_dir)
    written = build_complaints(t, account_ids(t), fresh_path(spark, "complaints"), ctx)
    plain = {name: table.drop(*STAMPS) for name, table in written.items()}
    return with_children(plain.pop("complaints"), "complaint_id", {name: table.drop("load_id") for name, table in plain.items()})


def complaint_sql(retained_sql: str) -> dict[str, str]:
    s = q.strip_sql
    j, _, rid, _ = q.resolved_sql("complaint_root", "g.issue")
    return {"complaint_issues": f"""
WITH c AS (SELECT * FROM complaints WHERE extended_debt_code IN (SELECT full_debt_code FROM ({retained_sql}))),
g AS (SELECT zid, 1 AS position, {s('cmp_issue_1')} AS issue, {s('cmp_sub_issue_1')} AS sub_issue FROM c
      UNION ALL SELECT zid, 2, {s('cmp_issue_2')}, {s('cmp_sub_issue_2')} FROM c
      UNION ALL SELECT zid, 3, {s('cmp_issue_3')}, {s('cmp_sub_issue_3')} FROM c)
SELECT g.zid, g.position, g.issue, {rid} AS root_id, g.sub_issue,
  CAST((SELECT min(lookup_id) FROM code_lookups l WHERE l.domain = 'complaint_sub' AND l.lookup_id IS NOT NULL
        AND upper(l.label) = upper(g.sub_issue) AND l.parent_id = {rid}) AS INTEGER) AS sub_id
FROM g {j} WHERE g.issue IS NOT NULL AND g.issue <> ''"""}
