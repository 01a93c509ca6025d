"""Whole loads by tenant: all target tables built in one go, written per tenant, and switched together."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.codes import CodeBook
from ..session import fresh_path, reliable_checkpoint
from ..sources.releases import Target, current, release
from ..sources.tables import Tables
from .accounts import ACCOUNT_COLUMNS, build_accounts, stamp_audit
from .arrangements import build_arrangements
from .codes import UnmappedChargeError, cost_code_status
from .contacts import build_debtor_contacts
from .context import DEFAULT_CONTEXT, RunContext
from .notes import build_note_entries, build_treatment_entries
from .payments import build_account_costs, build_allocations, build_payments, build_principals


def registered_tenants(book: CodeBook) -> list[str]:
    """The tenants of the lookup table, a fixed list."""
    return [r.label for r in book.domain("tenant").select("label").distinct().orderBy("label").collect()]


def money_targets(t: Tables, ctx: RunContext = DEFAULT_CONTEXT) -> tuple[DataFrame, dict[str, Target]]:
    """The migrated accounts, built once, and the tables of accounts, payments, costs and allocations."""
    book = CodeBook(t.code_lookups)
    accounts = reliable_checkpoint(build_accounts(t.debt_accounts, t.payments, book, ctx))
    tenants = accounts.select("full_debt_code", "tenant_code")
    payments = build_payments(t.payments, accounts, book)
    costs = build_account_costs(t.debt_costs, accounts, book)
    allocations = build_allocations(payments, build_principals(t.invoices, accounts), costs)
    return accounts, {
        "migrate_accounts": Target(accounts.select(*ACCOUNT_COLUMNS), "debit_amts"),
        "migrate_payments": Target(payments, "amount"),
        "account_costs": Target(costs.join(tenants, "full_debt_code"), "amount"),
        "payment_allocations": Target(allocations.join(accounts.select("account_id", "tenant_code"), "account_id"), "amount"),
    }


def all_targets(t: Tables, ctx: RunContext = DEFAULT_CONTEXT) -> dict[str, Target]:
    """Every target table of a load, for all tenants; a row belongs to the tenant of its account."""
    book = CodeBook(t.code_lookups)
    accounts, targets = money_targets(t, ctx)
    keys = accounts.select("full_debt_code", "account_id", "tenant_code")
    tenants = keys.drop("account_id")
    arrangements = t.arrangements.withColumnRenamed("extended_debt_code", "full_debt_code").join(keys.drop("tenant_code"), "full_debt_code")
    lines = t.note_lines.join(keys.select(F.col("full_debt_code").alias("extended_debt_code")), "extended_debt_code", "left_semi")
    return targets | {
        "debtor_contacts": Target(build_debtor_contacts(t.debtors.withColumnRenamed("debt_code", "full_debt_code"), book).join(
            tenants, "full_debt_code")),
        "principals": Target(build_principals(t.invoices, accounts).join(tenants, "full_debt_code"), "amount"),
        "arrangements_target": Target(build_arrangements(arrangements, book, ctx).join(tenants, "full_debt_code"), "agreed_amount"),
        "treatment_entries": Target(build_treatment_entries(t.treatments).join(tenants, "full_debt_code")),
        "consolidate_notes": Target(build_note_entries(lines).withColumnRenamed("extended_debt_code", "full_debt_code").join(
            tenants, "full_debt_code")),
    }


def find_problems(t: Tables) -> DataFrame:
    """What a load leaves out: accounts of tenants that aren't registered, and money under unknown charge codes."""
    book = CodeBook(t.code_lookups)
    unknown = t.debt_accounts.groupBy("tenant_code").agg(F.count("*").alias("n_rows")).join(
        book.domain("tenant").select(F.col("label").alias("tenant_code")), "tenant_code", "left_anti").select(
        F.lit("unregistered_tenant").alias("problem"), F.col("tenant_code").alias("name"), "n_rows")
    fatal = cost_code_status(t.debt_costs, book).filter("status = 'fatal'").select(
        F.lit("unmapped_charge").alias("problem"), F.col("code").alias("name"), F.col("n_nonzero").alias("n_rows"))
    return unknown.unionByName(fatal)


def load_tenants(t: Tables, root: str, tenants: Iterable[str] | None = None, ctx: RunContext = DEFAULT_CONTEXT,
                 allow_unmapped_charges: bool = False) -> DataFrame:
    """Load ``tenants``, or all registered ones, into every target table under ``root``; returns the ledger's new entries.

    Rows carry the load's stamps. All tables switch together, and only these tenants' rows are replaced. What is left
    out is written to the folder ``problems`` of the load. Charges with money under a code that is neither mapped nor
    excluded stop the load before it writes, unless they are allowed.
    """
    spark, book = t.spark, CodeBook(t.code_lookups)
    problems = reliable_checkpoint(find_problems(t))
    charges = [f"{r.name} ({r.n_rows} rows)" for r in problems.filter("problem = 'unmapped_charge'").orderBy("name").collect()]
    if charges and not allow_unmapped_charges:
        raise UnmappedChargeError(", ".join(charges))
    stamped = {name: Target(stamp_audit(target.rows, ctx), target.amount) for name, target in all_targets(t, ctx).items()}
    entries = release(spark, root, stamped, registered_tenants(book) if tenants is None else tenants, ctx.load_id)
    problems.withColumn("load_id", F.lit(ctx.load_id)).write.mode("append").parquet(f"{root}/problems")
    return entries


def migrate_tenants(spark: SparkSession, source_dir: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Load every registered tenant into all target tables, and report the rows and money of each table and tenant."""
    root = fresh_path(spark, "tenants")
    load_tenants(Tables(spark, source_dir), root, ctx=ctx, allow_unmapped_charges=True)
    return current(spark, root).select(F.col("part").alias("tenant_code"), "target", "n_rows", "amount")
