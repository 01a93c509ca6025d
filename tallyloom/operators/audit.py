"""Audit operators: control totals, orphan and key reconciliation, load purges."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint

SUM, COUNT, AVG, MIN, MAX = "sum", "count", "avg", "min", "max"


@dataclass(frozen=True)
class Metric:
    """A control total: function over a column (or SQL expression) under a result name."""

    function: str
    expression: str
    result: str
    where: str | None = None


def _metric_column(df: DataFrame, m: Metric) -> Column:
    cols = {c.lower() for c in df.columns}
    if m.expression != "*" and m.expression.lower() not in cols and m.expression.isidentifier():
        return F.lit(0)
    value = F.lit(1) if m.expression == "*" else F.expr(m.expression)
    if m.where:
        value = F.when(F.expr(m.where), value)
    if m.function == AVG:
        return F.coalesce(exact_average(value), F.lit(0))
    agg = {SUM: F.sum, COUNT: F.count, MIN: F.min, MAX: F.max}[m.function](value)
    return F.coalesce(F.round(agg.cast("decimal(38,6)"), 2), F.lit(0))


def exact_average(value: Column) -> Column:
    """The average of decimals, rounded half up to 2 places once, from the exact quotient."""
    total, n = F.sum(value.cast("decimal(28,6)")), F.count(value)
    cents = F.call_function("div", F.abs(total) * 200 + n, F.when(n > 0, 2 * n))
    return F.signum(total).cast("decimal(1,0)") * cents.cast("decimal(20,0)") * F.lit("0.01").cast("decimal(3,2)")


def control_totals(df: DataFrame, metrics: Sequence[Metric], label: str, label_column: str = "table_name") -> DataFrame:
    """All of a table's metrics in one aggregate, returned as (label, result_column, value) rows.

    NULLs are ignored; a missing column or no value gives 0; values are exact decimals
    rounded half up to 2 places.
    """
    entries = [F.struct(F.lit(m.result).alias("result_column"), F.col(f"m{i}").alias("value"))
               for i, m in enumerate(metrics)]
    return df.agg(*metric_columns(df, metrics)).select(F.lit(label).alias(label_column), F.inline(F.array(*entries)))


def metric_columns(df: DataFrame, metrics: Sequence[Metric]) -> list[Column]:
    """The metrics as aggregates named m0, m1 and so on, for an aggregation or to observe a write."""
    return [_metric_column(df, m).cast("decimal(38,2)").alias(f"m{i}") for i, m in enumerate(metrics)]


def find_orphans(child: DataFrame, key: str, parent_keys: DataFrame, parent_key: str, label: str) -> DataFrame:
    """Rows whose non-NULL key has no parent: (child_table, n_rows, n_keys), zeros when none."""
    parents = parent_keys.select(F.col(parent_key).alias("__pk")).distinct()
    orphans = child.filter(F.col(key).isNotNull()).join(parents, F.col(key) == F.col("__pk"), "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(key).alias("n_keys")).select(
        F.lit(label).alias("child_table"), "n_rows", "n_keys")


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str
    parent_column: str


def doomed_keys(tables: dict[str, DataFrame], fks: Sequence[ForeignKey], root: str, load_id: int,
                load_column: str = "load_id") -> dict[tuple[str, str], DataFrame]:
    """The keys, per referenced table and column, that stop existing when the root's rows of a load go.

    A row goes when any of its foreign keys points at a row that goes. So each round looks for the children of
    the keys found last, through all foreign keys, until there are none; a table with several parents, or one
    that refers to itself or in a circle, needs no special order. A round joins the new keys alone.
    """
    found: dict[tuple[str, str], DataFrame] = {}
    leaving = {root: tables[root].filter(F.col(load_column) == load_id)}
    while leaving:
        fresh = {}
        for place in {(fk.parent, fk.parent_column) for fk in fks if fk.parent in leaving}:
            table, column = place
            keys = leaving[table].select(F.col(column).alias("__k")).filter("__k IS NOT NULL").distinct()
            if place in found:
                keys = keys.join(found[place], "__k", "left_anti")
            keys = reliable_checkpoint(keys)
            if not keys.isEmpty():
                fresh[place] = keys
                found[place] = found[place].union(keys) if place in found else keys
        leaving = {}
        for fk in fks:
            if (fk.parent, fk.parent_column) in fresh:
                rows = tables[fk.child].join(fresh[fk.parent, fk.parent_column], F.col(fk.column) == F.col("__k"), "left_semi")
                leaving[fk.child] = leaving[fk.child].union(rows) if fk.child in leaving else rows
    return found


def purge_load(tables: dict[str, DataFrame], fks: Sequence[ForeignKey], root: str, load_id: int,
               order: Sequence[str]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Survivors of every table after removing one load and its dependants, and a count report.

    ``order`` lists tables children first, the order in which deletes run. Survivors are found by an
    anti join per foreign key, so other loads that share legacy keys are untouched.
    """
    doomed = doomed_keys(tables, fks, root, load_id)
    survivors = {}
    for name in order:
        df = tables[name]
        kept = df.filter(F.coalesce(F.col("load_id") != load_id, F.lit(True))) if name == root else df
        for fk in fks:
            if fk.child == name and (fk.parent, fk.parent_column) in doomed:
                kept = kept.join(doomed[fk.parent, fk.parent_column], F.col(fk.column) == F.col("__k"), "left_anti")
        survivors[name] = kept
    return survivors, purge_report(tables, survivors, order)


def purge_report(before: dict[str, DataFrame], after: dict[str, DataFrame], order: Sequence[str]) -> DataFrame:
    """Rows of every table before and after a purge, and how many went."""
    report = None
    for name in order:
        n_after = after[name].agg(F.count(F.lit(1))).scalar()
        row = before[name].agg(F.count(F.lit(1)).alias("n_before")).select(
            F.lit(name).alias("target"), "n_before", (F.col("n_before") - n_after).alias("n_deleted"),
            n_after.alias("n_after"))
        report = row if report is None else report.unionByName(row)
    return report
