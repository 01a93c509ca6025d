"""Target tables that switch together, and whole loads by tenant."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyloom.plans import accounts, arrangements, payments
from tallyloom.session import fresh_path
from tallyloom.sources.releases import BUCKETS, Target, bucket, current, ledger, open_release, release, update_release, write_attempt
from tallyloom.sources.snapshots import append_snapshot, current_snapshot


def targets(spark, rows):
    """Two tables with the same made-up rows (tenant, amount)."""
    df = spark.createDataFrame([(t, Decimal(a) if a is not None else None) for t, a in rows], "tenant_code string, amount decimal(18,2)")
    return {"costs": Target(df, "amount"), "notes": Target(df.select(F.lit("x").alias("text"), "tenant_code"))}


def seen(spark, root):
    return {name: sorted((r.tenant_code, str(r.amount) if "amount" in df.columns else r.text) for r in df.collect())
            for name, df in open_release(spark, root).items()}


def test_tables_switch_together(spark):
    root = fresh_path(spark, "release")
    release(spark, root, targets(spark, [("A", 1), ("A", None), ("B", 2), ("odd", 9)]), ["A", "B", "C"], 1)
    old = {"costs": [("A", "1.00"), ("A", "None"), ("B", "2.00")], "notes": [("A", "x"), ("A", "x"), ("B", "x")]}
    assert seen(spark, root) == old
    reader = open_release(spark, root)

    new = targets(spark, [("A", 7), ("B", 8)])
    write_attempt(new["costs"], root, "costs", ["A"], "stopped")
    assert seen(spark, root) == old

    for _ in range(2):
        entries = release(spark, root, new, ["A"], 2)
        assert sorted((e.target, e.part, e.n_rows, e.amount) for e in entries.collect()) == [("costs", "A", 1, 7), ("notes", "A", 1, 0)]
        assert seen(spark, root) == {"costs": [("A", "7.00"), ("B", "2.00")], "notes": [("A", "x"), ("B", "x")]}
    assert reader["costs"].count() == 3

    release(spark, root, targets(spark, []), ["B"], 3)
    assert seen(spark, root) == {"costs": [("A", "7.00")], "notes": [("A", "x")]}
    assert sorted((e.part, e.load_id, e.n_rows) for e in current(spark, root).where("target = 'costs'").collect()) == [
        ("A", 2, 1), ("B", 3, 0), ("C", 1, 0)]
    assert ledger(spark, root).count() == 12


def test_nothing_to_read_before_the_first_load(spark):
    assert open_release(spark, fresh_path(spark, "release")) == {}


def test_updates_rewrite_only_changed_buckets(spark):
    root = fresh_path(spark, "accounts")
    rows = spark.range(500).select("id", F.lit("a").alias("x"), F.lit("b").alias("y"), bucket("id").alias("bucket"))
    release(spark, root, {"t": Target(rows, split_by="bucket")}, [str(i) for i in range(BUCKETS)], 1)
    files = set(open_release(spark, root)["t"].inputFiles())
    source = spark.createDataFrame([(3, "new"), (4, "a"), (900, "none")], "id long, v string")
    changed = update_release(spark, root, "t", source, "id", {"x": "src.v", "y": "x"}, 2)
    assert set(changed) == {r.bucket for r in rows.where("id IN (3, 4)").collect()}
    table = open_release(spark, root)["t"]
    assert {tuple(r) for r in table.where("id IN (3, 4, 5)").select("id", "x", "y").collect()} == {(3, "new", "a"), (4, "a", "a"), (5, "a", "b")}
    kept = {f for f in files if not any(f"/bucket={b}/" in f for b in changed)}
    assert table.count() == 500 and files & set(table.inputFiles()) == kept
    assert update_release(spark, root, "t", source, "id", {"x": "src.v"}, 3) == []


def test_snapshots_hold_changes_only(spark):
    path = fresh_path(spark, "audit")

    def take(rows, load):
        # Made-up contact details.
        changes = append_snapshot(spark.createDataFrame(rows, "kind string, value string"), path, {"at": F.lit(load)}, load)
        return sorted((r.action, r.kind, r.value or "-", r.copies) for r in changes.collect())

    assert take([("phone", "1"), ("phone", "1"), ("mail", None)], 1) == [("added", "mail", "-", 1), ("added", "phone", "1", 2)]
    assert take([("mail", None), ("phone", "1"), ("phone", "1")], 2) == []
    assert take([("mail", ""), ("phone", "1")], 3) == [
        ("added", "mail", "-", 1), ("added", "phone", "1", 1), ("removed", "mail", "-", 1), ("removed", "phone", "1", 2)]
    assert take([("mail", None)], 4) == [("added", "mail", "-", 1), ("removed", "mail", "-", 1), ("removed", "phone", "1", 1)]
    assert [(r.kind, r.value, r.load_id) for r in current_snapshot(spark, path).collect()] == [("mail", None, 4)]
