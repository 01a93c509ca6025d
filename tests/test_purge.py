"""Purging a load through several foreign keys and circles, against a plain walk."""

import random

from tallyloom.operators.audit import ForeignKey, purge_load
from tallyloom.plans.loads import target_tables

KEYS = (ForeignKey("accounts", "parent_id", "accounts", "id"), ForeignKey("payments", "account_id", "accounts", "id"),
        ForeignKey("links", "account_id", "accounts", "id"), ForeignKey("links", "payment_id", "payments", "id"),
        ForeignKey("payments", "link_id", "links", "id"))
ORDER = ("links", "payments", "accounts")


def plain_survivors(tables, load):
    gone = {("accounts", r["id"]) for r in tables["accounts"] if r["load_id"] == load}
    while True:
        more = {(fk.child, r["id"]) for fk in KEYS for r in tables[fk.child] if (fk.parent, r[fk.column]) in gone} - gone
        if not more:
            return {name: sorted(r["id"] for r in rows if (name, r["id"]) not in gone) for name, rows in tables.items()}
        gone |= more


def test_all_foreign_keys_are_followed(spark):
    r = random.Random(3)

    def some(n, rate):
        return r.randrange(n) if r.random() < rate else None

    tables = {"accounts": [{"id": i, "parent_id": some(60, 0.3), "load_id": r.choice([1, 2, 2, 2, None])} for i in range(60)],
              "payments": [{"id": i, "account_id": some(60, 0.8), "link_id": some(80, 0.2), "load_id": 2} for i in range(80)],
              "links": [{"id": i, "account_id": some(60, 0.5), "payment_id": some(80, 0.5), "load_id": 2} for i in range(80)]}
    # A circle between three accounts, entered from load 1.
    tables["accounts"] += [{"id": 90, "parent_id": 92, "load_id": 2}, {"id": 91, "parent_id": 90, "load_id": 1}, {"id": 92, "parent_id": 91, "load_id": 2}]
    frames = {n: spark.createDataFrame([tuple(x.values()) for x in rows], ", ".join(f"{c} long" for c in rows[0])) for n, rows in tables.items()}
    for load in (1, 7):
        survivors, report = purge_load(frames, KEYS, "accounts", load, ORDER)
        expected = plain_survivors(tables, load)
        assert {n: sorted(x.id for x in df.collect()) for n, df in survivors.items()} == expected
        assert {x.target: (x.n_before, x.n_deleted, x.n_after) for x in report.collect()} == {
            n: (len(tables[n]), len(tables[n]) - len(ids), len(ids)) for n, ids in expected.items()}
    assert len(expected["accounts"]) == 63


def test_target_tables_are_read_as_written(spark, sf_dir):
    for name, rows in target_tables(spark, sf_dir).items():
        files = rows.inputFiles()
        assert files and all(f"/{name}/" in f and sf_dir not in f for f in files)
