import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyloom.plans.loads import archive, archived_rows, sweep
from tallyloom.session import fresh_path
from tallyloom.sources.sinks import align_to_target, replace_load, round_to_millis


def test_round_half_up_to_millis(spark):
    # made-up times for the test
    rows = [(dt.datetime(2024, 1, 1, 0, 0, 0, 499),), (dt.datetime(2024, 1, 1, 0, 0, 0, 500),),
            (dt.datetime(2024, 12, 31, 23, 59, 59, 999600),)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    got = [r[0] for r in df.select(round_to_millis("t")).collect()]
    assert got == [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 0, 0, 1000), dt.datetime(2025, 1, 1)]


def test_align_to_target_order_and_missing(spark):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    df = spark.createDataFrame([(1, "x", 9)], "zid long, extra string, account_id long")
    target = StructType([StructField("payment_id", LongType()), StructField("account_id", LongType()),
                         StructField("created_at", StringType())])
    out = align_to_target(df, target, {"zid": "payment_id"})
    assert out.columns == ["payment_id", "account_id", "created_at"] and tuple(out.first()) == (1, 9, None)


def test_replace_load_clears_empty_tenants_and_keeps_other_loads(spark):
    path = fresh_path(spark, "replace-test")
    # made-up staging rows for the test
    first = spark.createDataFrame([(1, "A"), (2, "B")], "v long, tenant_code string")
    replace_load(first, path, 1)
    replace_load(first, path, 2)
    replace_load(spark.createDataFrame([(3, "A")], "v long, tenant_code string"), path, 1)
    got = sorted((r.load_id, r.tenant_code, r.v) for r in spark.read.parquet(path).collect())
    assert got == [(1, "A", 3), (2, "A", 1), (2, "B", 2)]


def test_archive_keeps_latest_load(spark):
    root = fresh_path(spark, "archive-test")
    # made-up staged rows for the test
    staged = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B")], "v long, tenant_code string")
    archive(staged, f"{root}/data", f"{root}/catalogue", "t", 6, dt.datetime(2024, 1, 1))
    latest = archive(staged.filter(F.col("tenant_code") == "A"), f"{root}/data", f"{root}/catalogue", "t", 7,
                     dt.datetime(2024, 2, 1))
    assert [(r.tenant_code, r.n_rows) for r in latest.collect()] == [("A", 2)]
    def rows():
        return sorted((r.tenant_code, r.load_id, r.v) for r in archived_rows(spark, f"{root}/data", f"{root}/catalogue").collect())

    assert rows() == [("A", 7, 1), ("A", 7, 2), ("B", 6, 3)]
    # A repeated load replaces itself, and a write that stops before its catalogue rows stays unseen.
    numbered = spark.createDataFrame([(4, "A"), (5, "007")], "v long, tenant_code string")
    archive(numbered, f"{root}/data", f"{root}/catalogue", "t", 7, dt.datetime(2024, 2, 1))
    assert rows() == [("007", 7, 5), ("A", 7, 4), ("B", 6, 3)]
    with pytest.raises(RuntimeError, match="2 rows observed, 1 written"):
        archive(spark.createDataFrame([(6, "A"), (7, None)], "v long, tenant_code string"), f"{root}/data", f"{root}/catalogue", "t", 8,
                dt.datetime(2024, 3, 1))
    assert rows() == [("007", 7, 5), ("A", 7, 4), ("B", 6, 3)]


def test_sweep_can_be_repeated(spark):
    root = fresh_path(spark, "sweep-test")
    paths = f"{root}/catalogue", f"{root}/data", f"{root}/long_term"

    def store(rows, load, month):
        # made-up staged rows for the test
        staged = spark.createDataFrame(rows, "v long, tenant_code string")
        return archive(staged, paths[1], paths[0], "t", load, dt.datetime(2024, month, 1))

    def swept():
        return sorted(map(tuple, sweep(spark, *paths, dt.datetime(2024, 7, 1)).collect()))

    assert store([], 5, 1).count() == 0 and swept() == []
    store([(1, "A"), (2, "A"), (3, "B")], 6, 1)
    store([(4, "A")], 7, 2)
    assert swept() == [("A", 7, 1, 1, True), ("B", 6, 1, 1, True)]
    assert swept() == []
    store([(5, "B"), (6, "B")], 8, 3)
    store([(7, "A")], 9, 8)
    assert swept() == [("B", 8, 2, 2, True)]


def test_times_ignore_the_session_zone(spark):
    from tallyloom.functions.dates import format_stamp, since_epoch, wall_clock

    # made-up times for the test; Sydney's clocks skip 02:30 on that day
    skipped, late = dt.datetime(2023, 10, 1, 2, 30, 0, 1500), dt.datetime(9999, 12, 31, 23, 59)
    df = spark.createDataFrame([(1, "2023-10-01 02:30:00.0015"), (2, "9999-12-31 23:59:00")], "i int, s string").select(
        "i", F.col("s").cast("timestamp_ntz").alias("t"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "Australia/Sydney"):
            spark.conf.set("spark.sql.session.timeZone", name)
            got = df.select(round_to_millis("t"), format_stamp("t"), F.col("t") == F.when(F.col("i") == 1, wall_clock(skipped)).otherwise(
                wall_clock(late)), "i").orderBy(-since_epoch("t")).collect()
            assert [tuple(r) for r in got] == [(late, "31/12/9999 23:59", True, 2),
                                               (skipped.replace(microsecond=2000), "01/10/2023 02:30", True, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
