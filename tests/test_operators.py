import datetime as dt

from pyspark.sql.types import DecimalType, IntegerType, StringType, StructField, StructType, TimestampNTZType

from tallyloom.operators import cleanse
from tallyloom.operators.codes import CodeBook, Policy, classify_keywords
from tallyloom.operators.joins import insert_missing
from tallyloom.operators.keys import assign_keys
from tallyloom.operators.reshape import explode_aligned


def _lookups(spark):
    # made-up lookup rows for the test
    rows = [("s", 1, "Open", None, None, None, None), ("s", 2, "Closed", None, None, None, ["OPEN", "CLS"]),
            ("s", None, "Gone", None, None, None, ["X"])]
    return spark.createDataFrame(rows, "domain string, lookup_id int, label string, description string, "
                                       "parent_id int, status_id int, aliases array<string>")


def test_direct_label_beats_alias(spark):
    book = CodeBook(_lookups(spark))
    df = spark.createDataFrame([("open",), ("c-l-s",), ("X",), ("",)], "v string")
    got = {r.v: (r.s_label, r.s_resolution) for r in book.resolve(df, "v", "s", "s").collect()}
    assert got == {"open": ("Open", "direct"), "c-l-s": ("Closed", "alias"), "X": (None, "unmapped"),
                   "": (None, "blank")}
    fallback = {r.v: r.s_resolution for r in book.resolve(df, "v", "s", "s", Policy("Open", "Closed")).collect()}
    assert fallback["X"] == "fallback" and fallback[""] == "default"


def test_keyword_rules(spark):
    df = spark.createDataFrame([("fire damage after theft",), (None,), ("WATER DAMAGE FROM FIRE",)], "t string")
    rules = [("THEFT", "Theft"), ("FIRE", "Fire"), ("WATER", "Flood"), ("DAMAGE", "Damage")]
    got = [r[0] for r in df.select(classify_keywords("t", rules, "Property")).collect()]
    assert got == ["Theft", "Property", "Fire"]


def test_aligned_lists(spark):
    df = spark.createDataFrame([("a||c", "1|2", None)], "d string, s string, o string")
    got = [(r.position, r.d, r.s, r.o) for r in explode_aligned(df, "d", ["s", "o"]).collect()]
    assert got == [(0, "a", "1", None), (1, "", "2", None), (2, "c", None, None)]


def test_keys_do_not_depend_on_partitioning(spark):
    from pyspark.sql import functions as F

    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    a = {r.k: r.i for r in assign_keys(df.repartition(7), [F.col("k")], "i").collect()}
    b = {r.k: r.i for r in assign_keys(df.repartition(3), [F.col("k")], "i", partitions=5).collect()}
    assert a == b and sorted(a.values()) == list(range(1, 5001)) and a[0] == 1


def test_insert_missing_twice_adds_nothing(spark):
    existing = spark.createDataFrame([(1, "a")], "k int, v string")
    new = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "k int, v string")
    once = existing.unionByName(insert_missing(existing, new, ["k"]))
    assert insert_missing(once, new, ["k"]).count() == 0 and once.count() == 2


def test_conform_and_coerce(spark):
    df = spark.createDataFrame([(" 12 ", "1.0", "x", "3/4/2020", "extra")],
                               "`Debt Code` string, ZID string, Amount string, Closed string, junk string")
    schema = StructType([StructField("debt_code", IntegerType()), StructField("zid", IntegerType()),
                         StructField("amount", DecimalType(18, 2)), StructField("closed", TimestampNTZType()),
                         StructField("missing", StringType())])
    conformed, missing, dropped = cleanse.conform_columns(df, {"debt code": "debt_code"}, schema)
    assert missing == ["missing"] and dropped == ["junk"]
    row = cleanse.coerce_types(conformed, schema).first()
    assert (row.debt_code, row.zid, row.amount, row.closed) == (12, 1, None, dt.datetime(2020, 4, 3))


def test_update_from_reads_old_row(spark):
    target = spark.createDataFrame([(1, "a", "b"), (2, "c", "d")], "k int, x string, y string")
    source = spark.createDataFrame([(1, "z")], "k int, w string")
    out = cleanse.update_from(target, source, ["k"], {"x": "y", "y": "x"})
    assert sorted(tuple(r) for r in out.collect()) == [(1, "b", "a"), (2, "c", "d")]


def test_scan_extracts_round_trip(spark, tmp_path):
    from tallyloom.sources.csv_files import scan_extracts

    # made-up shard for the test: a quoted newline and a record with an extra field
    path = tmp_path / "shard.csv"
    path.write_bytes(b'a,b\r\n1,"x\r\ny"\r\n2,q,extra\r\n3,z\r\n')
    good, bad = scan_extracts(spark, [str(path)], ["a", "b"])
    # Spark's multi-line reader hands back the quoted line break as LF
    assert sorted((r.a, r.b.replace("\r\n", "\n")) for r in good.collect()) == [("1", "x\ny"), ("3", "z")]
    assert bad.count() == 1
