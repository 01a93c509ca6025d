"""Large CSV files cut into chunks against reading them from the start."""

import random

import pandas as pd
import pytest

from tallyloom.sources import splitting
from tallyloom.sources.csv_files import scan_extracts
from tallyloom.sources.csv_records import tokenize
from tallyloom.sources.extracts import file_records

# Made-up pieces of deliberately broken CSV.
PIECES = ['"', '""', ",", "\n", "\r\n", "a", "é", '","', '"\n', '"x"', ',"x\ny",\n', '"a\n\n,b"\n']


def broken(seed, pieces):
    return "".join(random.Random(seed).choices(PIECES, k=pieces))


def as_rows(records):
    return [(r.record_no, r.line_no, r.fields, r.raw_line, r.status) for r in sorted(records, key=lambda r: r.record_no)]


@pytest.mark.parametrize("chunk_bytes", [1, 7, 40])
def test_chunks_give_the_same_records(spark, chunk_bytes):
    texts = [broken(i, i % 23) for i in range(120)] + ['h,i\n1,"' + "x\n" * 30 + '"\n2,3\n' * 9, 'h\n"open\n' + "1\n" * 40, "h\n1\n" + '"a"b\n' + "2\n" * 30,
                                                       "﻿" + '"h\n1",i\n' + '"a\nb",c\n' * 20, ""]
    files = spark.createDataFrame([(i, bytearray(t.encode())) for i, t in enumerate(texts)], "file_id long, content binary")
    found = {}
    for r in file_records(files, chunk_bytes).collect():
        found.setdefault(r.file_id, []).append(r)
    for i, text in enumerate(texts):
        assert as_rows(found.get(i, [])) == list(tokenize(text.removeprefix("﻿"))), text


def test_probes_settle_where_records_start():
    parts = ['a,"b\n', "c\n", 'd",e\nf\n', "g\n"]
    chunks = pd.DataFrame({"file_id": 1, "chunk": range(4), "content": [p.encode() for p in parts]})
    settled = splitting.settle(next(splitting.probe_chunks(iter([chunks]))))
    assert settled[["head", "owner", "line_no", "faulty"]].values.tolist() == [[0, 0, 1, False], [2, 0, 3, False], [5, 0, 4, False], [0, 3, 5, False]]


def test_many_tasks_read_one_stored_file(spark, tmp_path):
    record = '{0},"first line of {0}\r\nsecond, ""quoted"" line"\r\n'
    path = tmp_path / "large.csv"
    path.write_bytes(("id,text\r\n" + "".join(record.format(i) for i in range(20_000)) + "odd\r\n").encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        chunks = splitting.stored_chunks(spark, [str(path)], "utf-8", 20_000)
        assert chunks.rdd.getNumPartitions() > 8 and chunks.count() > 40
        good, bad = scan_extracts(spark, [str(path)], ["id", "text"], chunk_bytes=20_000)
        assert [tuple(r) for r in bad.collect()] == [("large.csv", 40_002, "odd")]
        assert {(r.id, r.text) for r in good.collect()} == {(str(i), f'first line of {i}\r\nsecond, "quoted" line') for i in range(20_000)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
