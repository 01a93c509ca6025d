import csv
import io
import os

import duckdb
import pytest

from tallyloom.plans import staging
from tallyloom.sources.csv_records import decode, tokenize


def _files(path):
    con = duckdb.connect()
    return con.execute(f"SELECT file_id, file_name, content FROM '{path}/extract_files.parquet'").fetchall()


def _encoding(content: bytes) -> str:
    if content.startswith(b"\xef\xbb\xbf"):
        return "utf-8-sig"
    try:
        content.decode("utf-8")
        return "utf-8"
    except UnicodeDecodeError:
        return "cp1252"


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_tokenizer_agrees_with_python_csv(sf):
    for _, _, content in _files(os.path.join(os.environ["TEST_DATA_DIR"], sf)):
        text = decode(content, _encoding(content))
        mine = [r[2] for r in tokenize(text)]
        theirs = list(csv.reader(io.StringIO(text, newline=""), strict=True))
        assert mine == theirs


def test_tokenizer_line_numbers_and_faults():
    # made-up shard for the test: a quoted newline, an extra field, then a quote never closed
    text = 'a,b\r\n1,"x\r\ny"\r\n2,q,extra\r\n3,"open\r\n4,z\r\n'
    rows = list(tokenize(text))
    assert [(r[1], r[2], r[4]) for r in rows] == [
        (1, ["a", "b"], "ok"), (2, ["1", "x\r\ny"], "ok"), (4, ["2", "q", "extra"], "ok"),
        (5, None, "quoting"), (6, None, "quoting")]
    assert rows[3][3] == '3,"open' and rows[4][3] == "4,z"


def test_closing_quote_followed_by_text_is_a_fault():
    rows = list(tokenize('a,b\n"x"y,1\n2,3\n'))
    assert [(r[1], r[4]) for r in rows] == [(1, "ok"), (2, "quoting"), (3, "quoting")]


@pytest.fixture()
def madeup_dir(spark, tmp_path):
    # made-up extract files for the test, with dirty headers, repeated headers and bad records
    notes = ("﻿Extended_Debt_Code, ZID ,Date_Entered,Operator,Text,Unnamed: 5\r\n"
             "101,1,3/4/2020,AG001,\"hello, world\",\r\n"
             "Extended_Debt_Code,ZID,Date_Entered,Operator,Text,Unnamed: 5\r\n"
             "102,2,31/02/2020,NULL,\"multi\r\nline\",\r\n"
             "103,3,2020-01-01,AG002,extra,field,here\r\n").encode("utf-8")
    pays = ("Debt_Code,ZID,Payment_Amount,Comm_Amt,Date_Time_Entered\r\n"
            "201,7.0,12.345,$40.00,2024-01-01 10:00:00\r\n"
            "202,abc,12,50,1.5,\r\n"
            "203,9,-3,N/A,\r\n").encode("cp1252")
    header_only = b"Full_Debt_Code,ZID,Treatment_Date\r\n"
    rows = [(0, "DBA_CU1042_RC_NOTES_EXTRACT_0001.csv", notes), (1, "dbb_CU1042_2024Q2_RC_payments.CSV", pays),
            (2, "DBA_CU1042_RC_TREATMENT_0003.csv", header_only), (3, "DBA_CU9999_RC_NOTES_EXTRACT_0004.csv", notes),
            (4, "junk.csv", b"x\r\n")]
    files = spark.createDataFrame(rows, "file_id bigint, file_name string, content binary")
    out = tmp_path / "tables"
    files.write.parquet(str(out / "extract_files.parquet"))
    spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "code_lookups.parquet")).write.parquet(
        str(out / "code_lookups.parquet"))
    return str(out)


def test_route_extracts(spark, madeup_dir):
    got = {r.file_id: (r.db, r.tenant_code, r.keyword, r.shard, r.known)
           for r in staging.route_extracts(spark, madeup_dir).collect()}
    assert got[0] == ("DBA", "CU1042", "NOTES_EXTRACT", 1, True)
    assert got[1] == ("dbb", "CU1042", "PAYMENTS", 0, True)
    assert got[4] == ("junk", None, None, None, False)


def test_stage_notes_end_to_end(spark, madeup_dir):
    rows = sorted(staging.stage_note_extracts(spark, madeup_dir).collect(), key=lambda r: r.line_no)
    assert [(r.file_id, r.line_no, r.extended_debt_code, r.operator, r.text) for r in rows] == [
        (0, 2, 101, "AG001", "hello, world"), (0, 4, 102, None, "multi\r\nline")]
    assert rows[0].date_entered.isoformat() == "2020-04-03T00:00:00" and rows[1].date_entered is None


def test_stage_payments_types(spark, madeup_dir):
    rows = {r.line_no: r for r in staging.stage_payment_extracts(spark, madeup_dir).collect()}
    assert str(rows[2].payment_amount) == "12.35" and rows[2].comm_amt is None and rows[2].zid == 7
    assert rows[2].n_bad_values == 1
    assert 3 not in rows
    assert str(rows[4].payment_amount) == "-3.00" and rows[4].comm_amt is None


def test_quarantine_and_reconcile(spark, madeup_dir):
    bad = {(r.file_id, r.line_no): r.reason for r in staging.quarantine_malformed_lines(spark, madeup_dir).collect()}
    assert bad[(0, 6)] == "field_count" and bad[(1, 3)] == "field_count"
    rec = {r.file_id: (r.n_read, r.n_written, r.n_quarantined, r.ok)
           for r in staging.reconcile_counts(spark, madeup_dir).collect()}
    assert rec == {0: (3, 2, 1, False), 1: (3, 2, 1, False), 2: (0, 0, 0, True)}


def test_repeated_headers_and_shard_headers(spark, madeup_dir):
    rep = {r.file_id: (r.n_records, r.n_repeated_headers, r.n_kept, r.parse_ok)
           for r in staging.drop_repeated_headers(spark, madeup_dir).collect()}
    assert rep[0] == (4, 1, 3, True) and rep[2] == (0, 0, 0, True)
    sets = {(r.tenant_code, r.keyword): (r.n_files, r.n_header_sets, r.columns)
            for r in staging.union_shard_headers(spark, madeup_dir).collect()}
    assert sets[("CU1042", "NOTES_EXTRACT")] == (1, 1, "date_entered,extended_debt_code,operator,text,zid")


def test_tenants_and_encodings(spark, madeup_dir):
    tenants = {r.tenant_code: r.known for r in staging.validate_tenants(spark, madeup_dir).collect()}
    assert tenants == {"CU1042": True, "CU9999": False}
    enc = {r.file_id: (r.encoding, r.has_bom) for r in staging.detect_encodings(spark, madeup_dir).collect()}
    assert enc[0] == ("utf-8-sig", True) and enc[1] == ("utf-8", False)


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_header_and_quarantine_counts_match_brute_force(spark, sf):
    path = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    expected_rep, expected_bad = {}, {}
    for file_id, _, content in _files(path):
        text = decode(content, _encoding(content))
        rows = list(csv.reader(io.StringIO(text, newline=""), strict=True))
        if not rows:
            continue
        header = [f.strip(" ") for f in rows[0]]
        data = rows[1:]
        repeated = sum(1 for r in data if [f.strip(" ") for f in r] == header)
        expected_rep[file_id] = (len(data), repeated, len(data) - repeated, True)
        bad = sum(1 for r in data if [f.strip(" ") for f in r] != header and len(r) != len(header))
        if bad:
            expected_bad[file_id] = bad
    got_rep = {r.file_id: (r.n_records, r.n_repeated_headers, r.n_kept, r.parse_ok)
               for r in staging.drop_repeated_headers(spark, path).collect()}
    assert got_rep == expected_rep
    got_bad = {}
    for r in staging.quarantine_malformed_lines(spark, path).collect():
        got_bad[r.file_id] = got_bad.get(r.file_id, 0) + 1
    assert got_bad == expected_bad


def test_skipped_and_status(spark, madeup_dir):
    skipped = {r.file_id: r.reason for r in staging.skipped_extracts(spark, madeup_dir).collect()}
    assert skipped == {3: "unknown_tenant", 4: "unroutable_name"}
    status = {(r.tenant_code, r.keyword): (r.n_files, r.n_quoting_faults, r.n_mismatched_files, r.failed)
              for r in staging.staging_status(spark, madeup_dir).collect()}
    assert status[("CU1042", "TREATMENT")] == (1, 0, 0, False)
    assert status[("CU1042", "NOTES_EXTRACT")] == (1, 0, 1, True)
