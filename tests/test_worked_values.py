"""Jobs over a few made-up rows, with results worked out by hand."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from tallyloom.plans import insurance, loads, payments, staging

DAY = dt.datetime(2024, 1, 2, 10, 0)
INSURED = {
    "insured_surname": " Roe ", "insured_phone_m": " 0400 ", "insured_phone_h": "", "insured_phone_w": "555", "insured_address_line1": "1 Main St",
    "insured_address_line2": " ", "insured_suburb": "Glen", "insured_state": "sa", "insured_postcode": "5000", "rep_name": "Ann Lee",
    "rep_phone_no": "111| |222|111", "tpd_name": " ", "tpd_phone_m": "999", "tpd_suburb": "Nowhere", "incident_place": "Dock 4", "incident_state": "??"}
CONTENT = "a,b\r\n1,\r\n" + "x" * 30 + ",yy\r\n" + "q" * 40 + "," + "r" * 40 + "\r\n"
TABLES = {
    # Account 10 is open; 20 was closed long ago and never paid.
    "debt_accounts": [{"full_debt_code": 10, "tenant_code": "CU1"}, {"full_debt_code": 20, "tenant_code": "CU1", "closed": "1/2/2015"}],
    "payments": [], "code_lookups": [{"domain": "state", "lookup_id": 4, "label": "SA"}, {"domain": "user", "lookup_id": 9, "label": "Default Contact"}],
    "account_details": [{"full_debt_code": k, "insurance": INSURED} for k in (10, 20)],
    "note_lines": [{"extended_debt_code": 10, "zid": "1", "operator": "AA", "text": "first"},
                   {"extended_debt_code": 10, "zid": "2", "date_entered": DAY, "operator": "BB", "text": "second"},
                   {"extended_debt_code": 20, "zid": "3", "date_entered": DAY, "operator": "BB", "text": "gone"}],
    "invoices": [{"full_debt_code": k, "invoice_number": " in 1\n", "invoice_date": dt.date(2020, 1, 1), "invoice_amount": Decimal("5.00"),
                  "description": " rent "} for k in (10, 20)],
    "extract_files": [{"file_id": 1, "file_name": "DB_CU1_RC_PAYMENTS.csv", "content": bytearray(CONTENT.encode())}],
}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, rows in TABLES.items():
        schema = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet")).schema
        spark.createDataFrame([{f: row.get(f) for f in schema.names} for row in rows], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_insurance_phones(spark, source):
    assert rows(insurance.insurance_phones(spark, source), "full_debt_code", "role", "phone_type", "number") == [
        (10, "INS", "Mobile", "0400"), (10, "INS", "Work", "555"), (10, "IPR", "Mobile", "111"), (10, "IPR", "Mobile", "222")]


def test_insurance_addresses(spark, source):
    assert rows(insurance.insurance_addresses(spark, source), "role", "street", "suburb", "state_id", "postcode") == [
        ("INCIDENT", "Dock 4", None, None, None), ("INS", "1 Main St", "Glen", 4, "5000")]


def test_statement_invoices(spark, source):
    found = rows(payments.statement_invoices(spark, source), "full_debt_code", "invoice_date", "description", "invoice_total", "load_id")
    assert found == [(10, dt.date(2020, 1, 1), "rent", None, 1)]


def test_row_widths(spark, source):
    # A row starts at 64; each filled field adds twice its length, 24 at most.
    found = rows(staging.profile_row_width(spark, source, limit=100), "file_id", "n_rows", "worst", "worst_row", "n_over", "populated_max")
    assert found == [(1, 3, 112, 3, 1, 2)]


def test_blockers_count_children_of_any_load(spark):
    tables = {
        "migrate_accounts": spark.createDataFrame([(1, 10, 1), (2, 20, 2)], "account_id long, full_debt_code long, load_id int"),
        "migrate_payments": spark.createDataFrame([(5, 1, 1), (6, 1, 2), (7, 2, 1)], "zid long, account_id long, load_id int"),
        "account_costs": spark.createDataFrame([(1, 1), (2, 1)], "account_id long, load_id int"),
        "payment_allocations": spark.createDataFrame([(5, 1), (5, 1), (7, 1)], "zid long, load_id int")}
    principals = spark.createDataFrame([(10,), (10,), (20,)], "full_debt_code long")
    assert rows(loads.delete_blockers(tables, principals, 1), "child_table", "fk_column", "n_rows") == [
        ("account_costs", "account_id", 1), ("migrate_payments", "account_id", 2), ("payment_allocations", "zid", 2), ("principals", "full_debt_code", 2)]
