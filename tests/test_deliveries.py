"""From made-up delivered files to the accounts that migrate."""

from types import SimpleNamespace

import pytest

from tallyloom.plans import deliveries
from tallyloom.session import fresh_path

HEADER = "Full_Debt_Code, CLOSED ,Debit_Amts,Ma_Status\r\n"


def files(spark, named):
    return spark.createDataFrame([(i, name, None, bytearray(text.encode())) for i, name, text in named],
                                 "file_id long, file_name string, received_ts timestamp_ntz, content binary")


@pytest.fixture
def source(spark):
    lookups = [("tenant", 1, "CU1"), ("tenant", 2, "CU2"), ("account_status", 8, "Active"), ("closure_reason", 3, "Other"), ("user", 9, "Default Contact")]
    delivered = [
        (9, "DB_CU1_RC_ACCOUNT_EXTRACT_0002.csv", HEADER + "10,1/2/2019,5.00,active\r\n20,,7.50,active\r\n40,1/2/2019,1.00,\r\n"),
        (7, "DB_CU1_RC_ACCOUNT_EXTRACT_0001.csv", HEADER + "10,,5.00,active\r\n20,1/2/2019,1.00,\r\n,,3.00,active\r\n30,x,4,5,6\r\n" + HEADER),
        (8, "db_CU2_rc_ACCOUNT_EXTRACT.csv", HEADER + "50,,1,active\r\n"), (3, "DB_CU2_RC_ACCOUNT_EXTRACT.csv", HEADER + "50,,$1,odd\r\n50,NULL,2.005,\r\n"),
        (4, "DB_CU9_RC_ACCOUNT_EXTRACT.csv", HEADER + "60,,1,active\r\n"), (5, "DB_CU1_RC_DEBTOR.csv", "Debt_Code\r\n10\r\n")]
    paid = "debt_code,zid,date_time_entered\r\n40,1,2024-06-01 10:00:00\r\n10,2,2020-01-01 00:00:00\r\n"
    return SimpleNamespace(
        spark=spark, account_files=files(spark, delivered), extract_files=files(spark, [(1, "DB_CU1_RC_PAYMENTS.csv", paid)]),
        code_lookups=spark.createDataFrame([(d, i, label, None, 1, None, None) for d, i, label in lookups],
                                           "domain string, lookup_id int, label string, parent_id int, status_id int, aliases array<string>, description string"))


def test_last_delivery_decides(spark, source):
    root = fresh_path(spark, "delivery")
    accounts = deliveries.build_from_files(source, root)
    assert sorted((r.full_debt_code, r.tenant_code, r.file_id, r.status_id, str(r.debit_amts)) for r in accounts.collect()) == [
        (20, "CU1", 9, 8, "7.50"), (40, "CU1", 9, 1, "1.00"), (50, "CU2", 3, 1, "2.01")]
    skipped = spark.read.parquet(f"{root}/skipped/debt_accounts").collect()
    assert [(r.file_id, r.tenant_code) for r in skipped] == [(4, "CU9")]
    bad = spark.read.parquet(f"{root}/quarantine/debt_accounts").collect()
    assert [(r.file_id, r.line_no, r.reason, r.tenant_code) for r in bad] == [(7, 5, "field_count", "CU1")]


def test_lost_records_stop_the_load(spark, source, monkeypatch):
    whole = deliveries.typed_staging
    monkeypatch.setattr(deliveries, "typed_staging", lambda rows, spec: whole(rows, spec).filter("NOT full_debt_code <=> 40"))
    with pytest.raises(deliveries.ReconciliationError, match="file 9 has 3 records, 2 kept"):
        deliveries.stage_delivery(source.account_files, source.code_lookups, deliveries.ACCOUNTS, fresh_path(spark, "delivery"), 1)
