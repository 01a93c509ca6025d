"""Contacts, messages and attributes that come from the accounts' further extracts."""

import pytest
from pyspark.sql import functions as F

from tallyloom.plans import accounts, arrangements, insurance, messages, payments, register

from .compare import assert_same, duck


@pytest.fixture(params=["sf_dir", "odd_dir"])
def source(request):
    return request.getfixturevalue(request.param)


def fetch(source, sql):
    return duck(source).sql(sql.replace("RETAINED", f"(SELECT full_debt_code FROM ({accounts.RETAINED_ACCOUNTS_SQL}))")).fetchall()


def test_parties_of_one_incident(spark):
    # Made-up names.
    fields = {f for r in insurance.ROLES for f in (*r.names, r.first_name) if f}
    values = {"insured_surname": " Ash ", "insured_first_name": "Kim", "rep_name": "Lee", "tpd_name": " ", "insurer_code": "QX"}
    row = spark.range(1).select(F.lit(7).alias("full_debt_code"), *[F.lit(values.get(f)).cast("string").alias(f) for f in fields])
    assert sorted(map(tuple, insurance.build_parties(row).collect()), key=str) == [
        (7, "INS", "7*INS", "Kim", "Ash", None), (7, "IPR", "7*IPR", None, "Lee", "7*INS"), (7, "TPI", "7*TPI", None, "QX", None)]
    alone = insurance.build_parties(row.withColumn("insured_surname", F.lit(None).cast("string"))).where("role = 'IPR'").first()
    assert alone.represents_key is None


def test_insurance_emails(spark, source):
    assert_same(insurance.insurance_emails(spark, source), duck(source), insurance.insurance_emails_sql(accounts.RETAINED_ACCOUNTS_SQL))


def test_register_ids_and_links(spark, source):
    rows = register.contact_register(spark, source).collect()
    order = sorted(rows, key=lambda r: (register.KINDS.index(r.kind), r.full_debt_code, r.contact_key.encode()))
    assert [r.contact_id for r in order] == list(range(1, len(rows) + 1))
    by_id = {r.contact_id: r for r in rows}
    for r in rows:
        if r.kind == "representative":
            assert by_id[r.represents_contact_id].contact_key + "*REP" == r.contact_key
        if r.represents_contact_id:
            assert by_id[r.represents_contact_id].full_debt_code == r.full_debt_code
    assert any(r.kind == "insurance" and r.represents_contact_id for r in rows)


def test_messages_keep_every_record(spark, source):
    for job, extract, active in ((messages.sms_messages, "sms_queue", "status_id = 2"), (messages.email_messages, "email_queue", "is_active")):
        failed = {"sms_queue": "error_message", "email_queue": "fail_date"}[extract]
        expected = fetch(source, f"SELECT count(DISTINCT zid), count(DISTINCT zid) FILTER (WHERE {extract}.{failed} IS NULL) "
                                 f"FROM account_records WHERE {extract} IS NOT NULL AND extended_debt_code IN RETAINED")
        got = job(spark, source)
        assert [(got.count(), got.where(active).count())] == expected
    assert messages.sms_messages(spark, source).where("sender LIKE '%,%'").isEmpty()


def test_letters_use_the_newest_active_template(spark, source):
    newest = dict(fetch(source, "SELECT upper(trim(document_templates.template_code)), max(entry_id) FROM catalogue "
                                "WHERE document_templates.active GROUP BY 1"))
    rows = messages.letters(spark, source).collect()
    documents = [d for r in rows for d in r.documents]
    assert documents and all(d.template_version_id == newest[d.template_code] for d in documents)


def test_timeline_adds_only_what_is_missing(spark, sf_dir):
    rows = messages.correspondence_history(spark, sf_dir)
    keys = [(r.channel, r.zid) for r in rows.collect()]
    assert len(keys) == len(set(keys)) and {c for c, _ in keys} == {"SMS", "Email", "Letter", "Phone", "IVR"}
    missing = messages.correspondence_history(spark, sf_dir, rows.where("channel != 'IVR'"))
    assert missing.count() == sum(c == "IVR" for c, _ in keys)


def test_attempts_hold_checks_and_contacts(spark, source):
    expected = fetch(source, "SELECT count(DISTINCT zid) FROM account_records WHERE (contact_log IS NOT NULL OR identity_checks IS NOT NULL) "
                             "AND extended_debt_code IN RETAINED")
    assert [(messages.contact_attempts(spark, source).count(),)] == expected


def test_attributes_follow_the_catalogue(spark, source):
    con = duck(source)
    fields = con.sql("SELECT DISTINCT attribute_fields.column_name, attribute_fields.group_label, attribute_fields.attribute_name "
                     "FROM catalogue WHERE attribute_fields IS NOT NULL").fetchall()
    wide = fetch(source, "SELECT full_debt_code, debt_info FROM account_details WHERE debt_info IS NOT NULL AND full_debt_code IN RETAINED")
    expected = sorted((k, g, a) for k, info in wide for c, g, a in fields if info.get(c) is not None)
    got = accounts.debt_attributes(spark, source).collect()
    assert sorted((r.full_debt_code, r.group_label, r.attribute_name) for r in got) == expected
    assert all(sum(v is not None for v in r[4:]) == 1 for r in got)


def test_list_principals_and_deals(spark, source):
    rows = payments.principals_multivalue(spark, source)
    assert rows.where("invoice_key LIKE '%''%' OR amount IS NULL").isEmpty() and not rows.where("invoice_date IS NOT NULL").isEmpty()
    deals = arrangements.deal_arrangements(spark, source)
    assert deals.where("(agreed_amount - coalesce(total_paid, 0) <= 0) != (status_id = 2)").isEmpty() and not deals.isEmpty()
