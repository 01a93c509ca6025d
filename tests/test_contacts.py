import pytest

from tallyloom.plans import accounts, contacts

from .compare import assert_same, duck

SQL = contacts.contact_sql(accounts.RETAINED_ACCOUNTS_SQL)
CASES = [
    (contacts.debtor_contacts, "debtor_contacts"),
    (contacts.representatives, "representatives"),
    (contacts.representative_priority, "representative_priority"),
    (contacts.related_party_contacts, "related_party_contacts"),
    (contacts.debtor_phones, "debtor_phones"),
    (contacts.related_party_phones, "related_party_phones"),
    (contacts.contact_emails, "contact_emails"),
    (contacts.contact_addresses, "contact_addresses"),
    (contacts.primary_details, "primary_details"),
    (contacts.police_reports, "police_reports"),
]
IDS = [c[1] for c in CASES]


@pytest.mark.parametrize("job,name", CASES, ids=IDS)
def test_matches_cross_check_sql(spark, sf_dir, job, name):
    assert_same(job(spark, sf_dir), duck(sf_dir), SQL[name])


@pytest.mark.parametrize("job,name", CASES, ids=IDS)
def test_matches_cross_check_sql_on_odd_rows(spark, odd_dir, job, name):
    assert_same(job(spark, odd_dir), duck(odd_dir), SQL[name])


def test_audit_snapshots_cover_every_debtor_contact(spark, sf_dir):
    snap = contacts.audit_snapshots(spark, sf_dir)
    n_contacts = contacts.debtor_contacts(spark, sf_dir).count()
    assert snap.filter("record_type = 'contact'").count() == n_contacts
    assert snap.filter("load_id <> 1").count() == 0
