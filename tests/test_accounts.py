import pytest

from tallyloom.plans import accounts

from .compare import assert_same, duck

CASES = [
    (accounts.retention_filter, accounts.RETAINED_ACCOUNTS_SQL),
    (accounts.assign_account_ids, accounts.ACCOUNT_IDS_SQL),
    (accounts.migrate_accounts, accounts.MIGRATED_ACCOUNTS_SQL),
    (accounts.last_contact_dates, accounts.LAST_CONTACT_DATES_SQL),
    (accounts.reference_attributes, accounts.REFERENCE_ATTRIBUTES_SQL),
    (accounts.account_outcomes, accounts.ACCOUNT_OUTCOMES_SQL),
    (accounts.account_names, accounts.ACCOUNT_NAMES_SQL),
    (accounts.status_history, accounts.STATUS_HISTORY_SQL),
    (accounts.attribute_groups, accounts.ATTRIBUTE_GROUPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_cross_check_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), duck(sf_dir), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_cross_check_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_attribute_groups_rerun_adds_nothing(spark, sf_dir):
    from pyspark.sql import functions as F

    from tallyloom.plans.accounts import attribute_group_instances

    first = accounts.attribute_groups(spark, sf_dir)
    acc = first.select("full_debt_code", "account_id", "tenant_code").distinct()
    groups = first.select("group_id", "group_label").distinct()
    again = attribute_group_instances(acc, groups, existing=first)
    assert again.count() == 0
    assert first.groupBy("account_id", "group_id").count().filter(F.col("count") > 1).count() == 0


def test_lookups_never_add_rows(spark, sf_dir):
    from tallyloom.plans import codes
    from tallyloom.sources.tables import read_table

    n = read_table(spark, sf_dir, "debt_accounts").count()
    assert codes.map_account_status(spark, sf_dir).count() == n
    assert codes.map_incident_type(spark, sf_dir).count() == n
    assert accounts.migrate_accounts(spark, sf_dir).count() == accounts.retention_filter(spark, sf_dir).count()


def test_workflow_comes_from_the_mapping(spark, sf_dir):
    rows = accounts.workflow_lines(spark, sf_dir, {"CU2077": 31, "elsewhere": 7}).collect()
    assert len(rows) == accounts.migrate_accounts(spark, sf_dir).count()
    assert {(r.tenant_code == "CU2077", r.workflow_id) for r in rows} == {(True, 31), (False, None)}
    assert {r.entity_id for r in rows if r.tenant_code == "CU2077"} == {102}
    assert accounts.workflow_lines(spark, sf_dir).where("workflow_id IS NOT NULL").isEmpty()


def test_names_and_contacts_are_set_on_the_written_table(spark, sf_dir):
    from tallyloom.session import fresh_path
    from tallyloom.sources.releases import open_release

    root = fresh_path(spark, "accounts")
    accounts.release_accounts(spark, sf_dir, root)
    assert accounts.set_last_contacts(spark, sf_dir, root) and accounts.set_account_names(spark, sf_dir, root)
    assert accounts.set_last_contacts(spark, sf_dir, root) == accounts.set_account_names(spark, sf_dir, root) == []
    table = open_release(spark, root)["accounts"]
    assert_same(table.select("full_debt_code", "account_id", "account_name"), duck(sf_dir), accounts.ACCOUNT_NAMES_SQL)
    assert_same(table.select("full_debt_code", "account_id", "last_contact_at"), duck(sf_dir), accounts.LAST_CONTACT_DATES_SQL)
