import pytest

from tallyloom.plans import accounts, arrangements, payments

from .compare import assert_same, duck

SQL = {**payments.payment_sql(accounts.RETAINED_ACCOUNTS_SQL, accounts.MIGRATED_ACCOUNTS_SQL),
       **arrangements.arrangement_sql(accounts.MIGRATED_ACCOUNTS_SQL)}
CASES = [
    (payments.bank_transactions, "bank_transactions"),
    (payments.migrate_payments, "migrate_payments"),
    (payments.link_bank_transactions, "link_bank_transactions"),
    (payments.principals, "principals"),
    (payments.staging_costs, "staging_costs"),
    (payments.account_costs, "account_costs"),
    (payments.payment_allocations, "payment_allocations"),
    (arrangements.arrangements_target, "arrangements_target"),
    (arrangements.instalment_schedules, "instalment_schedules"),
    (arrangements.arrangement_reminders, "arrangement_reminders"),
]
IDS = [c[1] for c in CASES]


@pytest.mark.parametrize("job,name", CASES, ids=IDS)
def test_matches_cross_check_sql(spark, sf_dir, job, name):
    assert_same(job(spark, sf_dir), duck(sf_dir), SQL[name])


@pytest.mark.parametrize("job,name", CASES, ids=IDS)
def test_matches_cross_check_sql_on_odd_rows(spark, odd_dir, job, name):
    assert_same(job(spark, odd_dir), duck(odd_dir), SQL[name])


def test_cost_part_goes_to_one_cost(spark):
    from tallyloom.plans.payments import build_allocations

    # made-up payment and costs for the test
    pays = spark.createDataFrame(
        [(1, 10, 100, "INV1", None, 30.0, None)],
        "zid long, full_debt_code long, account_id long, invoice_key string, allocated_principal double, "
        "allocated_cost double, allocated_overpayment double")
    princ = spark.createDataFrame([], "full_debt_code long, invoice_key string")
    costs = spark.createDataFrame([(100, "LGL"), (100, "ADM")], "account_id long, code string")
    rows = build_allocations(pays, princ, costs).collect()
    assert [(r.alloc_type, r.target, r.amount) for r in rows] == [(2, "ADM", 30.0)]


def test_money_survives_unpivot(spark, sf_dir):
    from pyspark.sql import functions as F

    staged = payments.staging_costs(spark, sf_dir).groupBy("code").agg(F.sum("amount").alias("s"), F.count("*").alias("n"))
    from tallyloom.plans.codes import profile_charges

    prof = profile_charges(spark, sf_dir)
    joined = prof.join(staged, "code", "left").collect()
    for r in joined:
        assert (r.s or 0) == r.total_charged and (r.n or 0) == r.n_nonzero
