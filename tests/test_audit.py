import pytest

from tallyloom.plans import accounts, audit

from .compare import assert_same, duck

SQL = audit.audit_sql(accounts.RETENTION_FLAGS_SQL, accounts.RETAINED_ACCOUNTS_SQL)
CASES = [
    (audit.filter_decomposition, "filter_decomposition"),
    (audit.exclusion_breakdown, "exclusion_breakdown"),
    (audit.exclusion_impact, "exclusion_impact"),
    (audit.reconcile_money, "reconcile_money"),
    (audit.find_orphans_job, "find_orphans"),
    (audit.reconcile_keys, "reconcile_keys"),
    (audit.staging_control_totals, "staging_control_totals"),
]
IDS = [c[1] for c in CASES]


@pytest.mark.parametrize("job,name", CASES, ids=IDS)
def test_matches_cross_check_sql(spark, sf_dir, job, name):
    assert_same(job(spark, sf_dir), duck(sf_dir), SQL[name])


@pytest.mark.parametrize("job,name", CASES, ids=IDS)
def test_matches_cross_check_sql_on_odd_rows(spark, odd_dir, job, name):
    assert_same(job(spark, odd_dir), duck(odd_dir), SQL[name])


def test_decomposition_laws(spark, sf_dir):
    from tallyloom.sources.tables import read_table

    dec = audit.filter_decomposition(spark, sf_dir).collect()
    assert sum(r.n_accounts for r in dec) == read_table(spark, sf_dir, "debt_accounts").count()
    assert sum(r.n_accounts for r in dec if r.kept) == accounts.retention_filter(spark, sf_dir).count()


def test_load_metrics_and_footprint(spark, sf_dir):
    from tallyloom.plans import payments

    metrics = {(r.target, r.result_column): r.value for r in audit.load_metrics(spark, sf_dir).collect()}
    assert metrics[("migrate_accounts", "accounts")] == accounts.migrate_accounts(spark, sf_dir).count()
    assert metrics[("migrate_payments", "payments")] == payments.migrate_payments(spark, sf_dir).count()
    foot = {r.target: r.n_rows for r in audit.load_footprint(spark, sf_dir).collect()}
    assert foot["migrate_accounts"] == metrics[("migrate_accounts", "accounts")]


def test_column_profile_is_close(spark, sf_dir):
    from tallyloom.sources.tables import read_table

    prof = {(r.table_name, r.column_name): r for r in audit.staging_column_profile(spark, sf_dir).collect()}
    notes = read_table(spark, sf_dir, "note_lines")
    for c in notes.columns:
        exact = notes.select(c).dropna().distinct().count()
        assert abs(prof[("note_lines", c)].approx_distinct - exact) <= 0.05 * exact
        assert prof[("note_lines", c)].n_nulls == notes.filter(notes[c].isNull()).count()


def test_run_summary_written(spark, sf_dir):
    summary = audit.run_summary(spark, sf_dir)
    assert summary.filter("scope = 'run'").count() > 0
    loaded = {(r.table_name, r.result_column): r.value for r in summary.where("scope = 'load'").collect()}
    assert loaded == {(r.target, r.result_column): r.value for r in audit.load_metrics(spark, sf_dir).collect()}


def test_totals_are_kept_by_load(spark):
    from decimal import Decimal

    from tallyloom.operators.audit import Metric
    from tallyloom.session import fresh_path
    from tallyloom.sources.totals import compare_loads, recorded_totals, write_with_totals

    root = fresh_path(spark, "totals-test")
    metrics = [Metric("count", "*", "n"), Metric("sum", "amount", "money"), Metric("avg", "amount", "mean"), Metric("sum", "fee", "fees")]

    def load(number, *amounts):
        # made-up amounts for the test
        rows = spark.createDataFrame([(None if a is None else Decimal(a),) for a in amounts], "amount decimal(18,2)")
        write_with_totals({"t": (rows, metrics)}, f"{root}/tables", f"{root}/ledger", number)

    load(1, "9.99")
    load(1, "1.00", "2.01", None)
    load(2)
    load(3, "5.00")
    totals = recorded_totals(spark, f"{root}/ledger")
    assert spark.read.parquet(f"{root}/tables/load_id=1/t").count() == 3
    assert {(r.load_id, r.result_column): str(r.value) for r in totals.collect()} == {
        (1, "n"): "3.00", (1, "money"): "3.01", (1, "mean"): "1.51", (1, "fees"): "0.00",
        (2, "n"): "0.00", (2, "money"): "0.00", (2, "mean"): "0.00", (2, "fees"): "0.00",
        (3, "n"): "1.00", (3, "money"): "5.00", (3, "mean"): "5.00", (3, "fees"): "0.00"}
    assert {r.result_column: str(r.change) for r in compare_loads(totals, 1, 3).collect()} == {
        "n": "-2.00", "money": "1.99", "mean": "3.49", "fees": "0.00"}
    assert {r.change for r in compare_loads(totals, 1, 4).collect()} == {None}


def test_a_later_cut_over_leaves_accounts_behind(spark, sf_dir):
    from dataclasses import replace

    from tallyloom.functions.dates import months_before
    from tallyloom.plans.context import DEFAULT_CONTEXT

    later = replace(DEFAULT_CONTEXT, as_of=months_before(DEFAULT_CONTEXT.as_of, -3))
    expected = [{(r.target, r.result_column): r.value for r in audit.load_metrics(spark, sf_dir, ctx).collect()} for ctx in (DEFAULT_CONTEXT, later)]
    rows = audit.compare_runs(spark, sf_dir).collect()
    assert {(r.table_name, r.result_column): (r.earlier, r.later) for r in rows} == {k: (v, expected[1][k]) for k, v in expected[0].items()}
    assert next(r.change for r in rows if r.result_column == "accounts") < 0


def test_complaint_issues(spark, sf_dir):
    from tallyloom.plans import complaints

    sql = complaints.complaint_sql(accounts.RETAINED_ACCOUNTS_SQL)["complaint_issues"]
    assert_same(complaints.complaint_issues(spark, sf_dir), duck(sf_dir), sql)


def test_complaint_issues_odd(spark, odd_dir):
    from tallyloom.plans import complaints

    sql = complaints.complaint_sql(accounts.RETAINED_ACCOUNTS_SQL)["complaint_issues"]
    assert_same(complaints.complaint_issues(spark, odd_dir), duck(odd_dir), sql)


def test_averages_are_rounded_once(spark):
    from decimal import ROUND_HALF_UP, Decimal

    from tallyloom.operators.audit import AVG, Metric, control_totals

    # Made-up amounts around half a cent.
    for cents in ([1, 0], [-1, 0], [0, 0, 1], [1, 1, 0], [None], [], [100, 101, 101], [-100, -101]):
        df = spark.createDataFrame([(None if c is None else Decimal(c) / 100,) for c in cents], "amount decimal(18,2)")
        known = [Decimal(c) / 100 for c in cents if c is not None]
        expected = (sum(known) / len(known)).quantize(Decimal("0.01"), ROUND_HALF_UP) if known else 0
        assert control_totals(df, [Metric(AVG, "amount", "mean")], "t").first().value == expected
    # 0.00499999975 is below the half, though it is 0.005 at six places.
    many = spark.range(4_000_000).selectExpr("cast(if(id < 1999999, 0.01, 0) AS decimal(18,2)) AS amount")
    assert control_totals(many, [Metric(AVG, "amount", "mean")], "t").first().value == 0
