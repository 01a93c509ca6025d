import pytest

from tallyloom.plans import codes

from .compare import assert_same, duck

CASES = [
    (codes.build_code_map, codes.BUILD_CODE_MAP_SQL),
    (codes.map_account_status, codes.MAP_ACCOUNT_STATUS_SQL),
    (codes.map_payment_method, codes.MAP_PAYMENT_METHOD_SQL),
    (codes.map_arrangement_type, codes.MAP_ARRANGEMENT_TYPE_SQL),
    (codes.map_frequency, codes.MAP_FREQUENCY_SQL),
    (codes.map_relationship, codes.MAP_RELATIONSHIP_SQL),
    (codes.map_incident_type, codes.MAP_INCIDENT_TYPE_SQL),
    (codes.map_closure_reason, codes.MAP_CLOSURE_REASON_SQL),
    (codes.map_complainant, codes.MAP_COMPLAINANT_SQL),
    (codes.map_complaint_root, codes.MAP_COMPLAINT_ROOT_SQL),
    (codes.map_operator, codes.MAP_OPERATOR_SQL),
    (codes.map_state, codes.MAP_STATE_SQL),
    (codes.unmapped_codes, codes.UNMAPPED_CODES_SQL),
    (codes.rewrite_counts, codes.REWRITE_COUNTS_SQL),
    (codes.code_frequencies, codes.CODE_FREQUENCIES_SQL),
    (codes.top_unresolved_operators, codes.TOP_UNRESOLVED_OPERATORS_SQL),
    (codes.ambiguous_lookups, codes.AMBIGUOUS_LOOKUPS_SQL),
    (codes.check_label_widths, codes.CHECK_LABEL_WIDTHS_SQL),
    (codes.profile_charges, codes.PROFILE_CHARGES_SQL),
    (codes.map_cost_codes, codes.MAP_COST_CODES_SQL),
    (codes.unmapped_charges, codes.UNMAPPED_CHARGES_SQL),
    (codes.cost_code_set_diff, codes.COST_CODE_SET_DIFF_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_cross_check_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), duck(sf_dir), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_cross_check_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)
