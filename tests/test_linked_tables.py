"""Incidents, complaints and letters written as linked tables, with values worked out by hand."""

import datetime as dt
from types import SimpleNamespace

import pytest

from tallyloom.plans import complaints, incidents, messages
from tallyloom.session import fresh_path

DAY = dt.datetime(2020, 1, 1)
INSURANCE = ("incident_date", "incident_description", "incident_place", "incident_suburb", "incident_state", "incident_postcode",
             "insured_property_policy_no", "insured_property_registration", "insured_property_description", "insurer_claim_no",
             "insured_surname", "insurer_code", "insurer_name_on_document")


@pytest.fixture(scope="module")
def source(spark):
    """Accounts 10 and 20 migrate as 1 and 2; all names and numbers are made up for the test."""
    lookups = [("incident_type", 1, "Property", None), ("incident_type", 2, "Theft", None), ("relationship", 5, "Witness", ["WIT"]),
               ("relationship", 6, "Secondary Contact", None), ("state", 4, "SA", ["S.A."]), ("complainant", 1, "Unknown", None),
               ("complainant", 2, "Customer", ["CUST"]), ("complaint_status", 1, "Open", None), ("complaint_status", 2, "Closed", ["CLS"]),
               ("complaint_root", 7, "Billing", None), ("complaint_sub", 8, "Wrong amount", None), ("user", 9, "Default Contact", None)]
    policy = (DAY, " bike gone " + "x" * 600, "1 Main St", "Glen", "S.A.", "5000", "P1", " ", None, "C1", "Roe", None, "Safe Ltd")
    bare = (None, None, None, None, None, None, "P2", None, None, " ", " ", None, None)
    return SimpleNamespace(
        accounts=spark.createDataFrame([(10, 1), (20, 2)], "full_debt_code long, account_id long"),
        code_lookups=spark.createDataFrame(
            [(d, i, label, 7 if d == "complaint_sub" else None, 1, a, None) for d, i, label, a in lookups],
            "domain string, lookup_id int, label string, parent_id int, status_id int, aliases array<string>, description string"),
        debt_accounts=spark.createDataFrame([(10, "theft of bike"), (20, None), (30, "fire")], "full_debt_code long, cause_description string"),
        account_details=spark.createDataFrame(
            [(10, policy), (20, bare), (30, policy)], f"full_debt_code long, insurance struct<{', '.join(
                f'{c}: {"timestamp_ntz" if c == "incident_date" else "string"}' for c in INSURANCE)}>"),
        related_parties=spark.createDataFrame(
            [(10, "Z1", "Ann", " ", "wit", None), (10, "Z2", None, "Lee", "??", " saw it "), (10, "Z3", "Bo", "Ray", "??", " "), (30, "Z4", "Cy", "Ng", "WIT", "x")],
            "extended_debt_code long, zid string, first_name string, last_name string, related_party_type_code string, witness_statement string"),
        debtors=spark.createDataFrame([("D1",), ("D1",)], "debtor_code string"),
        complaints=spark.createDataFrame(
            [(10, "A", "cust", " cls ", DAY, " high ", "BILLING", "wrong AMOUNT", " ", None, "odd", "x"), (20, "B", None, "open", None, None, *[None] * 6),
             (30, "C", "cust", "open", DAY, None, "Billing", *[None] * 5)],
            "extended_debt_code long, zid string, cmp_source string, cmp_status string, cmp_status_date timestamp_ntz, cmp_impact string, "
            + ", ".join(f"cmp_{kind}_{n} string" for n in (1, 2, 3) for kind in ("issue", "sub_issue"))),
        catalogue=spark.createDataFrame([(1, ("L1", True)), (2, ("l1 ", True)), (3, ("L1", False)), (4, ("L2", False))],
                                        "entry_id long, document_templates struct<template_code: string, active: boolean>"),
        account_records=spark.createDataFrame(
            [(10, "H1", (" l1", None, "D1", None, None, DAY, DAY, None)), (10, "H2", ("L2", "E", "Z3", None, None, DAY, None, DAY)),
             (20, "H3", ("L1", "h", "D1", None, None, DAY, None, None)), (20, "H4", ("L1", "S", "nobody", None, "skipped", DAY, None, None))],
            "extended_debt_code long, zid string, document_history struct<document_code: string, doc_link_via: string, multi_letter_keys: string, "
            "operator_code: string, skip_reason: string, date_queued: timestamp_ntz, date_printed: timestamp_ntz, date_de_queued: timestamp_ntz>"))


def rows(table, *columns):
    return sorted(map(tuple, table.select(*columns).collect()), key=str)


def test_incidents_with_policy_claim_and_witnesses(spark, source):
    written = incidents.build_incidents(source, source.accounts, fresh_path(spark, "test"))
    assert rows(written["incidents"], "incident_id", "account_id", "incident_type_id", "street", "state_id", "is_active", "load_id") == [
        (1, 1, 2, "1 Main St", 4, True, 1), (2, 2, 1, None, None, True, 1)]
    assert [len(r[0]) for r in rows(written["incidents"].where("incident_id = 1"), "description")] == [500]
    assert rows(written["policies"], "incident_id", "insured_key", "policy_no", "registration") == [(1, "10*INS", "P1", None)]
    assert rows(written["claims"], "incident_id", "claim_no", "insurer_key") == [(1, "C1", "10*TPI")]
    assert rows(written["witnesses"], "incident_id", "witness_key", "witness_name", "remark") == [(1, "Z1", "Ann", None), (1, "Z2", "Lee", "saw it")]


def test_complaints_with_issues_and_history(spark, source):
    written = complaints.build_complaints(source, source.accounts, fresh_path(spark, "test"))
    assert rows(written["complaints"], "complaint_id", "zid", "complainant_id", "status_id", "is_closed", "closed_at", "impact", "root_id", "sub_id") == [
        (1, "A", 2, 2, True, DAY, "high", 7, 8), (2, "B", 1, 1, False, None, None, None, None)]
    assert rows(written["account_links"], "complaint_id", "account_id") == [(1, 1), (2, 2)]
    assert rows(written["issues"], "complaint_id", "position", "root_id", "sub_id") == [(1, 1, 7, 8), (1, 3, None, None)]
    assert rows(written["history"], "complaint_id", "status", "at") == [(1, "cls", DAY), (2, "open", None)]


def test_letters_with_recipient_and_document(spark, source):
    written = messages.build_letters(source, source.accounts, fresh_path(spark, "test"))
    assert rows(written["communications"], "communication_id", "zid", "is_active") == [(1, "H1", True), (2, "H2", False), (3, "H4", True)]
    assert rows(written["recipients"], "communication_id", "contact_kind", "contact_key") == [(1, "debtor", "D1"), (2, "related_party", "Z3")]
    assert rows(written["documents"], "communication_id", "template_code", "template_version_id", "operator_contact_id") == [(1, "L1", 2, 9), (3, "L1", 2, 9)]
    assert rows(written["value_groups"], "communication_id", "template_version_id") == [(1, 2), (3, 2)]
    assert rows(written["letters"], "communication_id", "date_printed", "skip_reason") == [(1, DAY, None), (3, None, "skipped")]
