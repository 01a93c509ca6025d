"""Hand-worked cases of rules that generated tables rarely reach."""

from tallyloom.operators.codes import CodeBook
from tallyloom.sources.csv_records import OK, QUOTING
from tallyloom.sources.extracts import bad_records


def test_a_user_without_status_comes_after_the_active_one(spark):
    rows = [("user", 1, "Ann", None), ("user", 2, "Ann", 1), ("user", 3, "Bob", 2), ("user", 4, "Bob", None)]
    lookups = spark.createDataFrame([(*r[:3], "", None, r[3], []) for r in rows],
                                    "domain string, lookup_id int, label string, description string, parent_id int, "
                                    "status_id int, aliases array<string>")
    found = {r.name_key: r.contact_id for r in CodeBook(lookups).user_contacts().collect()}
    assert found == {"ann": 2, "bob": 3}


def test_a_quoting_fault_in_the_header_keeps_its_line(spark):
    # Made-up broken records.
    rows = [(1, 0, 1, QUOTING, None, None, 'a,"b'), (1, 1, 2, QUOTING, None, None, "1,2"),
            (2, 0, 1, OK, ["a", "b"], 2, "a,b"), (2, 1, 2, OK, ["1"], 1, "1"), (2, 2, 3, OK, ["1", "2"], 2, "1,2")]
    records = spark.createDataFrame(rows, "file_id long, record_no int, line_no int, status string, fields array<string>, "
                                          "n_fields int, raw_line string")
    got = sorted((r.file_id, r.line_no, r.reason) for r in bad_records(records).collect())
    assert got == [(1, 1, "quoting"), (1, 2, "quoting"), (2, 2, "field_count")]
