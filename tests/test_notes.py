import datetime as dt

import pytest

from tallyloom.plans import accounts
from tallyloom.streaming.notes import current_entries, start_consolidation


def _example(spark, order):
    # made-up note lines for the test
    d1, d2 = dt.datetime(2024, 1, 2, 9, 0), dt.datetime(2024, 1, 3, 10, 30)
    rows = [(1, "9", d1, "AA", "called"), (1, "9*2", d1, "AA", "no"), (1, "9*10", d1, "AA", "answer"),
            (1, "10", d1, "AA", "will retry"), (1, "11", d1, "BB", "sms sent"), (1, "12", d2, "AA", "paid")]
    rows = [rows[i] for i in order]
    return spark.createDataFrame(rows, "extended_debt_code long, zid string, date_entered timestamp_ntz, "
                                       "operator string, text string")


def test_a_first_file_without_lines_is_a_batch_like_any_other(spark, tmp_path):
    schema = "extended_debt_code long, zid string, date_entered timestamp_ntz, operator string, text string"
    lines = spark.createDataFrame([(1, "7", dt.datetime(2024, 1, 2), "AG1", "called")], schema)
    source, state = str(tmp_path / "arriving"), str(tmp_path / "state")
    lines.limit(0).write.parquet(source)
    start_consolidation(spark, source, lines.schema, state).awaitTermination()
    assert current_entries(spark, state).isEmpty()
    lines.write.mode("append").parquet(source)
    start_consolidation(spark, source, lines.schema, state).awaitTermination()
    assert [(r.extended_debt_code, r.source_rows) for r in current_entries(spark, state).collect()] == [(1, 1)]
