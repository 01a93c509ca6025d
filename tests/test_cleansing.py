import pytest

from tallyloom.plans import cleansing

from .compare import assert_same, duck

CASES = [
    (cleansing.null_tokens, cleansing.NULL_TOKENS_SQL),
    (cleansing.clean_text_widths, cleansing.CLEAN_TEXT_WIDTHS_SQL),
    (cleansing.coerce_close_dates, cleansing.COERCE_CLOSE_DATES_SQL),
    (cleansing.normalize_labels, cleansing.NORMALIZE_LABELS_SQL),
    (cleansing.match_keys, cleansing.MATCH_KEYS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_cross_check_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), duck(sf_dir), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_cross_check_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_close_date_forms(spark):
    from tallyloom.functions.dates import parse_legacy_datetime

    rows = spark.createDataFrame(
        [("3/4/2020",), ("31/12/9999",), ("31/02/2020",), ("00/00/0000",), (" 2021-07-16 06:02:46 ",),
         ("27/09/2023 20:20",), ("junk",), ("",)], "t string")
    got = [r[0] for r in rows.select(parse_legacy_datetime("t").cast("string")).collect()]
    assert got == ["2020-04-03 00:00:00", "9999-12-31 00:00:00", None, None, "2021-07-16 06:02:46",
                   "2023-09-27 20:20:00", None, None]


def test_truncation_example(spark):
    from tallyloom.plans.cleansing import clean_to_widths

    df = spark.createDataFrame([(1, "  abcdef\t")], "k int, v string")
    row = clean_to_widths(df, "k", {"v": 4}).first()
    assert (row["v"], row["n_truncated"]) == ("abcd", 1)
