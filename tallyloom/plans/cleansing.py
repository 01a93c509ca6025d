"""Cleansing jobs over the account extract: null markers, widths, dates, labels and match keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_legacy_datetime
from ..functions.text import NULL_TOKENS, clean_value, match_key, normalize_label, strip_ws
from ..operators.reshape import unpivot_columns
from ..sources.tables import Tables
from . import sql_parts as q

# Target widths (characters) of account text columns.
ACCOUNT_TEXT_WIDTHS = {"account_no": 20, "operator": 50, "reason_closed": 50, "cause_description": 255}

CODE_COLUMNS = ("ma_status", "worktype", "reason_closed")


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]


def null_token_counts(df: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Per string column: rows, values already NULL, values equal to a null marker, and their sum.

    One aggregate over the table computes every column's counts in a single scan.
    """
    cols = string_columns(df)
    aggs = []
    for c in cols:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
                 F.count_if(F.col(c).isin(list(tokens))).alias(f"{c}__tok")]
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__null").alias("n_null_before"),
                        F.col(f"{c}__tok").alias("n_tokens")) for c in cols]
    out = wide.select(F.col("__rows").alias("n_rows"), F.inline(F.array(*entries)))
    return out.select("column_name", "n_rows", "n_null_before", "n_tokens",
                      (F.col("n_null_before") + F.col("n_tokens")).alias("n_null_after"))


def null_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the extract's textual null markers become real NULLs, per account text column."""
    return null_token_counts(Tables(spark, source_dir).debt_accounts)


def clean_to_widths(df: DataFrame, key: str, widths: dict[str, int]) -> DataFrame:
    """No-break spaces to spaces, strip, cut to width; count the values that were cut."""
    cleaned = {c: clean_value(c) for c in widths}
    cut = sum((F.coalesce(F.length(cleaned[c]) > w, F.lit(False)).cast("int") for c, w in widths.items()), F.lit(0))
    return df.select(key, *[F.substring(cleaned[c], 1, w).alias(c) for c, w in widths.items()],
                     cut.cast("int").alias("n_truncated"))


def clean_text_widths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account text cleaned to the target widths, with the number of cut values per row."""
    return clean_to_widths(Tables(spark, source_dir).debt_accounts, "full_debt_code", ACCOUNT_TEXT_WIDTHS)


def coerce_close_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The close date text as a timestamp, flagging non-blank texts that are not dates."""
    acc = Tables(spark, source_dir).debt_accounts.filter(F.col("closed").isNotNull())
    ts = parse_legacy_datetime("closed")
    return acc.select("full_debt_code", F.col("closed").alias("closed_text"), ts.alias("closed_ts"),
                      (ts.isNull() & (strip_ws("closed") != "")).alias("failed"))


def _code_values(t: Tables) -> DataFrame:
    acc = unpivot_columns(t.debt_accounts, [], list(CODE_COLUMNS), "column", "raw_value")
    acc = acc.select(F.concat(F.lit("debt_accounts."), F.col("column")).alias("source"), "raw_value")
    labels = t.code_lookups.select(F.lit("code_lookups.label").alias("source"), F.col("label").alias("raw_value"))
    return acc.unionByName(labels)


def normalize_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct code or label with its normalised spelling."""
    values = _code_values(Tables(spark, source_dir)).filter(F.col("raw_value").isNotNull()).distinct()
    return values.withColumn("normalized", normalize_label("raw_value"))


def match_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account code value (NULL included) with its match key and row count."""
    t = Tables(spark, source_dir)
    acc = unpivot_columns(t.debt_accounts, [], list(CODE_COLUMNS), "column", "raw_value")
    counts = acc.groupBy(F.concat(F.lit("debt_accounts."), F.col("column")).alias("source"), "raw_value").agg(
        F.count(F.lit(1)).alias("n_rows"))
    return counts.select("source", "raw_value", match_key("raw_value").alias("match_key"), "n_rows")


# --- cross-check SQL ------------------------------------------------------------------

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)

NULL_TOKENS_SQL = f"""
WITH src AS (
  SELECT coalesce(COLUMNS(* EXCLUDE (full_debt_code, short_debt_code, result_date, orig_debt, debit_amts, paid_amts,
                                     comm_amt, date_of_debt, recovery_start_date, last_pay_date)), chr(0) || 'null')
  FROM debt_accounts),
long AS (UNPIVOT src ON COLUMNS(*) INTO NAME column_name VALUE v)
SELECT column_name, (SELECT count(*) FROM debt_accounts) AS n_rows,
  count(*) FILTER (WHERE v = chr(0) || 'null') AS n_null_before, count(*) FILTER (WHERE v IN ({_TOKENS})) AS n_tokens,
  count(*) FILTER (WHERE v = chr(0) || 'null' OR v IN ({_TOKENS})) AS n_null_after
FROM long GROUP BY column_name
"""

_w = ACCOUNT_TEXT_WIDTHS
CLEAN_TEXT_WIDTHS_SQL = "SELECT full_debt_code, " + ", ".join(
    f"substr({q.clean_sql(c)}, 1, {w}) AS {c}" for c, w in _w.items()) + ", CAST(" + " + ".join(
    f"coalesce(CAST(length({q.clean_sql(c)}) > {w} AS INTEGER), 0)" for c, w in _w.items()) + \
    " AS INTEGER) AS n_truncated FROM debt_accounts"

COERCE_CLOSE_DATES_SQL = f"""
SELECT full_debt_code, closed AS closed_text, {q.legacy_datetime_sql('closed')} AS closed_ts,
  ({q.legacy_datetime_sql('closed')} IS NULL AND {q.strip_sql('closed')} <> '') AS failed
FROM debt_accounts WHERE closed IS NOT NULL
"""

NORMALIZE_LABELS_SQL = f"""
SELECT DISTINCT source, raw_value, {q.normalize_label_sql('raw_value')} AS normalized FROM (
  SELECT 'debt_accounts.ma_status' AS source, ma_status AS raw_value FROM debt_accounts
  UNION ALL SELECT 'debt_accounts.worktype', worktype FROM debt_accounts
  UNION ALL SELECT 'debt_accounts.reason_closed', reason_closed FROM debt_accounts
  UNION ALL SELECT 'code_lookups.label', label FROM code_lookups) WHERE raw_value IS NOT NULL
"""

MATCH_KEYS_SQL = f"""
SELECT source, raw_value, {q.match_key_sql('raw_value')} AS match_key, count(*) AS n_rows FROM (
  SELECT 'debt_accounts.ma_status' AS source, ma_status AS raw_value FROM debt_accounts
  UNION ALL SELECT 'debt_accounts.worktype', worktype FROM debt_accounts
  UNION ALL SELECT 'debt_accounts.reason_closed', reason_closed FROM debt_accounts) GROUP BY source, raw_value
"""
