"""Staging jobs: delivered CSV shards to typed staging tables, with quarantine and reconciliation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_legacy_datetime
from ..functions.numbers import parse_integer, parse_money
from ..functions.text import strip_ws
from ..sources import extracts as ex
from ..operators.codes import CodeBook
from ..sources.tables import Tables

TEXT, INTEGER, BIGINT, MONEY, DATETIME = "text", "int", "bigint", "money", "datetime"


@dataclass(frozen=True)
class StagingSpec:
    """One staging table: its extract keyword, typed columns and whether the shard is kept."""

    keyword: str
    table: str
    columns: tuple[tuple[str, str], ...]
    keep_shard: bool = False


NOTES = StagingSpec("NOTES_EXTRACT", "note_lines", (
    ("extended_debt_code", BIGINT), ("zid", TEXT), ("date_entered", DATETIME), ("operator", TEXT), ("text", TEXT),
), keep_shard=True)
PAYMENTS = StagingSpec("PAYMENTS", "payments", (
    ("debt_code", BIGINT), ("zid", BIGINT), ("transaction_no", TEXT), ("payment_code", TEXT),
    ("payment_method", TEXT), ("payment_operator", TEXT), ("date_time_entered", DATETIME),
    ("effective_date", DATETIME), ("payment_amount", MONEY), ("comm_amt", MONEY), ("rev_code", TEXT),
    ("z_ref", TEXT),
))
TREATMENTS = StagingSpec("TREATMENT", "treatments", (
    ("full_debt_code", BIGINT), ("zid", TEXT), ("treatment_date", DATETIME), ("treatment_step", INTEGER),
    ("treatment_type", TEXT), ("treatment_result_code", TEXT), ("treatment_result", TEXT),
    ("treatment_code", TEXT), ("treatment_description", TEXT),
))
SPECS = (NOTES, PAYMENTS, TREATMENTS)


def convert(raw: str, kind: str) -> F.Column:
    c = F.col(raw)
    if kind == BIGINT:
        return parse_integer(c, "bigint")
    if kind == INTEGER:
        return parse_integer(c, "int")
    if kind == MONEY:
        return parse_money(c)
    if kind == DATETIME:
        return parse_legacy_datetime(c)
    return c


def routed_files(files: DataFrame, lookups: DataFrame, keywords: Sequence[str] = ex.KNOWN_KEYWORDS) -> DataFrame:
    """Files with routing, encoding and whether the tenant is a registered entity."""
    book = CodeBook(lookups)
    tenants = book.small(book.domain("tenant").select(F.col("label").alias("__tenant")).distinct())
    routed = ex.route_files(files, keywords).join(tenants, F.col("tenant_code") == F.col("__tenant"), "left")
    return routed.withColumn("tenant_known", F.col("__tenant").isNotNull()).drop("__tenant")


def loadable_files(files: DataFrame, lookups: DataFrame, keyword: str | None = None) -> DataFrame:
    """Files of known keyword and registered tenant (optionally one keyword)."""
    keywords = ex.KNOWN_KEYWORDS if keyword is None else (keyword,)
    return routed_files(files, lookups, keywords).filter(F.col("known") & F.col("tenant_known"))


def staged_text(files: DataFrame, lookups: DataFrame, spec: StagingSpec) -> DataFrame:
    """Cleaned text of the spec's columns for every loadable record, before typing."""
    chosen = loadable_files(files, lookups, spec.keyword)
    records = ex.good_records(ex.file_records(chosen.select("file_id", "content")))
    picked = ex.pick_columns(records, [c for c, _ in spec.columns])
    meta = chosen.select("file_id", "tenant_code", "shard")
    return picked.join(meta, "file_id")


def typed_staging(text_rows: DataFrame, spec: StagingSpec) -> DataFrame:
    """Typed staging rows plus n_bad_values, the texts that failed conversion."""
    typed = {name: convert(f"raw_{name}", kind).alias(name) for name, kind in spec.columns}
    failures = [(F.col(f"raw_{n}").isNotNull() & convert(f"raw_{n}", k).isNull()).cast("int")
                for n, k in spec.columns if k != TEXT]
    bad = sum(failures[1:], failures[0]) if failures else F.lit(0)
    keep = ["file_id", "line_no", "tenant_code"] + (["shard"] if spec.keep_shard else [])
    return text_rows.select(*keep, *typed.values(), bad.cast("int").alias("n_bad_values"))


def stage(spark: SparkSession, source_dir: str, spec: StagingSpec) -> DataFrame:
    t = Tables(spark, source_dir)
    return typed_staging(staged_text(t.extract_files, t.code_lookups, spec), spec)


# --- jobs ---------------------------------------------------------------------------


def route_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source database, tenant, keyword and shard of each delivered file, and whether it is known."""
    files = Tables(spark, source_dir).extract_files.select("file_id", "file_name")
    return ex.route_files(files).select("file_id", "file_name", "db", "tenant_code", "keyword", "shard", "known")


def detect_encodings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each file's character encoding, BOM, size and decoded length."""
    files = Tables(spark, source_dir).extract_files.select("file_id", "content")
    return ex.with_encoding(files).select("file_id", "encoding", "has_bom", "n_bytes", "decoded_chars")


def drop_repeated_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per file: data records, repeats of the header among them, records kept, parse status."""
    records = ex.file_records(Tables(spark, source_dir).extract_files.select("file_id", "content"))
    data = ex.data_records(records)
    per_file = records.groupBy("file_id").agg(F.max((F.col("status") == ex.QUOTING).cast("int")).alias("__fault"))
    counted = data.filter(F.col("status") == ex.OK).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if("is_repeated_header").alias("n_repeated_headers"))
    has_header = records.filter(F.col("record_no") == 0).select("file_id")
    out = has_header.join(counted, "file_id", "left").join(per_file, "file_id", "left")
    out = out.select("file_id", F.coalesce("n_records", F.lit(0)).alias("n_records"),
                     F.coalesce("n_repeated_headers", F.lit(0)).alias("n_repeated_headers"),
                     (F.col("__fault") == 0).alias("parse_ok"))
    return out.select("file_id", "n_records", "n_repeated_headers",
                      (F.col("n_records") - F.col("n_repeated_headers")).alias("n_kept"), "parse_ok")


def quarantine_malformed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records that cannot be parsed against their header, with file and line number."""
    records = ex.file_records(Tables(spark, source_dir).extract_files.select("file_id", "content"))
    return ex.bad_records(records)


def union_shard_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether all shards of one tenant's extract share a column set, before a union by name."""
    t = Tables(spark, source_dir)
    routed = ex.route_files(t.extract_files.select("file_id", "file_name", "content")).filter(
        F.col("tenant_code").isNotNull())
    headers = ex.header_records(ex.file_records(routed.select("file_id", "content")))
    names = F.filter(F.transform("header", ex.header_key), lambda x: (x != "") & ~x.startswith("unnamed"))
    sets = headers.select("file_id", F.array_sort(F.array_distinct(names)).alias("cols"))
    files = routed.select("file_id", "tenant_code", "keyword").join(sets, "file_id", "left")
    per_set = files.filter(F.col("cols").isNotNull()).groupBy("tenant_code", "keyword", "cols").agg(
        F.count(F.lit(1)).alias("n"))
    best = per_set.groupBy("tenant_code", "keyword").agg(
        F.count(F.lit(1)).alias("n_header_sets"),
        F.min_by(F.array_join("cols", ","), F.struct((-F.col("n")).alias("n"), F.array_join("cols", ",").alias("s")))
        .alias("columns"))
    counts = files.groupBy("tenant_code", "keyword").agg(F.count(F.lit(1)).alias("n_files"))
    out = counts.join(best, ["tenant_code", "keyword"], "left")
    n_sets = F.coalesce("n_header_sets", F.lit(0)).cast("bigint")
    return out.select("tenant_code", "keyword", "n_files", n_sets.alias("n_header_sets"),
                      (n_sets == 1).alias("conforming"), "columns")


def stage_note_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Note shards of registered tenants as a typed note staging table."""
    return stage(spark, source_dir, NOTES).drop("n_bad_values")


def stage_payment_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment shards of registered tenants as a typed payment staging table, money as decimals."""
    return stage(spark, source_dir, PAYMENTS)


def stage_treatment_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Treatment shards of registered tenants as a typed treatment staging table."""
    return stage(spark, source_dir, TREATMENTS).drop("n_bad_values")


def conversion_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per tenant, extract and typed column: non-NULL texts and how many failed conversion."""
    t = Tables(spark, source_dir)
    parts = []
    for spec in SPECS:
        rows = staged_text(t.extract_files, t.code_lookups, spec)
        typed = [(n, k) for n, k in spec.columns if k != TEXT]
        entries = [F.struct(F.lit(n).alias("column_name"), F.col(f"raw_{n}").alias("text"),
                            convert(f"raw_{n}", k).isNull().alias("failed")) for n, k in typed]
        long = rows.select("tenant_code", F.lit(spec.keyword).alias("keyword"), F.inline(F.array(*entries)))
        parts.append(long.filter(F.col("text").isNotNull()))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    return long.groupBy("tenant_code", "keyword", "column_name").agg(
        F.count(F.lit(1)).alias("n_values"), F.count_if("failed").alias("n_failed"),
        F.min(F.when(F.col("failed"), F.col("text"))).alias("example"))


def reconcile_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per loadable file: records read, rows written to staging, rows quarantined, and ok."""
    t = Tables(spark, source_dir)
    chosen = loadable_files(t.extract_files, t.code_lookups)
    records = ex.file_records(chosen.select("file_id", "content"))
    data = ex.data_records(records)
    read = data.filter((F.col("status") == ex.OK) & ~F.col("is_repeated_header")).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_read"))
    quarantined = ex.bad_records(records).groupBy("file_id").agg(F.count(F.lit(1)).alias("n_quarantined"))
    written = ex.good_records(records).groupBy("file_id").agg(F.count(F.lit(1)).alias("n_written"))
    out = chosen.select("file_id", "keyword")
    for part in (read, written, quarantined):
        out = out.join(part, "file_id", "left")
    out = out.fillna(0, ["n_read", "n_written", "n_quarantined"])
    return out.select("file_id", "keyword", "n_read", "n_written", "n_quarantined",
                      (F.col("n_read") == F.col("n_written")).alias("ok"))


def validate_tenants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tenants found in file names, whether registered, with their file count and bytes."""
    t = Tables(spark, source_dir)
    routed = routed_files(t.extract_files.select("file_id", "file_name", F.octet_length("content").alias("__b")),
                          t.code_lookups)
    return routed.filter(F.col("tenant_code").isNotNull()).groupBy("tenant_code").agg(
        F.bool_and("tenant_known").alias("known"), F.count(F.lit(1)).alias("n_files"),
        F.sum("__b").cast("bigint").alias("n_bytes"))


def profile_row_width(spark: SparkSession, source_dir: str, limit: int = 8060, floor: int = 64,
                      cap: int = 24) -> DataFrame:
    """Per file: widest estimated staging row, its record number, rows over the limit."""
    records = ex.file_records(Tables(spark, source_dir).extract_files.select("file_id", "content"))
    data = records.filter((F.col("record_no") > 0) & (F.col("status") == ex.OK))
    filled = F.filter("fields", lambda x: strip_ws(x) != "")
    width = F.aggregate(filled, F.lit(floor), lambda acc, x: acc + F.least(F.length(x) * 2, F.lit(cap)))
    rows = data.select("file_id", "record_no", width.alias("width"), F.size(filled).alias("populated"))
    return rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max("width").cast("int").alias("worst"),
        F.min_by("record_no", F.struct((-F.col("width")).alias("w"), F.col("record_no").alias("r")))
        .cast("bigint").alias("worst_row"),
        F.count_if(F.col("width") > limit).alias("n_over"),
        F.max("populated").cast("int").alias("populated_max"))


def skipped_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered files that staging skips, with the reason: unroutable name, unknown keyword or tenant."""
    t = Tables(spark, source_dir)
    routed = routed_files(t.extract_files.select("file_id", "file_name"), t.code_lookups)
    reason = (F.when(F.col("tenant_code").isNull(), "unroutable_name")
              .when(~F.col("known"), "unknown_keyword")
              .when(~F.col("tenant_known"), "unknown_tenant"))
    return routed.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "file_id", "file_name", "tenant_code", "keyword", "reason")


def staging_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per tenant and extract: files, quoting faults and count mismatches; the load fails on either."""
    t = Tables(spark, source_dir)
    chosen = loadable_files(t.extract_files, t.code_lookups)
    records = ex.file_records(chosen.select("file_id", "content"))
    faults = records.filter(F.col("status") == ex.QUOTING).select("file_id").distinct().withColumn("__fault", F.lit(1))
    read = ex.data_records(records).filter((F.col("status") == ex.OK) & ~F.col("is_repeated_header")).groupBy(
        "file_id").agg(F.count(F.lit(1)).alias("__read"))
    written = ex.good_records(records).groupBy("file_id").agg(F.count(F.lit(1)).alias("__written"))
    files = (chosen.select("file_id", "tenant_code", "keyword").join(faults, "file_id", "left")
             .join(read, "file_id", "left").join(written, "file_id", "left").fillna(0, ["__fault", "__read", "__written"]))
    out = files.groupBy("tenant_code", "keyword").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("__fault").cast("bigint").alias("n_quoting_faults"),
        F.count_if(F.col("__read") != F.col("__written")).alias("n_mismatched_files"))
    return out.withColumn("failed", (F.col("n_quoting_faults") > 0) | (F.col("n_mismatched_files") > 0))
