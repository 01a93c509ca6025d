"""Delivered extract files: routing by file name, encoding detection, records and headers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import NULL_TOKENS, clean_value, strip_ws
from ..session import reliable_checkpoint
from .csv_records import OK, QUOTING, RECORD_SCHEMA, records_of_sections
from .splitting import CHUNK_BYTES, chunk_records, split_contents

# Extract keywords that have a staging table.
KNOWN_KEYWORDS = ("NOTES_EXTRACT", "PAYMENTS", "TREATMENT")

_BOM = bytearray(b"\xef\xbb\xbf")


def route_files(files: DataFrame, keywords=KNOWN_KEYWORDS) -> DataFrame:
    """Source db, tenant, keyword and shard from '<db>_<tenant>_[<tag>_]RC_<KEYWORD>[_<nnnn>].<ext>'."""
    base = F.regexp_replace("file_name", r"\.[^.]*$", "")
    pieces = F.split(base, "_", -1)
    rc = F.array_position(pieces, "RC")
    after = F.slice(pieces, F.greatest(rc + 1, F.lit(1)), F.greatest(F.size(pieces) - rc, F.lit(1)))
    shard_at = F.array_position(F.transform(after, lambda x: x.rlike("^[0-9]{4}$")), True)
    kw_items = F.when(shard_at > 0, F.slice(after, 1, F.greatest(shard_at - 1, F.lit(0)))).otherwise(after)
    routable = (rc > 0) & (F.size(pieces) >= 2)
    keyword = F.when(routable, F.upper(F.array_join(kw_items, "_")))
    shard = F.when(routable, F.when(shard_at > 0, F.get(after, (shard_at - 1).cast("int")).cast("int"))
                   .otherwise(F.lit(0)))
    return files.withColumns({
        "db": F.get(pieces, 0),
        "tenant_code": F.when(routable, F.get(pieces, 1)),
        "keyword": keyword,
        "shard": shard.cast("int"),
        "known": F.coalesce(keyword.isin(list(keywords)), F.lit(False)),
    })


def with_encoding(files: DataFrame) -> DataFrame:
    """Encoding per file: BOM gives utf-8-sig, valid UTF-8 gives utf-8, anything else cp1252."""
    as_text = F.col("content").cast("string")
    has_bom = F.coalesce(F.substring("content", 1, 3) == F.lit(_BOM), F.lit(False))
    valid = F.is_valid_utf8(as_text)
    encoding = F.when(has_bom, "utf-8-sig").when(valid, "utf-8").otherwise("cp1252")
    n_bytes = F.octet_length("content").cast("bigint")
    chars = (F.when(has_bom, F.length(as_text) - 1).when(valid, F.length(as_text)).otherwise(n_bytes))
    return files.withColumns({"encoding": encoding, "has_bom": has_bom, "n_bytes": n_bytes,
                              "decoded_chars": chars.cast("bigint")})


def file_records(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Every record of every file: (file_id, record_no, line_no, fields, n_fields, raw_line, status).

    Record 0 is the header. Lines from a quoting fault on are records of status 'quoting'. Files are
    spread over tasks by file id, and those above ``chunk_bytes`` over several tasks each. The records
    are checkpointed to the shared folder because headers, data, quarantine and counts all read them.
    """
    encoded = with_encoding(files).select("file_id", "encoding", "content")
    large = F.coalesce(F.octet_length("content") > chunk_bytes, F.lit(False))
    whole = encoded.filter(~large).repartition("file_id").select(
        "*", F.lit(0).alias("chunk"), F.lit(1).alias("line_no"), F.lit(False).alias("faulty"))
    records = reliable_checkpoint(whole.mapInPandas(records_of_sections, f"{RECORD_SCHEMA}, chunk bigint").drop("chunk"))
    if files.filter(large).isEmpty():
        return records
    return records.unionByName(chunk_records(split_contents(encoded.filter(large), chunk_bytes)))


def trimmed_fields(fields: str | Column) -> Column:
    return F.transform(F.col(fields) if isinstance(fields, str) else fields, lambda x: F.trim(x))


def header_records(records: DataFrame) -> DataFrame:
    """The header of each file (record 0, when it parsed)."""
    return records.filter((F.col("record_no") == 0) & (F.col("status") == OK)).select(
        "file_id", F.col("fields").alias("header"), F.col("n_fields").alias("n_header_fields"))


def data_records(records: DataFrame) -> DataFrame:
    """Records after the header with a flag for repeats of the header."""
    headers = header_records(records)
    data = records.filter(F.col("record_no") > 0).join(headers, "file_id", "left")
    repeated = ((F.col("status") == OK) & (F.col("n_fields") == F.col("n_header_fields"))
                & (trimmed_fields("fields") == trimmed_fields("header")))
    return data.withColumn("is_repeated_header", F.coalesce(repeated, F.lit(False)))


def bad_records(records: DataFrame) -> DataFrame:
    """Quarantine: records whose field count differs from the header's, and quoting-fault lines."""
    data = data_records(records).filter(~F.col("is_repeated_header"))
    bad = data.filter((F.col("status") == QUOTING) | (F.col("n_fields") != F.col("n_header_fields")))
    # A fault in the header makes its own line bad too.
    header = records.filter((F.col("record_no") == 0) & (F.col("status") == QUOTING))
    return bad.unionByName(header, allowMissingColumns=True).select(
        "file_id", F.col("line_no").cast("int"),
        F.when(F.col("status") == QUOTING, "quoting").otherwise("field_count").alias("reason"),
        F.when(F.col("status") == OK, F.col("n_fields")).cast("int").alias("n_fields"), "raw_line")


def good_records(records: DataFrame) -> DataFrame:
    """Data records that load: not repeated headers, parsed, with the header's field count."""
    data = data_records(records).filter(~F.col("is_repeated_header"))
    return data.filter((F.col("status") == OK) & (F.col("n_fields") == F.col("n_header_fields")))


def clean_field(c: Column) -> Column:
    """No-break spaces to spaces, strip white space, textual null markers to NULL."""
    v = clean_value(c)
    return F.when(v.isin(list(NULL_TOKENS)), F.lit(None).cast("string")).otherwise(v)


def header_key(c: Column) -> Column:
    return F.lower(strip_ws(c))


def pick_columns(records: DataFrame, names: list[str]) -> DataFrame:
    """Cleaned text of each wanted column by lower-cased trimmed header name; missing ones NULL."""
    keys = F.transform("header", header_key)
    picked = {}
    for name in names:
        pos = F.array_position(keys, name)
        picked[f"raw_{name}"] = F.when(pos > 0, clean_field(F.get(F.col("fields"), (pos - 1).cast("int"))))
    return records.withColumns(picked)
