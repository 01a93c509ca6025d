"""Conforming operators: column mapping to a schema, typing, load scoping and joined updates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DecimalType, DoubleType, IntegerType, LongType, ShortType, StructType,
                               TimestampNTZType)

from ..functions.dates import parse_legacy_datetime
from ..functions.numbers import parse_integer, parse_money
from ..functions.text import strip_ws


def conform_columns(df: DataFrame, mapping: dict[str, str], schema: StructType) -> tuple[DataFrame, list, list]:
    """Rename source columns (``mapping``: source name -> target name, matched case- and
    space-insensitively), add missing target columns as typed NULLs and drop the rest, in
    one ``select``. Returns the conformed frame, the missing and the dropped column names.
    """
    by_key = {c.strip().lower(): c for c in df.columns}
    wanted = {t.lower(): s.strip().lower() for s, t in mapping.items()}
    out, missing = [], []
    used = set()
    for field in schema.fields:
        src_key = wanted.get(field.name.lower(), field.name.lower())
        if src_key in by_key:
            out.append(F.col(f"`{by_key[src_key]}`").alias(field.name))
            used.add(by_key[src_key])
        else:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
            missing.append(field.name)
    dropped = [c for c in df.columns if c not in used]
    return df.select(*out), missing, dropped


def coerce_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast text columns to the schema's types; values that do not convert become NULL.

    Integers accept a trailing '.0'; money is a plain decimal rounded half up; booleans
    read 1/0, Y/N, true/false; timestamps use the legacy date forms.
    """
    def convert(field) -> Column:
        c = F.col(field.name)
        t = field.dataType
        if isinstance(t, (IntegerType, LongType, ShortType)):
            return parse_integer(c, t.simpleString())
        if isinstance(t, DecimalType):
            return parse_money(c).cast(t)
        if isinstance(t, DoubleType):
            return strip_ws(c).try_cast("double")
        if isinstance(t, BooleanType):
            v = F.upper(strip_ws(c))
            return F.when(v.isin("1", "Y", "YES", "TRUE"), True).when(v.isin("0", "N", "NO", "FALSE"), False)
        if isinstance(t, TimestampNTZType):
            return parse_legacy_datetime(c)
        return c.cast(t)
    return df.select(*[convert(f).alias(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def scope_to_load(df: DataFrame, load_id: int, active_only: bool = False, load_column: str = "load_id",
                  active_column: str = "is_active") -> DataFrame:
    """One load's rows (a partition filter when the table is partitioned by load)."""
    out = df.filter(F.col(load_column) == load_id)
    return out.filter(F.col(active_column)) if active_only else out


def update_from(target: DataFrame, source: DataFrame, keys: Sequence[str], sets: dict[str, str | Column]) -> DataFrame:
    """Joined update: every assignment reads the old row, so columns can swap.

    ``source`` must be unique on ``keys``; ``sets`` maps a target column to an expression
    over the source columns (prefixed ``src.``) and the old target columns.
    """
    src = source.select(*keys, *[F.col(c).alias(f"src_{c}") for c in source.columns if c not in keys],
                        F.lit(True).alias("__matched"))
    joined = target.join(src, list(keys), "left")
    matched = F.coalesce(F.col("__matched"), F.lit(False))
    new = {c: F.when(matched, F.expr(e.replace("src.", "src_")) if isinstance(e, str) else e).otherwise(F.col(c))
           for c, e in sets.items()}
    return joined.select(*[new.get(c, F.col(c)).alias(c) for c in target.columns])
