"""Reshaping operators: multivalue lists to rows, aligned lists, wide columns to long rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.lists import list_item, split_list
from ..functions.text import strip_ws


def explode_multivalue(df: DataFrame, column: str, item: str = "item", position: str = "position",
                       keep: Sequence[str] = ()) -> DataFrame:
    """One row per trimmed, non-empty token of a pipe-delimited list, with its 0-based position."""
    out = df.select(*keep, F.posexplode(split_list(column)).alias(position, "__raw"))
    return out.withColumn(item, strip_ws("__raw")).filter(F.col(item) != "").drop("__raw")


def explode_aligned(df: DataFrame, driver: str, siblings: Sequence[str], keep: Sequence[str] = (),
                    position: str = "position") -> DataFrame:
    """Zip pipe-delimited lists by position; the driver list sets the length.

    A sibling that is NULL or too short gives NULL at that position; surplus sibling items
    are ignored. Items are raw (untrimmed), so callers decide on blanks after positions
    are fixed.
    """
    lists = df.select(*keep, split_list(driver).alias(driver),
                      *[F.coalesce(split_list(s), F.array().cast("array<string>")).alias(s) for s in siblings])
    # Each row carries its own items only, not whole lists.
    items = F.slice(F.arrays_zip(driver, *siblings), 1, F.size(driver))
    return lists.select(*keep, F.posexplode(items).alias(position, "__item")).select(*keep, position, "__item.*")


def unpivot_columns(df: DataFrame, ids: Sequence[str], columns: Sequence[str], name: str = "column_name",
                    value: str = "value") -> DataFrame:
    """Wide columns to (ids..., name, value) rows in one scan, NULL values kept."""
    entries = [F.struct(F.lit(c).alias(name), F.col(c).alias(value)) for c in columns]
    return df.select(*ids, F.inline(F.array(*entries)))


def unpivot_typed(df: DataFrame, ids: Sequence[str], spec: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Columns to attribute rows with typed slots; ``spec`` is (column, attribute, slot type).

    Slots are value_string, value_int, value_decimal and value_datetime; a row is kept only
    when its value is not NULL.
    """
    entries = []
    for column, attribute, kind in spec:
        c = F.col(column)
        entries.append(F.struct(
            F.lit(attribute).alias("attribute_name"),
            (c.cast("string") if kind == "string" else F.lit(None).cast("string")).alias("value_string"),
            (c.cast("bigint") if kind == "int" else F.lit(None).cast("bigint")).alias("value_int"),
            (c.cast("decimal(18,2)") if kind == "decimal" else F.lit(None).cast("decimal(18,2)")).alias("value_decimal"),
            (c.cast("timestamp_ntz") if kind == "datetime" else F.lit(None).cast("timestamp_ntz")).alias("value_datetime"),
        ))
    out = df.select(*ids, F.inline(F.array(*entries)))
    return out.filter(F.coalesce(F.col("value_string"), F.col("value_int").cast("string"),
                                 F.col("value_decimal").cast("string"),
                                 F.col("value_datetime").cast("string")).isNotNull())


def unpivot_repeating(df: DataFrame, ids: Sequence[str], groups: Sequence[Sequence[tuple[str, str]]],
                      position: str = "position") -> DataFrame:
    """Numbered column groups (group n = [(column, field), ...]) to rows with a 1-based position."""
    entries = [
        F.struct(F.lit(n).alias(position), *[F.col(c).alias(field) for c, field in group])
        for n, group in enumerate(groups, start=1)
    ]
    return df.select(*ids, F.inline(F.array(*entries)))


def address_parts(items: Column) -> dict[str, Column]:
    """Six-position address list: street (1 plus non-empty 2 and 3, CR LF), suburb, state, postcode."""
    def item(i: int) -> Column:
        return F.coalesce(strip_ws(list_item(items, F.lit(i))), F.lit(""))

    street = F.concat_ws("\r\n", item(0), F.when(item(1) != "", item(1)), F.when(item(2) != "", item(2)))
    return {"street": street, "suburb": item(3), "state": item(4), "postcode": item(5)}
