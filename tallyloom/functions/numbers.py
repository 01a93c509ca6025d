"""Strict numeric parsing of extract text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of, strip_ws

_INTEGER = r"^[+-]?[0-9]+(\.0+)?$"
_PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def parse_integer(c: str | Column, type_name: str = "bigint") -> Column:
    """An integer, optionally followed by '.0' zeros; anything else (or overflow) is NULL."""
    t = strip_ws(c)
    digits = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(t.rlike(_INTEGER), digits.try_cast(type_name))


def parse_money(c: str | Column) -> Column:
    """A plain decimal number (sign, digits, optional point and digits), rounded half up
    to 2 places. Currency signs, thousands or decimal commas and exponents give NULL."""
    t = strip_ws(c)
    wide = t.try_cast("decimal(38,18)")
    return F.when(t.rlike(_PLAIN_DECIMAL), wide.try_cast("decimal(18,2)"))


def digits_only_or_zero(c: str | Column) -> Column:
    """A piece made only of digits as a bigint; NULL, empty or anything else is 0."""
    cc = col_of(c)
    return F.coalesce(F.when(cc.rlike(r"^[0-9]+$"), cc.try_cast("bigint")), F.lit(0).cast("bigint"))


def money(c: str | Column) -> Column:
    return col_of(c).cast("decimal(18,2)")
