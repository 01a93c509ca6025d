"""Text cleaning expressions: white space, null markers, match keys and label normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Unicode white-space character (the characters Python's str.strip removes), written
# out so that the same class means the same thing in Java and RE2 regular expressions.
WHITE_SPACE_CLASS = (
    r"[\t\n\x{000B}\f\r\x{001C}-\x{001F} \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_STRIP_PATTERN = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"

NO_BREAK_SPACE = " "

# Textual null markers of the source system's extracts (the pandas defaults). A value is a
# marker only when it equals one exactly, case and surrounding spaces included.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Mis-decoded and typographic dashes that normalise to '-': the cp1252 readings of the
# UTF-8 en and em dash, the en dash, the em dash and the replacement character.
DASH_VARIANTS = ("â€“", "â€”", "–", "—", "�")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs and line breaks too)."""
    return F.regexp_replace(col_of(c), _STRIP_PATTERN, "")


def clean_value(c: str | Column) -> Column:
    """No-break spaces become spaces, then surrounding white space is removed."""
    return strip_ws(F.translate(col_of(c), NO_BREAK_SPACE, " "))


def is_blank(c: str | Column) -> Column:
    """True when NULL or empty after stripping white space."""
    return F.coalesce(strip_ws(c) == F.lit(""), F.lit(True))


def match_key(c: str | Column) -> Column:
    """Upper-case and keep only A-Z and 0-9; NULL gives ''. 'n.s.w.' matches 'NSW'."""
    return F.regexp_replace(F.upper(F.coalesce(col_of(c), F.lit(""))), "[^A-Z0-9]", "")


def normalize_label(c: str | Column) -> Column:
    """Repair dashes, trim, upper-case and collapse white-space runs to one space.

    Mis-decoded dashes are repaired before upper-casing, since upper-casing would change
    the lower-case mojibake that has to be found.
    """
    out = col_of(c)
    for dash in DASH_VARIANTS:
        out = F.replace(out, F.lit(dash), F.lit("-"))
    out = F.upper(strip_ws(out))
    return F.regexp_replace(out, f"{WHITE_SPACE_CLASS}+", " ")


def remove_chars(c: str | Column, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(col_of(c), chars, "")


def yes_flag(c: str | Column, accept=("Y", "YES")) -> Column:
    """True when the trimmed, upper-cased flag is one of ``accept``; NULL is False."""
    return F.coalesce(F.upper(strip_ws(c)).isin(list(accept)), F.lit(False))
