"""Date and time parsing for text fields of the extracts."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of, strip_ws

# Accepted close-date forms, tried in order; each must match the whole trimmed text.
# Groups: year, month, day, hour, minute, second (missing parts are 0).
_ISO_DATETIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
_ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
_DMY_TIME = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})$"
_DMY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"


def _ts(y, mo, d, h, mi, s) -> Column:
    # Second 60 would roll into the next minute; the source never means that, so it fails.
    return F.when(
        s.cast("int") < 60,
        F.try_make_timestamp_ntz(
            y.cast("int"), mo.cast("int"), d.cast("int"), h.cast("int"), mi.cast("int"),
            s.cast("decimal(16,6)"),
        ),
    )


def _g(c: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(c, pattern, idx)


def parse_legacy_datetime(c: str | Column) -> Column:
    """Parse a free-text date: ISO with or without seconds-time, or day-first d/M/yyyy
    with an optional HH:mm. Impossible calendar dates and other text give NULL; years
    outside the usual range (9999) are kept."""
    t = strip_ws(c)
    zero = F.lit(0)
    return (
        F.when(t.rlike(_ISO_DATETIME), _ts(_g(t, _ISO_DATETIME, 1), _g(t, _ISO_DATETIME, 2),
                                            _g(t, _ISO_DATETIME, 3), _g(t, _ISO_DATETIME, 4),
                                            _g(t, _ISO_DATETIME, 5), _g(t, _ISO_DATETIME, 6)))
        .when(t.rlike(_ISO_DATE), _ts(_g(t, _ISO_DATE, 1), _g(t, _ISO_DATE, 2),
                                      _g(t, _ISO_DATE, 3), zero, zero, zero))
        .when(t.rlike(_DMY_TIME), _ts(_g(t, _DMY_TIME, 3), _g(t, _DMY_TIME, 2),
                                      _g(t, _DMY_TIME, 1), _g(t, _DMY_TIME, 4),
                                      _g(t, _DMY_TIME, 5), zero))
        .when(t.rlike(_DMY), _ts(_g(t, _DMY, 3), _g(t, _DMY, 2), _g(t, _DMY, 1),
                                 zero, zero, zero))
    )


def parse_iso_datetime(c: str | Column) -> Column:
    """Parse exactly 'yyyy-MM-dd HH:mm:ss' (after trimming); anything else is NULL."""
    t = strip_ws(c)
    p = _ISO_DATETIME
    return F.when(t.rlike(p), _ts(_g(t, p, 1), _g(t, p, 2), _g(t, p, 3), _g(t, p, 4),
                                  _g(t, p, 5), _g(t, p, 6)))


def parse_day_first_date(c: str | Column) -> Column:
    """Parse a day-first 'd/M/yyyy' date (one or two digit day and month) to a date."""
    t = strip_ws(c)
    p = _DMY
    return F.when(t.rlike(p), F.to_date(_ts(_g(t, p, 3), _g(t, p, 2), _g(t, p, 1),
                                            F.lit(0), F.lit(0), F.lit(0))))


def months_before(ts: dt.datetime, months: int) -> dt.datetime:
    """Calendar arithmetic: the same day and time ``months`` earlier, clamped to month end."""
    total = ts.year * 12 + (ts.month - 1) - months
    year, month0 = divmod(total, 12)
    last_day = calendar.monthrange(year, month0 + 1)[1]
    return ts.replace(year=year, month=month0 + 1, day=min(ts.day, last_day))


def format_stamp(c: str | Column) -> Column:
    """'dd/MM/yyyy HH:mm' as printed in history headers, whatever the session's zone; NULL stays NULL."""
    t = col_of(c)

    def digits(part: Column, n: int) -> Column:
        return F.lpad(part.cast("string"), n, "0")

    return F.concat(digits(F.dayofmonth(t), 2), F.lit("/"), digits(F.month(t), 2), F.lit("/"), digits(F.year(t), 4),
                    F.lit(" "), digits(F.hour(t), 2), F.lit(":"), digits(F.minute(t), 2))


def wall_clock(value: dt.datetime) -> Column:
    """A time without zone as a literal; the session's zone does not touch it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def since_epoch(c: str | Column) -> Column:
    """Time since 1970 as an interval, to sort times in either direction."""
    return col_of(c) - wall_clock(dt.datetime(1970, 1, 1))
