"""ERP date and time codecs and calendar helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_DATE = "00000000"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_date(c: Column | str, zero_as: dt.date | None = None) -> Column:
    """``yyyyMMdd`` text to a date.

    The ERP zero sentinel ``00000000`` gives ``zero_as`` (null by default);
    any other string that is not a valid date gives null instead of failing.
    """
    c = _col(c)
    parsed = F.try_to_date(c.cast("string"), "yyyyMMdd")
    return F.when(c == F.lit(ZERO_DATE), F.lit(zero_as).cast("date")).otherwise(parsed)


def decode_inverted_date(c: Column | str) -> Column:
    """A validity date stored as ``99999999 - yyyyMMdd`` (rate tables)."""
    number = F.lit(99999999) - _col(c).try_cast("int")
    return F.try_to_date(F.lpad(number.cast("string"), 8, "0"), "yyyyMMdd")


def decode_time(c: Column | str) -> Column:
    """``HHmmss`` text to ``HH:mm:ss``; null stays null (``concat`` propagates it)."""
    c = _col(c)
    return F.concat(F.substring(c, 1, 2), F.lit(":"), F.substring(c, 3, 2), F.lit(":"),
                    F.substring(c, 5, 2))


def shift_clock(ts: Column | str, hours: int = 5, keep_day: bool = True) -> Column:
    """Move a timestamp ``hours`` back.

    With ``keep_day`` the gateway's reporting convention applies: when the
    shift crosses midnight one day is added back, so the result keeps the
    original calendar day (02:00 on 10 January becomes 21:00 on 10 January).
    """
    ts = _col(ts)
    shifted = F.timestamp_add("HOUR", F.lit(-hours), ts)
    if not keep_day:
        return shifted
    return F.when(F.dayofmonth(shifted) != F.dayofmonth(ts),
                  F.timestamp_add("DAY", F.lit(1), shifted)).otherwise(shifted)


def clock_time(ts: Column | str) -> Column:
    """Time of day as ``HH:mm:ss`` text."""
    return F.date_format(_col(ts), "HH:mm:ss")


def month_start(d: Column | str) -> Column:
    return F.trunc(_col(d), "month")


def month_from_parts(year: Column | str, month: Column | str) -> Column:
    return F.make_date(_col(year), _col(month), F.lit(1))


def days_of_month(start: Column) -> Column:
    """Array of every day from ``start``'s month start to that month's end."""
    first = F.trunc(start, "month")
    return F.sequence(first, F.last_day(first), F.expr("INTERVAL 1 DAY"))
