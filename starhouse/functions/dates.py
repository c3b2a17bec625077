"""Date conversions and date rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from starhouse.functions._col import ColumnOrName, as_col


def int_to_date(c: ColumnOrName) -> Column:
    """Date named by a ``yyyyMMdd`` integer; NULL for NULL, non-positive, short or impossible values.

    Computed with integer arithmetic instead of formatting and parsing text:
    the first of the month is built only for an 8-digit value with a month of
    1-12, and the day must fall within that month.
    """
    v = as_col(c)
    year = F.floor(v / 10000).cast("int")
    month = (F.floor(v / 100) % 100).cast("int")
    day = (v % 100).cast("int")
    first = F.when(v.between(10_000_000, 99_999_999) & month.between(1, 12), F.make_date(year, month, F.lit(1)))
    return F.when(day.between(1, 31) & (day <= F.dayofmonth(F.last_day(first))), F.date_add(first, day - 1))


def int_date_in_range(c: ColumnOrName, lo: int = 19000101, hi: int = 20500101) -> Column:
    """True where a raw integer date is present and within ``lo``..``hi`` inclusive."""
    return F.coalesce(as_col(c).between(lo, hi), F.lit(False))


def not_after(c: ColumnOrName, as_of: dt.datetime) -> Column:
    """The date itself, or NULL when it lies after the as-of date."""
    col = as_col(c)
    return F.when(col <= F.lit(as_of.date()), col)


def date_as_int(c: ColumnOrName) -> Column:
    """A date written back as its ``yyyyMMdd`` integer."""
    return F.date_format(as_col(c), "yyyyMMdd").cast("int")


def minus_one_day(c: ColumnOrName) -> Column:
    """Exactly one day earlier, keeping the time of day."""
    return as_col(c) - F.expr("INTERVAL 1 DAY")


def as_of_timestamp(as_of: dt.datetime) -> Column:
    """The run's as-of instant as a timestamp without time zone.

    Built from its text form, so neither the session time zone nor the time
    zone of the Python process can shift it.
    """
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
