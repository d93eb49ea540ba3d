"""Date rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierflow.functions._util import as_col


def int_to_date(c: Column | str) -> Column:
    """A ``yyyyMMdd`` integer as a date.

    NULL, 0, anything that is not exactly eight digits, and impossible calendar dates
    (``20130230``) give NULL; valid dates outside any plausible range stay.

    Computed with integer arithmetic: the first of the month plus ``day - 1`` days is the
    date when it stays in that month. This is about three times faster than formatting the
    number and parsing the text.
    """
    c = as_col(c)
    year = F.call_function("div", c, F.lit(10_000)).cast("int")
    month = (F.call_function("div", c, F.lit(100)) % 100).cast("int")
    day = (c % 100).cast("int")
    in_range = (c >= 10_000_000) & (c <= 99_999_999) & month.between(1, 12) & day.between(1, 31)
    candidate = F.date_add(F.make_date(year, month, F.lit(1)), day - 1)
    return F.when(in_range, F.when(F.month(candidate) == month, candidate))


def plausible_int_date(c: Column | str, lo: int = 19000101, hi: int = 20500101) -> Column:
    """True for a raw ``yyyyMMdd`` integer that is positive, eight digits long and within ``[lo, hi]``.

    Calendar validity is not judged. NULL gives NULL.
    """
    c = as_col(c)
    return (c >= 10_000_000) & (c <= 99_999_999) & (c >= lo) & (c <= hi)


def date_part(c: Column | str) -> Column:
    """Drop the time of day."""
    return as_col(c).cast("date")


def null_after(c: Column | str, as_of: dt.date) -> Column:
    """NULL for a date after ``as_of``; earlier dates, however old, stay."""
    c = as_col(c)
    return F.when(c <= F.lit(as_of), c)


def whole_years_between(start: Column | str, end: Column | str) -> Column:
    """Completed years from ``start`` to ``end`` (an age): the year difference, less one
    when the anniversary has not been reached yet."""
    start, end = as_col(start), as_col(end)
    years = F.year(end) - F.year(start)
    before_anniversary = (F.month(end) < F.month(start)) | (
        (F.month(end) == F.month(start)) & (F.dayofmonth(end) < F.dayofmonth(start))
    )
    return years - F.when(before_anniversary, 1).otherwise(0)
