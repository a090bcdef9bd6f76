"""Release-date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludex.functions.text import strip

# The three date layouts found in exports, tried in this order.
RELEASE_DATE_FORMATS = ("yyyy-MM-dd", "MMM d, yyyy", "d MMM, yyyy")

# Day number of 1970-01-01 when 0001-01-01 is day 1 (proleptic Gregorian).
ORDINAL_OF_EPOCH = 719163


def release_day(col: Column | str, trim: bool = False) -> Column:
    """Date of a release_date text in any of the accepted layouts, else null.

    Month names are English abbreviations in any case.  Unparseable text
    ('TBA', 'Coming soon', 'Q3 2025', '') gives null, never an error.
    """
    c = F.col(col) if isinstance(col, str) else col
    if trim:
        c = strip(c)
    return F.coalesce(*[F.try_to_date(c, fmt) for fmt in RELEASE_DATE_FORMATS])


def release_year(col: Column | str) -> Column:
    return F.year(release_day(col))


def day_ordinal(day: Column) -> Column:
    """Proleptic day number with 0001-01-01 = 1; null gives 0."""
    return F.coalesce(F.unix_date(day) + F.lit(ORDINAL_OF_EPOCH), F.lit(0)).cast("int")


def utc_month(time: Column | str) -> Column:
    """First day of the UTC month of a timestamp, whatever the session's time zone."""
    days = F.floor(F.unix_seconds(time) / 86400).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")


def utc_week(time: Column | str) -> Column:
    """Monday of the UTC week of a timestamp, whatever the session's time zone."""
    days = F.floor(F.unix_seconds(time) / 86400).cast("int")
    return F.trunc(F.date_from_unix_date(days), "week")
