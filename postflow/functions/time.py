"""Calendar parts of instants in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postflow.functions.columns import as_column

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_unix_day(col) -> Column:
    """Whole days since 1970-01-01 in UTC."""
    return F.floor(F.unix_micros(as_column(col)) / F.lit(_MICROS_PER_DAY)).cast("int")


def utc_date(col) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(utc_unix_day(col))


def utc_year(col) -> Column:
    return F.year(utc_date(col))


def utc_month_start(col) -> Column:
    """First day of the UTC calendar month."""
    return F.trunc(utc_date(col), "month")


def utc_month_label(col) -> Column:
    """UTC year and month as ``YYYY-MM``."""
    return F.date_format(utc_date(col), "yyyy-MM")


def utc_hour(col) -> Column:
    """UTC hour of the day, 0 to 23."""
    hours = F.floor(F.unix_micros(as_column(col)) / F.lit(_MICROS_PER_HOUR))
    return F.pmod(hours, F.lit(24)).cast("int")


def iso_weekday(col) -> Column:
    """ISO day of the week in UTC, 1 (Monday) to 7 (Sunday)."""
    return (F.pmod(utc_unix_day(col) + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")
