"""Calendar helpers that never depend on the session time zone.

Transactions are stamped as instants.  Their day and month are the UTC
calendar day and month, whatever ``spark.sql.session.timeZone`` says, so the
day is derived from the epoch microseconds with integer arithmetic instead of
``to_date`` (which reads the wall clock in the session zone).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC (``DateType``)."""
    micros = F.unix_micros(ts)
    # Floor division that stays exact for instants before 1970 as well.
    days = F.call_function("div", micros - F.pmod(micros, F.lit(_MICROS_PER_DAY)), F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def month_start(day: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(day, "month")


def month_end(day: Column) -> Column:
    """Last day of the month of a date (leap days respected)."""
    return F.last_day(day)


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of an instant."""
    return month_start(utc_date(ts))
