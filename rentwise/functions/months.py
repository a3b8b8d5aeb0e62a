"""UTC calendar months and the month-scoped state keys of the listing tracker.

Months are derived from the instant in UTC whatever the session time zone,
from the microseconds since the epoch. A state key is the zero-based month
number (0 for January), a hyphen and the listing id; splitting at the first
hyphen only recovers ids that contain hyphens themselves.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def month_number0(month: Column) -> Column:
    """Zero-based month number of a date: 0 for January, 11 for December."""
    return (F.month(month) - 1).cast("int")


def state_key(month: Column, id: Column) -> Column:
    """``<zero-based month>-<id>``."""
    return F.concat(month_number0(month).cast("string"), F.lit("-"), id)


def key_month0(key: Column) -> Column:
    """Month number before the first hyphen of a state key."""
    return F.substring_index(key, "-", 1).try_cast("int")


def key_id(key: Column) -> Column:
    """Listing id after the first hyphen of a state key, kept whole."""
    return F.when(F.instr(key, "-") > 0, F.substr(key, F.instr(key, "-") + 1))
