"""Event time from ISO-8601 text, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A date, optionally a T or space and a time with optional fraction, and an
# optional Z or +hh:mm / -hh:mm offset after the time.
ISO_8601 = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$"
_DATE_ONLY = r"^\d{4}-\d{2}-\d{2}$"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})$"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def event_time(text: Column) -> Column:
    """Parse ISO-8601 text into an instant; no offset means UTC.

    A date alone is midnight.  Anything else, including impossible dates such
    as Feb 30, is NULL.  The zone is written into the text before the cast so
    the session time zone never matters.
    """
    with_time = F.when(text.rlike(_DATE_ONLY), F.concat(text, F.lit("T00:00:00"))).otherwise(text)
    zoned = F.when(with_time.rlike(_HAS_ZONE), with_time).otherwise(F.concat(with_time, F.lit("Z")))
    return F.when(text.rlike(ISO_8601), zoned.try_cast(T.TimestampType()))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Hour of day (0-23) of an instant in UTC."""
    return F.pmod(F.floor(F.unix_micros(ts) / _MICROS_PER_HOUR), F.lit(24)).cast("int")


def period_start(day: Column, time_period: str) -> Column:
    """First day of the day, Monday-based week, or month holding ``day``."""
    if time_period == "daily":
        return day
    if time_period == "weekly":
        return F.trunc(day, "week")
    if time_period == "monthly":
        return F.trunc(day, "month")
    raise ValueError(f"unknown time_period {time_period!r}")


def previous_period_start(period: Column, time_period: str) -> Column:
    if time_period == "daily":
        return F.date_sub(period, 1)
    if time_period == "weekly":
        return F.date_sub(period, 7)
    if time_period == "monthly":
        return F.add_months(period, -1)
    raise ValueError(f"unknown time_period {time_period!r}")
