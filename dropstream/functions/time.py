"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def truncate_utc(ts: Column, micros: int) -> Column:
    """Start of the epoch-aligned interval of ``micros`` holding ``ts``."""
    m = F.unix_micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(micros)))


def minute_start(ts: Column) -> Column:
    return truncate_utc(ts, MICROS_PER_MINUTE)


def hour_start(ts: Column) -> Column:
    return truncate_utc(ts, MICROS_PER_HOUR)


def add_micros(ts: Column, micros: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(micros))


def event_time(publish_time: Column, ingest_time: Column) -> Column:
    """Event time is the broker's publish time, or the receive time when it is missing."""
    return F.coalesce(publish_time, ingest_time)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, microseconds as the fraction."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
