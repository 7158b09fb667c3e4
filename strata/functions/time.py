"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_clock(ts: Column) -> Column:
    """A TIMESTAMP as UTC wall-clock time (TIMESTAMP_NTZ)."""
    seconds = (F.unix_micros(ts) / F.lit(1000000).cast("decimal(7,0)")).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a TIMESTAMP."""
    return F.to_date(utc_wall_clock(ts))


def utc_instant(text: str) -> Column:
    """A literal instant from ``YYYY-MM-DD HH:MM:SS`` read as UTC."""
    return F.lit(datetime.fromisoformat(text).replace(tzinfo=timezone.utc))


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from one TIMESTAMP_NTZ to another."""
    between = end - start
    units = {"DAY": 86_400_000_000, "HOUR": 3_600_000_000, "MINUTE": 60_000_000, "SECOND": 1_000_000}
    return sum((F.extract(F.lit(u), between) * F.lit(n).cast("bigint") for u, n in units.items()), F.lit(0)).cast("bigint")
