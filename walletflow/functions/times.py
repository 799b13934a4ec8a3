"""Time conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_clock(instant: Column) -> Column:
    """A TIMESTAMP instant as the TIMESTAMP_NTZ wall clock it shows in UTC, exactly to the microsecond.

    Computed from microseconds since the epoch, so the session zone plays no part.
    """
    seconds = (F.unix_micros(instant).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def utc_date(instant: Column) -> Column:
    """The UTC calendar date of a TIMESTAMP instant."""
    return F.to_date(utc_wall_clock(instant))


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Seconds between two wall-clock times as an exact decimal, whatever the session's time zone."""
    return (end - start).cast("interval second").cast("decimal(18,6)")


def epoch_micros(moment: Column) -> Column:
    """Microseconds from 1970 to a wall-clock time, as a whole decimal."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (elapsed_seconds(epoch, moment) * 1_000_000).cast("decimal(18,0)")
