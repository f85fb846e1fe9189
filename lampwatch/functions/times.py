"""Arithmetic on naive times that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def naive_micros(time: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a naive time, by the clock it shows."""
    since = F.col(time) if isinstance(time, str) else time
    elapsed = since.cast("timestamp_ntz") - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (elapsed.cast("interval second").cast("decimal(20,6)") * 1_000_000).cast("long")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from one naive time to a later one."""
    return F.floor((naive_micros(end) - naive_micros(start)) / 1_000_000).cast("long")


def week_start(time: str | Column) -> Column:
    """The Monday of a naive time's week."""
    return F.date_sub(F.to_date(time), F.weekday(time))
