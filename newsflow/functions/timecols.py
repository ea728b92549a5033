"""Time conversions that do not depend on the session time zone.

All stored times are ``timestamp_ntz`` in UTC. An epoch is Unix seconds; a slot is the
``yyyyMMddHHmmss`` text of a 15-minute start, found at the head of file names and record ids.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_SECONDS = 900
_UNIX_ZERO = "1970-01-01 00:00:00"


def unix_zero() -> Column:
    return F.lit(_UNIX_ZERO).cast("timestamp_ntz")


def slot_ts(text: Column) -> Column:
    """The first 14 characters of ``text`` as a UTC time, NULL when they are no 14 digits or no real time."""
    head = F.substring(text, 1, 14)
    return F.when(head.rlike("^[0-9]{14}$"), F.try_to_timestamp(head, F.lit("yyyyMMddHHmmss")).cast("timestamp_ntz"))


def epoch_seconds(ts: Column) -> Column:
    """Unix seconds of a ``timestamp_ntz`` read as UTC, rounded down."""
    return floor_seconds(F.timestamp_diff("MICROSECOND", unix_zero(), ts))


def from_epoch(seconds: Column) -> Column:
    """``timestamp_ntz`` of Unix seconds."""
    return F.timestamp_add("SECOND", seconds, unix_zero())


def floor_seconds(micros: Column) -> Column:
    """Whole seconds of a microsecond count, rounded down (also for negative counts)."""
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in whole seconds, rounded down."""
    return floor_seconds(F.timestamp_diff("MICROSECOND", start, end))
