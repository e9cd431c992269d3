"""Zone-less time helpers.

Trace and control-table times carry no zone, so they are ``timestamp_ntz``
throughout and never pass through the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_lit(value: str | dt.datetime | None) -> Column:
    """A ``timestamp_ntz`` literal (or a typed NULL)."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less time, from its parts.

    Spark's own difference passes through the session's zone, where clock
    changes take hours away or add them.
    """
    minutes = (F.unix_date(ts.cast("date")).cast("long") * 24 + F.hour(ts)) * 60 + F.minute(ts)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def micros_between(start: Column, end: Column) -> Column:
    return epoch_micros(end) - epoch_micros(start)


def second_boundaries(start: Column, end: Column) -> Column:
    """Whole-second boundaries crossed from ``start`` to ``end``.

    Both times are truncated to seconds before subtracting, so 00:00:00.9 to
    01:00:00.1 counts 3600 where a plain difference gives 3599.
    """
    return F.floor(epoch_micros(end) / 1_000_000) - F.floor(epoch_micros(start) / 1_000_000)


def minus_minutes(ts: Column, minutes: int) -> Column:
    return ts - F.expr(f"INTERVAL {int(minutes)} MINUTES")
