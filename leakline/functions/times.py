"""Commit and arrival times are stored as UTC wall-clock values without a
zone.  These expressions read them the same way in any session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def utc(column: str) -> Column:
    """The moment that a stored UTC wall-clock value names."""
    return F.expr(f"timestamp_micros(timestampdiff(MICROSECOND, {_EPOCH}, {column}))")


def wall_clock(moment: dt.datetime) -> Column:
    """A UTC moment as a value that compares with stored ones."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def minute_number(column: str) -> Column:
    """Minutes since 1970 of a stored value; never decreases with it."""
    return F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, {column}) div 60000000")
