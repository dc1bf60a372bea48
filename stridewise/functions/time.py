"""Time conversions. None of them depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a wall-clock (NTZ) time read as UTC."""
    t = _col(ts)
    minutes = (F.datediff(t.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint") * 24 + F.hour(t)) * 60 + F.minute(t)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("bigint")


def event_millis(ts: str | Column) -> Column:
    """Epoch milliseconds of a wall-clock time read as UTC, rounded toward -infinity."""
    micros = epoch_micros(ts).cast("decimal(20,0)")
    return F.floor(micros / F.lit(1000)).cast("bigint")


def utc_day(ts: str | Column) -> Column:
    """Calendar date of a wall-clock time: its UTC day."""
    return _col(ts).cast("date")


def day_basic(day: str | Column) -> Column:
    """A date as basic ISO text, yyyyMMdd."""
    return F.date_format(_col(day), "yyyyMMdd")


def day_start(day: str | Column, plus_days: int = 0) -> Column:
    """Midnight (NTZ) at the start of a date, optionally shifted by whole days."""
    d = _col(day)
    if plus_days:
        d = F.date_add(d, plus_days)
    return d.cast("timestamp_ntz")


def noon_epoch_millis(day: str | Column, zone: str) -> Column:
    """Epoch milliseconds of 12:00 local time in a zone on a date.

    The offset is the one the zone has at that instant, so daylight saving is
    respected. make_timestamp interprets the fields in the given zone.
    """
    d = _col(day)
    local_noon = F.make_timestamp(
        F.year(d), F.month(d), F.dayofmonth(d), F.lit(12), F.lit(0), F.lit(0), F.lit(zone)
    )
    return F.unix_millis(local_noon)
