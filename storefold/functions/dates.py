"""Calendar expressions."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def ts_literal(value: str | datetime) -> Column:
    """A wall-clock timestamp literal."""
    return F.lit(str(value)).cast("timestamp_ntz")


def date_literal(value: str | date) -> Column:
    return F.lit(str(value)).cast("date")


def day_of(ts: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_c(ts))


def month_of(ts: Column | str) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(_c(ts)), "month")


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Midnights crossed from ``start`` to ``end`` (calendar days between their dates)."""
    return F.datediff(F.to_date(_c(end)), F.to_date(_c(start)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (wall clock, truncated toward zero)."""
    return ((wall_micros(end) - wall_micros(start)) / 1_000_000).cast("long")


_EPOCH_DAY = "1970-01-01"


def wall_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock timestamp, independent of the session time zone."""
    t = _c(ts)
    days = F.datediff(F.to_date(t), F.lit(_EPOCH_DAY).cast("date")).cast("long")
    minutes = (days * 24 + F.hour(t)) * 60 + F.minute(t)
    seconds = F.date_part(F.lit("SECOND"), t)
    return minutes * 60_000_000 + (seconds * 1_000_000).cast("long")


def from_wall_micros(micros: Column | str) -> Column:
    """The wall-clock timestamp ``micros`` after 1970-01-01 00:00 (inverse of ``wall_micros``)."""
    us = _c(micros)
    day_us = 86_400_000_000
    days = F.floor(us / day_us).cast("int")
    rest = (us - days.cast("long") * day_us).cast("decimal(18,0)") / 1_000_000
    epoch = F.lit(f"{_EPOCH_DAY} 00:00:00").cast("timestamp_ntz")
    return F.when(us.isNotNull(), epoch + F.make_dt_interval(days, F.lit(0), F.lit(0), rest.cast("decimal(18,6)")))


def wall_hour(ts: Column | str) -> Column:
    """Hours from 1970-01-01 00:00 to the start of a timestamp's hour, independent of the session time zone."""
    t = _c(ts)
    return F.datediff(F.to_date(t), F.lit(_EPOCH_DAY).cast("date")).cast("long") * 24 + F.hour(t)
