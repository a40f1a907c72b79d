"""Time expressions.

Cut-offs derived from ``as_of`` are constants, computed once here and folded
into the plan as literals.  Per-row dates and hours use epoch arithmetic, so a
UTC day is the same whatever the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from winback.model import parse_as_of

_DAY_SECONDS = 86_400


def ts_lit(value: dt.datetime | str) -> Column:
    """A UTC instant as a TIMESTAMP literal."""
    value = parse_as_of(value) if isinstance(value, str) else value
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S") + "+00:00").cast("timestamp")


def as_of_lit(as_of) -> Column:
    """``as_of`` cut to the second."""
    return ts_lit(parse_as_of(as_of))


def day_cutoff(as_of, days: int) -> dt.datetime:
    """Midnight (UTC) of the date of ``as_of`` minus ``days`` days."""
    day = parse_as_of(as_of).date() - dt.timedelta(days=int(days))
    return dt.datetime.combine(day, dt.time())


def hour_cutoff(as_of, hours: int) -> dt.datetime:
    """``as_of`` minus ``hours`` hours."""
    return parse_as_of(as_of) - dt.timedelta(hours=int(hours))


def voucher_expiry(as_of, days: int) -> dt.datetime:
    """Midnight (UTC) of the date of ``as_of`` plus ``days`` days."""
    day = parse_as_of(as_of).date() + dt.timedelta(days=int(days))
    return dt.datetime.combine(day, dt.time())


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / _DAY_SECONDS).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of the day (0-23) of an instant in UTC."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(_DAY_SECONDS)) / 3600).cast("int")


def iso_weekday(day: Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return (F.pmod(F.dayofweek(day) + 5, F.lit(7)) + 1).cast("int")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor(micros / 1_000_000).cast("long")


def hours_between(later: Column, earlier: Column) -> Column:
    """Hours from ``earlier`` to ``later`` as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)
