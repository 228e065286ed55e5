"""UTC calendar arithmetic on timestamps, independent of the session time zone.

Spark's ``to_date`` and ``date_trunc`` follow ``spark.sql.session.timeZone``.
Reports in this library are defined on UTC days, weeks and months, so these
helpers work from epoch seconds, which do not depend on that setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts) -> Column:
    """Whole seconds since the epoch, truncating the fraction."""
    return F.unix_seconds(_col(ts))


def epoch_micros(ts) -> Column:
    return F.unix_micros(_col(ts))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / (SECONDS_PER_DAY * 1_000_000)).cast("int"))


def date_start(d) -> Column:
    """Timestamp of 00:00 UTC on date ``d``."""
    return F.timestamp_seconds(F.unix_date(_col(d)).cast("long") * SECONDS_PER_DAY)


def utc_trunc(ts, unit: str) -> Column:
    """Start of the UTC ``unit`` holding ``ts``: second, minute, hour, day, week (Monday) or month."""
    micros = F.unix_micros(_col(ts))
    fixed = {"second": 1, "minute": 60, "hour": 3600, "day": SECONDS_PER_DAY}
    if unit in fixed:
        step = fixed[unit] * 1_000_000
        return F.timestamp_micros(F.floor(micros / step) * step)
    day = utc_date(ts)
    if unit == "week":
        return date_start(F.date_sub(day, ((F.dayofweek(day) + 5) % 7).cast("int")))
    if unit == "month":
        return date_start(F.trunc(day, "month"))
    raise ValueError(f"unknown unit: {unit}")


def utc_window_start(ts, seconds: int) -> Column:
    """Start of the fixed-length window of ``seconds`` aligned to 00:00 UTC that holds ``ts``."""
    step = int(seconds) * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / step) * step)


def days_before(ts, days: float) -> Column:
    """The instant ``days`` times 24 hours before ``ts``; day intervals would follow clock changes of the session's zone."""
    return F.timestamp_micros(F.unix_micros(_col(ts)) - int(days * SECONDS_PER_DAY * 1_000_000))


def utc_hour(ts) -> Column:
    """Hour of day 0..23 in UTC."""
    return (F.floor(F.unix_micros(_col(ts)) / 3_600_000_000) % 24).cast("int")


def utc_iso_weekday(ts) -> Column:
    """ISO weekday in UTC: 1 for Monday through 7 for Sunday."""
    return ((F.dayofweek(utc_date(ts)) + 5) % 7 + 1).cast("int")


def seconds_between(later, earlier) -> Column:
    """Seconds from ``earlier`` to ``later`` with microsecond precision, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / 1_000_000.0
