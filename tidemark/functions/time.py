"""Time buckets derived from epoch milliseconds.

A time is usable when it is a non-null ``ts_ms`` inside years 1 to 9999
(UTC). Day and hour buckets are pure integer arithmetic in UTC, so they do
not depend on the session time zone and never overflow; other zones go
through ``convert_timezone`` on a ``TIMESTAMP_NTZ``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 0001-01-01T00:00:00Z and 10000-01-01T00:00:00Z in epoch milliseconds.
MIN_TS_MS = -62135596800000
MAX_TS_MS = 253402300800000

DAY_MS = 86_400_000
HOUR_MS = 3_600_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable_time(ts: Column | str = "ts_ms") -> Column:
    """True when ``ts`` is a non-null epoch-ms value inside years 1 to 9999."""
    ts = _col(ts)
    return ts.isNotNull() & (ts >= F.lit(MIN_TS_MS)) & (ts < F.lit(MAX_TS_MS))


def floor_div(a: Column, b: int) -> Column:
    """Integer floor division of a BIGINT column by a positive constant."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def epoch_day(ts: Column | str = "ts_ms") -> Column:
    """Days since 1970-01-01 (UTC) as BIGINT; null when the time is unusable."""
    ts = _col(ts)
    return F.when(usable_time(ts), floor_div(ts, DAY_MS))


def utc_day(ts: Column | str = "ts_ms") -> Column:
    """UTC calendar date of ``ts``; null when the time is unusable."""
    ts = _col(ts)
    return F.when(usable_time(ts), F.date_from_unix_date(floor_div(ts, DAY_MS).cast("int")))


def utc_hour(ts: Column | str = "ts_ms") -> Column:
    """UTC hour of day (0-23) of ``ts``; null when the time is unusable."""
    ts = _col(ts)
    return F.when(usable_time(ts), (F.pmod(ts, F.lit(DAY_MS)) / F.lit(HOUR_MS)).cast("int"))


def day_start_ms(day: Column | str) -> Column:
    """Epoch milliseconds of 00:00 UTC on a DATE column."""
    return F.unix_date(_col(day)).cast("long") * F.lit(DAY_MS)


def local_timestamp(ts: Column | str, tz: str) -> Column:
    """Wall-clock ``TIMESTAMP_NTZ`` of ``ts`` in zone ``tz`` (IANA rules, DST included)."""
    ts = _col(ts)
    ntz = F.timestamp_add("MILLISECOND", ts, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.when(usable_time(ts), F.convert_timezone(F.lit("UTC"), F.lit(tz), ntz))


def is_utc(tz: str) -> bool:
    return tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC", "ETC/GMT", "+00:00")


def day_in_zone(ts: Column | str, tz: str = "UTC") -> Column:
    """Calendar date of ``ts`` in ``tz``; integer arithmetic for UTC."""
    if is_utc(tz):
        return utc_day(ts)
    return local_timestamp(ts, tz).cast("date")


def hour_in_zone(ts: Column | str, tz: str = "UTC") -> Column:
    """Hour of day of ``ts`` in ``tz``; a repeated DST hour falls in one bucket."""
    if is_utc(tz):
        return utc_hour(ts)
    return F.hour(local_timestamp(ts, tz))


def local_ms(ts: Column | str, tz: str) -> Column:
    """Wall-clock time of ``ts`` in ``tz``, as the epoch milliseconds at which UTC clocks show it.

    UTC day and hour buckets of the result are the local ones of ``ts``. Null when the time is unusable.
    """
    local = local_timestamp(ts, tz)
    seconds = F.hour(local) * F.lit(3600) + F.minute(local) * F.lit(60) + F.second(local)
    return day_start_ms(local.cast("date")) + seconds * F.lit(1000) + F.pmod(_col(ts), F.lit(1000))


def ts_range_for_days(ts: Column | str, first_day, last_day) -> Column:
    """Predicate on raw ``ts_ms`` selecting UTC days ``first_day..last_day``.

    Expressed on the stored column so the Parquet reader can skip row groups;
    ``first_day``/``last_day`` are ``datetime.date`` values.
    """
    import datetime as _dt

    epoch = _dt.date(1970, 1, 1)
    lo = (first_day - epoch).days * DAY_MS
    hi = ((last_day - epoch).days + 1) * DAY_MS
    ts = _col(ts)
    return (ts >= F.lit(lo)) & (ts < F.lit(hi))
