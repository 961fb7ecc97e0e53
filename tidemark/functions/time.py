"""Time expressions that do not depend on the session time zone.

Buckets are computed on epoch microseconds, so a minute or an hour is the same
whole UTC interval whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000

_UNITS = {
    "second": 1,
    "minute": 60,
    "hour": 3600,
    "day": 86400,
}


def width_seconds(width: str) -> int:
    """Parse a width such as ``"1 minute"`` or ``"2 hours"`` into seconds."""
    m = re.fullmatch(r"\s*(\d+)\s*(second|minute|hour|day)s?\s*", width)
    if not m:
        raise ValueError(f"unsupported width {width!r}")
    return int(m.group(1)) * _UNITS[m.group(2)]


def bucket_start(ts: Column | str, width: str = "1 minute") -> Column:
    """Start of the whole UTC bucket of ``width`` holding ``ts``."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    w = F.lit(width_seconds(width) * MICROS)
    return F.timestamp_micros(us - F.pmod(us, w))


def shift(ts: Column | str, width: str = "1 minute", times: int = 1) -> Column:
    """``ts`` moved by ``times`` widths (exact, in microseconds)."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(us + F.lit(times * width_seconds(width) * MICROS))


def micros_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in whole microseconds (exact); null if either is null.

    Averages of durations are taken over these integers and scaled to seconds
    at the end, so sums are exact and the result does not depend on the order
    in which rows are added.
    """
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.unix_micros(a) - F.unix_micros(b)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in fractional seconds; null if either is null."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(float(MICROS))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of ``ts``."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(us / F.lit(86400 * MICROS)).cast("int"))


def ts_literal(value) -> Column:
    """A timestamp literal from a ``datetime`` (naive means UTC) or ISO string."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    us = int(round(value.timestamp() * MICROS))
    return F.timestamp_micros(F.lit(us))
