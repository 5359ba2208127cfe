"""Column expressions: epochs, finiteness, floor division, UTC text, hashing.

Everything here is a composition of built-in Spark SQL functions, so it
stays inside whole-stage code generation and never calls Python per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS_US = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 604_800_000_000,
}

MICROS_PER_DAY = 86_400_000_000


def interval_micros(text: str | int) -> int:
    """Length of an interval such as ``'10 minutes'`` or ``'1 hour 30 seconds'``, in µs.

    An integer is taken as microseconds already.
    """
    if isinstance(text, int):
        return text
    total = 0
    parts = re.findall(r"(-?\d+(?:\.\d+)?)\s*([a-z]+?)s?\b", text.strip().lower())
    if not parts:
        raise ValueError(f"not an interval: {text!r}")
    for amount, unit in parts:
        unit = {"us": "microsecond", "ms": "millisecond", "sec": "second", "min": "minute"}.get(unit, unit)
        if unit not in _UNITS_US:
            raise ValueError(f"unknown interval unit in {text!r}")
        total += round(float(amount) * _UNITS_US[unit])
    return total


def epoch_bounds(ts: Column | str, epoch: str | int = "10 minutes", offset: str | int = 0) -> tuple[Column, Column]:
    """Start and end of the tumbling epoch ``[start, end)`` that contains ``ts``.

    Epochs are aligned to ``offset`` after the Unix epoch, to the
    microsecond, and do not depend on the session time zone.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    length = interval_micros(epoch)
    shift = interval_micros(offset) % length
    us = F.unix_micros(ts)
    start = us - F.pmod(us - F.lit(shift), F.lit(length))
    return F.timestamp_micros(start), F.timestamp_micros(start + F.lit(length))


def finite(c: Column | str) -> Column:
    """True when a value is not NULL, not NaN and not plus or minus infinity."""
    c = F.col(c) if isinstance(c, str) else c
    d = c.cast("double")
    return F.coalesce(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), F.lit(False))


def floor_div(c: Column | str, divisor: int) -> Column:
    """Integer division rounding toward minus infinity (``-7 // 10 == -1``)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.call_function("div", c - F.pmod(c, F.lit(divisor)), F.lit(divisor))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_text(ts: Column | str) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    us = F.unix_micros(ts)
    of_day = F.pmod(us, F.lit(MICROS_PER_DAY))
    clock = F.format_string(
        "%02d:%02d:%02d.%06d",
        (of_day / F.lit(3_600_000_000)).cast("long"),
        (F.pmod(of_day, F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("long"),
        (F.pmod(of_day, F.lit(60_000_000)) / F.lit(1_000_000)).cast("long"),
        F.pmod(of_day, F.lit(1_000_000)),
    )
    return F.when(ts.isNotNull(), F.concat(F.date_format(utc_day(ts), "yyyy-MM-dd"), F.lit(" "), clock))


def holdout_flag(key: Column | str, seed: int = 42, percent: int = 20) -> Column:
    """Seeded, order-independent holdout membership of a row key.

    A row is held out when the first 8 hex digits of
    ``md5('<seed>:<key>')``, read as an unsigned integer, modulo 100 fall
    below ``percent``. It depends on the key and seed only, so it is stable
    under any partitioning or re-execution.
    """
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % F.lit(100)
    return bucket < F.lit(percent)
