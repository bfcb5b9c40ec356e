"""Time conversions that give the same answer in every session time zone.

Stored times are TIMESTAMP_NTZ values holding UTC wall time.  Spark's
``date_trunc``, ``timestampdiff`` and casts between zoned and zone-less
timestamps consult the session time zone, which shifts wall times that fall in
a daylight-saving gap.  These helpers use only interval arithmetic on
TIMESTAMP_NTZ and field extraction, which never consult the zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridpulse.functions._util import as_col

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Epoch milliseconds outside years 0001-9999 cannot be a timestamp; they read as NULL.
_MIN_MS = -62135596800000
_MAX_MS = 253402300799999


def epoch() -> Column:
    return F.expr(EPOCH_NTZ)


def interval(text: str) -> Column:
    """A day-time interval literal, e.g. ``interval("1 HOUR")``."""
    amount, unit = text.split(" ", 1)
    return F.expr(f"INTERVAL '{amount}' {unit}")


def epoch_ms_to_utc(ms) -> Column:
    """Epoch milliseconds to UTC wall time, floored to the whole second.

    NULL and out-of-range values give NULL; negative values floor downwards
    (-1 ms is 1969-12-31 23:59:59).
    """
    ms = as_col(ms)
    whole_seconds_ms = ms - F.pmod(ms, F.lit(1000))
    in_range = ms.between(_MIN_MS, _MAX_MS)
    return F.when(in_range, epoch() + whole_seconds_ms * interval("0.001 SECOND"))


def instant_to_utc(ts) -> Column:
    """A zoned TIMESTAMP (an instant) as its UTC wall time, TIMESTAMP_NTZ."""
    return epoch() + F.unix_micros(as_col(ts)) * interval("0.000001 SECOND")


def utc_seconds(ts_ntz) -> Column:
    """Seconds since 1970-01-01 00:00 of a UTC wall time, as DECIMAL(24,6)."""
    diff = as_col(ts_ntz) - epoch()
    return diff.cast("interval second").cast("decimal(24,6)")


def floor_hour(ts_ntz) -> Column:
    """Start of the hour holding ``ts_ntz``; NULL stays NULL."""
    ts = as_col(ts_ntz)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def utc_day(ts_ntz) -> Column:
    """Calendar day (DATE) of a UTC wall time."""
    return as_col(ts_ntz).cast("date")


def hours_between(start_ntz, end_ntz) -> Column:
    """``end - start`` in hours as DOUBLE (seconds / 3600)."""
    seconds = (as_col(end_ntz) - as_col(start_ntz)).cast("interval second").cast("decimal(24,6)")
    return (seconds / F.lit(3600)).cast("double")


def floor_hours_between(start_ntz, end_ntz) -> Column:
    """Whole hours from start to end, rounded down."""
    return F.floor((utc_seconds(end_ntz) - utc_seconds(start_ntz)) / 3600).cast("bigint")


def add_hours(ts_ntz, hours) -> Column:
    return as_col(ts_ntz) + as_col(hours) * interval("1 HOUR")


def poll_slot_start(poll_id, span_start: str = "2026-02-01 00:00:00", minutes: int = 15) -> Column:
    """Scheduled wall time of a poll: span start plus ``minutes`` per poll number."""
    return F.expr(f"TIMESTAMP_NTZ'{span_start}'") + as_col(poll_id) * interval(f"{minutes} MINUTE")


def format_timestamp(ts_ntz, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Render a TIMESTAMP_NTZ as text to the second; NULL stays NULL."""
    return F.date_format(as_col(ts_ntz), pattern)


def parse_timestamp(text) -> Column:
    """Parse text to TIMESTAMP_NTZ; unparseable text (including 'NaT') gives NULL."""
    return as_col(text).try_cast("timestamp_ntz")


def hour_sequence(start_ntz, first_offset: int, count: int) -> Column:
    """Array of ``count`` hourly timestamps beginning ``first_offset`` hours after start."""
    if count < 1:
        raise ValueError("count must be at least 1")
    start = as_col(start_ntz)
    return F.sequence(start + F.lit(first_offset) * interval("1 HOUR"),
                      start + F.lit(first_offset + count - 1) * interval("1 HOUR"),
                      interval("1 HOUR"))
