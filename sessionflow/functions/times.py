"""UTC time helpers that do not depend on the session time zone.

``date_format``, ``to_date`` and ``date_trunc`` all follow ``spark.sql.session.timeZone``.
Event times here are always UTC, so text is produced from a TIMESTAMP_NTZ built by adding
seconds to the epoch, and buckets are computed on epoch microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC: the range a
# four-digit year can print.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

_MICROS_PER_MINUTE = 60 * 1_000_000
_MICROS_PER_HOUR = 3600 * 1_000_000
_MICROS_PER_DAY = 86400 * 1_000_000


def epoch_in_range(seconds: Column) -> Column:
    """True when epoch seconds fall in the printable range; false for NaN and null."""
    return F.coalesce(
        (seconds >= F.lit(MIN_EPOCH_SECONDS)) & (seconds <= F.lit(MAX_EPOCH_SECONDS)) & ~F.isnan(seconds),
        F.lit(False),
    )


def epoch_to_utc_text(seconds: Column) -> Column:
    """Epoch seconds (DOUBLE) to ``yyyy-MM-dd HH:mm:ss+0000``, floored to the second.

    Only call on values in range (see ``epoch_in_range``); others give null.
    """
    whole = F.when(epoch_in_range(seconds), F.floor(seconds))
    wall = F.timestamp_add("SECOND", whole, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.concat(wall.cast("string"), F.lit("+0000"))


def epoch_to_instant(seconds: Column) -> Column:
    """Epoch seconds (DOUBLE) to a TIMESTAMP, the fraction truncated to the microsecond.

    The double goes through its shortest decimal text (a DECIMAL cast), so 1.263401
    seconds keeps its 263401 microseconds instead of losing one to binary rounding.
    """
    exact = seconds.cast("decimal(38,9)") * F.lit(1_000_000)
    micros = F.when(epoch_in_range(seconds), F.floor(exact).cast("bigint"))
    return F.timestamp_micros(micros)


def utc_text_to_instant(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss+0000`` as a UTC instant; any other text gives null."""
    return F.when(text.endswith("+0000"), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ssZ")))


def offset_text_to_instant(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` followed by any zone offset such as ``+0000``."""
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ssZ"))


def _floor_micros(ts: Column, step: int) -> Column:
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def utc_minute_start(ts: Column) -> Column:
    """First instant of the UTC minute holding ``ts``."""
    return _floor_micros(ts, _MICROS_PER_MINUTE)


def utc_hour_start(ts: Column) -> Column:
    """First instant of the UTC hour holding ``ts``."""
    return _floor_micros(ts, _MICROS_PER_HOUR)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    us = F.unix_micros(ts)
    days = ((us - F.pmod(us, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_day_start(d: Column) -> Column:
    """First instant (TIMESTAMP) of a UTC date."""
    return F.timestamp_seconds(F.unix_date(d).cast("bigint") * F.lit(86400))
