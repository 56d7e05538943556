"""Time bucketing and formatting that do not depend on the session time zone.

Buckets are computed on epoch microseconds, so an hour or a 3-second batch
means the same instant range whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of the two document shapes (Java DateTimeFormatter letters); the
# zone offset is always written as the literal +0000 because times are UTC.
FORUM_TS_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS"
HASHTAG_TS_PATTERN = "yyyyMMdd'T'HHmmss.SSS"
UTC_SUFFIX = "+0000"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(ts: Column | str, seconds: int) -> Column:
    """Start of the ``seconds``-long bucket that holds ``ts`` (epoch aligned)."""
    step = seconds * 1_000_000
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / step).cast("bigint") * step)


def bucket_index(ts: Column | str, seconds: int) -> Column:
    """Index of the epoch-aligned bucket of ``seconds`` that holds ``ts``."""
    return F.floor(F.unix_micros(_col(ts)) / (seconds * 1_000_000)).cast("bigint")


def hour_of(ts: Column | str) -> Column:
    return floor_to(ts, 3600)


def utc_date(ts: Column | str) -> Column:
    """The UTC date of an instant."""
    return F.date_add(F.lit("1970-01-01").cast("date"), bucket_index(ts, 86_400).cast("int"))


def millis_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole milliseconds from ``earlier`` to ``later``, truncated toward zero."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.when(diff >= 0, F.floor(diff / 1000)).otherwise(F.ceil(diff / 1000)).cast("bigint")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later``, truncated toward zero."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.when(diff >= 0, F.floor(diff / 1_000_000)).otherwise(F.ceil(diff / 1_000_000)).cast("bigint")


def utc_format(ts: Column | str, pattern: str) -> Column:
    """Format an instant as UTC wall-clock text with ``pattern`` plus ``+0000``.

    The wall clock is counted from the epoch, so hours that the session zone
    repeats or skips do not matter.
    """
    seconds = (F.unix_micros(_col(ts)).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    wall = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
    return F.concat(F.date_format(wall, pattern), F.lit(UTC_SUFFIX))
