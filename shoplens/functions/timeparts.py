"""UTC day/hour parts and epoch-aligned buckets, independent of the session zone.

Dates are derived arithmetically from epoch values, so results do not change
with ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date_of_millis(ms) -> Column:
    """Epoch milliseconds -> UTC calendar date."""
    return F.date_from_unix_date(F.floor(_col(ms) / MS_PER_DAY).try_cast("int"))


def utc_hour_of_millis(ms) -> Column:
    """Epoch milliseconds -> two-digit UTC hour '00'..'23'."""
    hour = F.pmod(F.floor(_col(ms) / MS_PER_HOUR), F.lit(24))
    return F.lpad(hour.cast("string"), 2, "0")


def epoch_millis(ts) -> Column:
    """Timestamp -> epoch milliseconds (floor of the microsecond value)."""
    return F.floor(F.unix_micros(_col(ts)) / 1000).cast("bigint")


def utc_date_of_timestamp(ts) -> Column:
    """Timestamp -> its UTC calendar date."""
    return utc_date_of_millis(epoch_millis(ts))


def bucket_start_millis(ms, size_ms: int) -> Column:
    """Start of the epoch-aligned bucket of ``size_ms`` that holds ``ms``."""
    return (F.floor(_col(ms) / size_ms) * size_ms).cast("bigint")


def millis_to_timestamp(ms) -> Column:
    return F.timestamp_millis(_col(ms))


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in fractional seconds for two timestamps."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / 1e6


def previous_day(d) -> Column:
    return F.date_sub(_col(d), 1)


def hours_of_day(spark):
    """A 24-row DataFrame with ``hour`` '00'..'23'."""
    return spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("hour"))
