"""Trip time text and trip durations.

Trip times are stored as text such as ``2021/04/03-08:05:09`` with no zone. Fields may be
unpadded (``2021/4/3-8:5:9``). Anything else, including impossible dates, hour 25 or
second 60, reads as null rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year of four digits, every other field of one or two digits.
TRIP_TIME_SHAPE = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}-[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"
TRIP_TIME_FORMAT = "yyyy/M/d-H:m:s"

# Largest difference of packed yyyyMMddHHmmss numbers that still reads as a time of day.
PACKED_LIMIT = 8385959


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_trip_time(text: Column | str) -> Column:
    """Read trip time text as a timestamp (UTC session), null when it does not read.

    The shape check comes first because the formatter alone also accepts three-digit
    month or day fields.
    """
    t = _c(text)
    return F.when(t.rlike(TRIP_TIME_SHAPE), F.try_to_timestamp(t, F.lit(TRIP_TIME_FORMAT)))


def elapsed_minutes(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from start to end, truncated toward zero; null if either is null."""
    return F.timestamp_diff("MINUTE", _c(start), _c(end))


def packed_digits(ts: Column | str) -> Column:
    """A timestamp as the integer yyyyMMddHHmmss."""
    t = _c(ts)
    return (
        F.year(t).cast("long") * 10_000_000_000
        + F.month(t).cast("long") * 100_000_000
        + F.dayofmonth(t).cast("long") * 1_000_000
        + F.hour(t).cast("long") * 10_000
        + F.minute(t).cast("long") * 100
        + F.second(t).cast("long")
    )


def packed_minutes(start: Column | str, end: Column | str) -> Column:
    """Duration computed the literal way: subtract packed date-time digits.

    ``d = |digits(end) - digits(start)|`` is read as ``hhmmss`` and its minute field is
    returned, or null when ``d`` is not a valid time of day.
    """
    d = F.abs(packed_digits(end) - packed_digits(start))
    minutes = (d / 100).cast("long") % 100
    valid = (minutes <= 59) & (d % 100 <= 59) & (d <= PACKED_LIMIT)
    return F.when(valid, minutes)
