"""The trip table as the analytics see it.

Trip rows land from daily files, so a trip key (bid, uid, start_t) may appear on several
lines: restarted loads repeat lines, and corrections repeat a key with other values. The
stored trip is the key's first line by (src_file, line_no). Times are text and are read
once here, so every query shares one parsing of them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.fares import tier_charge
from spokewise.functions.times import elapsed_minutes, parse_trip_time
from spokewise.operators.keyed import first_per_key
from spokewise.session import use_utc
from spokewise.sources.tables import LINE_ORDER, TRIP_FIELDS, TRIP_KEY, read_table

#: The day in a daily file's name.
FILE_DAY = r"([0-9]{8})\.txt$"


def unique_trips(trip_record: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per trip key: its first line by (src_file, line_no).

    ``columns`` limits the non-key text fields carried through the shuffle (default all
    six fields); the key is always kept.
    """
    carried = [c for c in (TRIP_FIELDS if columns is None else columns) if c not in TRIP_KEY]
    # All lines of a key give the same row if only the key is wanted.
    firsts = first_per_key(trip_record, TRIP_KEY, LINE_ORDER if carried else [], carried)
    return firsts.select(*TRIP_KEY, *carried)


def trip_days(trip_record: DataFrame) -> tuple[dt.date, dt.date] | None:
    """First and last day on which trips start, or None without readable starts.

    Files carry the day they were written in their names. A start later than the last of them is
    a wrong date and does not count. Repeated lines change nothing, so none are removed.
    """
    written = F.try_to_timestamp(F.regexp_extract("src_file", FILE_DAY, 1), F.lit("yyyyMMdd"))
    newest = trip_record.agg(F.to_date(F.max(written))).first()[0]
    days = trip_record.select(F.to_date(parse_trip_time("start_t")).alias("day"))
    if newest is not None:
        days = days.where(F.col("day") <= F.lit(newest))
    first, last = days.agg(F.min("day"), F.max("day")).first()
    return None if last is None else (first, last)


def with_times(trips: DataFrame, start: bool = True, end: bool = True) -> DataFrame:
    """Add ``start``/``end`` timestamps read from the text times (null when unreadable)."""
    if start:
        trips = trips.withColumn("start", parse_trip_time("start_t"))
    if end:
        trips = trips.withColumn("end", parse_trip_time("end_t"))
    return trips


def with_fare(trips: DataFrame) -> DataFrame:
    """Add ``minutes`` (elapsed, truncated) and ``charge`` (tariff tier) from parsed times."""
    return trips.withColumn("minutes", elapsed_minutes("start", "end")).withColumn(
        "charge", tier_charge("minutes")
    )


def timed_trips(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Unique trips of ``data_dir`` with parsed ``start`` and ``end``."""
    use_utc(spark)
    return with_times(unique_trips(read_table(spark, data_dir, "trip_record"), columns))


def load_unique_trips(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    use_utc(spark)
    return unique_trips(read_table(spark, data_dir, "trip_record"), columns)


def distinct_lines(trip_record: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per (src_file, line_no): lines landed twice are identical, so keep one."""
    carried = [c for c in (TRIP_FIELDS if columns is None else columns) if c not in LINE_ORDER]
    return first_per_key(trip_record, LINE_ORDER, [], carried)


def day_of(ts: str) -> F.Column:
    return F.to_date(F.col(ts))


# -- Reference SQL (DuckDB) -------------------------------------------------------------
# The same trip rules stated as plain SQL over tables registered under their names. Tests
# run these next to the Spark plans; they rank lines with a window rather than aggregate.


def trip_time_sql(column: str) -> str:
    """DuckDB expression reading trip time text, null when it does not read."""
    return (
        f"CASE WHEN regexp_full_match({column}, "
        f"'[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}-[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}') "
        f"THEN try_strptime({column}, '%Y/%m/%d-%H:%M:%S') END"
    )


def tier_sql(minutes: str) -> str:
    return (
        f"CAST(CASE WHEN {minutes} <= 30 THEN 1 WHEN {minutes} <= 60 THEN 2 "
        f"WHEN {minutes} <= 90 THEN 3 ELSE 4 END AS INTEGER)"
    )


UNIQUE_TRIPS_SQL = """
SELECT bid, uid, origin, start_t, dest, end_t FROM (
  SELECT *, row_number() OVER (PARTITION BY bid, uid, start_t ORDER BY src_file, line_no) AS rn
  FROM trip_record) WHERE rn = 1
"""

TIMED_TRIPS_SQL = f"""
SELECT *, {trip_time_sql('start_t')} AS st, {trip_time_sql('end_t')} AS et
FROM ({UNIQUE_TRIPS_SQL})
"""

FARED_TRIPS_SQL = f"""
SELECT *, {tier_sql('minutes')} AS charge FROM (
  SELECT *, date_sub('minute', st, et) AS minutes FROM ({TIMED_TRIPS_SQL}))
"""
