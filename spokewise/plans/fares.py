"""Fares: the 30/60/90-minute tariff on trips and rentals, and fare reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.fares import tier_charge
from spokewise.functions.times import elapsed_minutes, packed_minutes
from spokewise.plans.trips import (
    FARED_TRIPS_SQL,
    TIMED_TRIPS_SQL,
    load_unique_trips,
    tier_sql,
    timed_trips,
    with_fare,
    with_times,
)
from spokewise.session import use_utc
from spokewise.sources.store import TableStore
from spokewise.sources.tables import TRIP_FIELDS, TRIP_KEY, read_table

FARED_TRIP_COLUMNS = TRIP_FIELDS + ["minutes", "charge"]


def charge_trips(trips: DataFrame, duration: str = "elapsed") -> DataFrame:
    """Each trip with ``minutes`` and ``charge``; a narrow projection, no shuffle.

    ``duration='elapsed'`` uses true elapsed minutes; ``'packed'`` subtracts packed
    yyyyMMddHHmmss digits and reads the minute field, which is what ``minute(end - start)``
    over datetimes computes in databases that subtract them as numbers.
    """
    timed = with_times(trips)
    if duration == "elapsed":
        minutes = elapsed_minutes("start", "end")
    elif duration == "packed":
        minutes = packed_minutes("start", "end")
    else:
        raise ValueError(f"duration must be 'elapsed' or 'packed', not {duration!r}")
    return timed.withColumn("minutes", minutes.cast("long")).withColumn(
        "charge", tier_charge("minutes")
    ).select(*FARED_TRIP_COLUMNS)


def _write_trips(spark: SparkSession, job: str, fared: DataFrame) -> DataFrame:
    """Write the trip table with its added charge column and read it back."""
    return TableStore.fresh(spark, job).write("record", fared, key=TRIP_KEY, verify_key=False)


def trip_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unique trip with its elapsed minutes and fare."""
    return _write_trips(spark, "trip-fares", charge_trips(load_unique_trips(spark, data_dir)))


def trip_fares_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unique trip with the packed-digit duration and the fare it gives."""
    fared = charge_trips(load_unique_trips(spark, data_dir), duration="packed")
    return _write_trips(spark, "trip-fares-packed", fared)


def fare_tiers(fared: DataFrame) -> DataFrame:
    """Per fare tier: trips, untimed trips, minutes and revenue."""
    return (
        fared.groupBy("charge")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(F.col("minutes").isNull()).alias("untimed"),
            F.sum("minutes").alias("total_minutes"),
        )
        .withColumn("revenue", (F.col("charge") * F.col("trips")).cast("long"))
    )


def fare_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = load_unique_trips(spark, data_dir, ["start_t", "end_t"])
    return fare_tiers(charge_trips_narrow(trips))


def charge_trips_narrow(trips: DataFrame) -> DataFrame:
    """Like :func:`charge_trips` but keeps whatever columns the input has."""
    return with_fare(with_times(trips))


def monthly_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rider and calendar month of the start: trips and fares owed."""
    trips = charge_trips_narrow(load_unique_trips(spark, data_dir, ["uid", "start_t", "end_t"]))
    return (
        trips.where(F.col("start").isNotNull())
        .groupBy("uid", F.trunc(F.to_date("start"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("charge").cast("long").alias("fares"))
    )


def daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of the start: trips, riders, bikes, minutes ridden and fares owed."""
    trips = charge_trips_narrow(load_unique_trips(spark, data_dir, ["start_t", "end_t"]))
    return (
        trips.where(F.col("start").isNotNull())
        .groupBy(F.to_date("start").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_distinct("uid").alias("riders"),
            F.count_distinct("bid").alias("bikes"),
            F.sum("minutes").alias("total_minutes"),
            F.sum("charge").cast("long").alias("fares"),
        )
    )


def refare_rentals(rent: DataFrame) -> DataFrame:
    """Every rental with minutes from its timestamps and a fresh charge.

    Stored charges are replaced. Times keep their type and are never shifted.
    """
    minutes = elapsed_minutes("start_time", "end_time").cast("long")
    kept = [c for c in rent.columns if c not in ("uid", "start_time", "end_time", "charge")]
    return rent.select(
        "uid", "start_time", "end_time", minutes.alias("minutes"), *kept
    ).withColumn("charge", tier_charge("minutes"))


def rental_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every rental with its recomputed charge; the rentals as written."""
    use_utc(spark)
    fares = refare_rentals(read_table(spark, data_dir, "rent"))
    return TableStore.fresh(spark, "rental-fares").write("rent", fares)


def fare_drift(rent: DataFrame) -> DataFrame:
    """Per rider: how the fares billed under the older price list compare with the
    current tariff.

    ``rentals`` counts every rent row (repeats included), ``billed`` those with a stored
    charge, ``changed`` the billed ones whose recomputed charge differs. ``billed_total``
    and ``refared_total`` sum the stored and the recomputed charges over billed rentals
    (0 when none is billed), and ``drift`` is their difference: what the rider would owe
    more (or less, when negative) under the current tariff.
    """
    refared = refare_rentals(rent.withColumnRenamed("charge", "billed_charge"))
    billed = F.col("billed_charge").isNotNull()
    per_uid = refared.groupBy("uid").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.count("billed_charge").alias("billed"),
        F.count_if(billed & (F.col("billed_charge") != F.col("charge"))).alias("changed"),
        F.coalesce(F.sum("billed_charge"), F.lit(0)).cast("long").alias("billed_total"),
        F.coalesce(F.sum(F.when(billed, F.col("charge"))), F.lit(0)).cast("long").alias("refared_total"),
    )
    return per_uid.withColumn("drift", F.col("refared_total") - F.col("billed_total"))


def billed_fare_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rider, billed rental fares against the current tariff."""
    use_utc(spark)
    rent = read_table(spark, data_dir, "rent").select("uid", "start_time", "end_time", "charge")
    return fare_drift(rent)


__all__ = [
    "billed_fare_drift",
    "charge_trips",
    "daily_trip_counts",
    "fare_tier_counts",
    "fare_tiers",
    "monthly_fares",
    "refare_rentals",
    "rental_fares",
    "timed_trips",
    "trip_fares",
    "trip_fares_packed",
]


# -- Reference SQL (DuckDB) -------------------------------------------------------------

TRIP_FARES_SQL = f"SELECT bid, uid, origin, start_t, dest, end_t, minutes, charge FROM ({FARED_TRIPS_SQL})"

_PACKED = "CAST(strftime({t}, '%Y%m%d%H%M%S') AS BIGINT)"

TRIP_FARES_PACKED_SQL = f"""
SELECT bid, uid, origin, start_t, dest, end_t, m AS minutes, {tier_sql('m')} AS charge FROM (
  SELECT *, CASE WHEN (d // 100) % 100 <= 59 AND d % 100 <= 59 AND d <= 8385959
                 THEN (d // 100) % 100 END AS m
  FROM (SELECT *, abs({_PACKED.format(t='et')} - {_PACKED.format(t='st')}) AS d FROM ({TIMED_TRIPS_SQL})))
"""

FARE_TIER_COUNTS_SQL = f"""
SELECT charge, count(*) AS trips, count(*) FILTER (WHERE minutes IS NULL) AS untimed,
       CAST(sum(minutes) AS BIGINT) AS total_minutes, CAST(charge * count(*) AS BIGINT) AS revenue
FROM ({FARED_TRIPS_SQL}) GROUP BY charge
"""

MONTHLY_FARES_SQL = f"""
SELECT uid, CAST(date_trunc('month', st) AS DATE) AS month, count(*) AS trips,
       CAST(sum(charge) AS BIGINT) AS fares
FROM ({FARED_TRIPS_SQL}) WHERE st IS NOT NULL GROUP BY 1, 2
"""

DAILY_TRIP_COUNTS_SQL = f"""
SELECT CAST(st AS DATE) AS day, count(*) AS trips, count(DISTINCT uid) AS riders,
       count(DISTINCT bid) AS bikes, CAST(sum(minutes) AS BIGINT) AS total_minutes,
       CAST(sum(charge) AS BIGINT) AS fares
FROM ({FARED_TRIPS_SQL}) WHERE st IS NOT NULL GROUP BY 1
"""

RENTAL_FARES_SQL = f"""
SELECT uid, start_time, end_time, minutes, {tier_sql('minutes')} AS charge
FROM (SELECT *, date_sub('minute', start_time, end_time) AS minutes FROM rent)
"""

BILLED_FARE_DRIFT_SQL = f"""
SELECT uid, rentals, billed, changed, billed_total, refared_total,
       refared_total - billed_total AS drift
FROM (
  SELECT uid, count(*) AS rentals, count(charge) AS billed,
         count(*) FILTER (WHERE charge IS NOT NULL AND charge <> new_charge) AS changed,
         CAST(coalesce(sum(charge), 0) AS BIGINT) AS billed_total,
         CAST(coalesce(sum(new_charge) FILTER (WHERE charge IS NOT NULL), 0) AS BIGINT) AS refared_total
  FROM (SELECT uid, charge, {tier_sql("date_sub('minute', start_time, end_time)")} AS new_charge FROM rent)
  GROUP BY uid)
"""
