"""Stored daily totals that new trips bring up to date, and refunds for corrected trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.operators.keyed import first_per_key
from spokewise.plans.fares import charge_trips
from spokewise.plans.ingest import LOAD_AND_FARE_NEW_TRIPS_SQL, LOAD_TRIP_FILES_SQL, merge_keyed
from spokewise.plans.trips import tier_sql, trip_time_sql, with_times
from spokewise.session import use_utc
from spokewise.sources.lines import cut_fields
from spokewise.sources.store import TableStore
from spokewise.sources.tables import LINE_ORDER, TRIP_FIELDS, TRIP_KEY, read_table

TOTALS = "daily_totals"


def daily_totals(trips: DataFrame) -> DataFrame:
    """Per day of start: trips, riders and fares of charged trips. Unreadable starts have no day."""
    days = with_times(trips, end=False).withColumn("day", F.to_date("start")).where("day is not null")
    return days.groupBy("day").agg(
        F.count(F.lit(1)).alias("trips"), F.count_distinct("uid").alias("riders"), F.sum("charge").cast("long").alias("fares")
    )


def refresh_totals(store: TableStore, trips: DataFrame, added: DataFrame) -> DataFrame:
    """Replace the stored totals of the days on which added trips start; returns those days.

    ``trips`` are all charged trips, ``added`` those of them that are new. Totals lie in a partition
    for each day, and the other days' files are not touched.
    """
    start = F.to_date("start")
    touched = with_times(added, end=False).groupBy(start.alias("day")).agg(F.count(F.lit(1)).alias("added"))
    touched = touched.where("day is not null").checkpoint()
    days = with_times(trips, end=False).withColumn("day", start).join(touched, "day", "left_semi")
    fresh = daily_totals(days.select(*trips.columns)).checkpoint()
    store.replace_partitions(TOTALS, fresh)
    return fresh.join(touched, "day").select("day", "added", "trips", "riders", "fares")


def refresh_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all days' totals, load the new trip files and refresh the days that they touch."""
    use_utc(spark)
    store = TableStore.fresh(spark, "daily-totals")
    stored = cut_fields(read_table(spark, data_dir, "trip_record"), TRIP_FIELDS)
    merged = merge_keyed(stored, read_table(spark, data_dir, "trip_lines"), TRIP_FIELDS, TRIP_KEY).checkpoint()
    old, new = (charge_trips(merged.where(F.col("__new") == flag)) for flag in (False, True))
    store.write(TOTALS, daily_totals(old), key=["day"], verify_key=False, partition_by=["day"])
    return refresh_totals(store, charge_trips(merged), new)


def corrected_trips(trip_record: DataFrame) -> DataFrame:
    """Each trip as last corrected, with its charge, the first version's, and whether they differ."""
    values = [c for c in TRIP_FIELDS if c not in TRIP_KEY]
    first = charge_trips(first_per_key(trip_record, TRIP_KEY, LINE_ORDER, values))
    last = charge_trips(first_per_key(trip_record, TRIP_KEY, LINE_ORDER, values, last=True))
    before = first.select(*TRIP_KEY, F.struct(*values).alias("__before"), F.col("charge").alias("first_charge"))
    joined = last.join(before, TRIP_KEY)
    return joined.withColumn("corrected", F.struct(*values) != F.col("__before")).drop("__before")


def refunds(corrected: DataFrame) -> DataFrame:
    """Per rider with corrected trips their number, and what the rider is owed back or still owes."""
    return corrected.where("corrected").groupBy("uid").agg(
        F.count(F.lit(1)).alias("corrected"), F.sum(F.col("first_charge") - F.col("charge")).cast("long").alias("refund")
    )


def trip_correction_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trip table with all corrections applied; returns the refunds."""
    use_utc(spark)
    corrected = corrected_trips(read_table(spark, data_dir, "trip_record"))
    store = TableStore.fresh(spark, "trip-corrections")
    return refunds(store.write("record", corrected, key=TRIP_KEY, verify_key=False))


# -- Reference SQL (DuckDB) -------------------------------------------------------------

REFRESH_DAILY_TOTALS_SQL = f"""
WITH a AS (SELECT CAST({trip_time_sql('start_t')} AS DATE) AS day FROM ({LOAD_AND_FARE_NEW_TRIPS_SQL})),
t AS (SELECT *, {trip_time_sql('start_t')} AS st, {trip_time_sql('end_t')} AS et FROM ({LOAD_TRIP_FILES_SQL})),
f AS (SELECT CAST(st AS DATE) AS day, uid, {tier_sql("date_sub('minute', st, et)")} AS charge FROM t)
SELECT day, (SELECT count(*) FROM a WHERE a.day = f.day) AS added, count(*) AS trips, count(DISTINCT uid) AS riders,
       CAST(sum(charge) AS BIGINT) AS fares
FROM f WHERE day IN (SELECT day FROM a WHERE day IS NOT NULL) GROUP BY day
"""

TRIP_CORRECTION_REFUNDS_SQL = f"""
WITH r AS (SELECT *, {tier_sql(f"date_sub('minute', {trip_time_sql('start_t')}, {trip_time_sql('end_t')})")} AS charge,
                  row_number() OVER (PARTITION BY bid, uid, start_t ORDER BY src_file, line_no) AS up,
                  row_number() OVER (PARTITION BY bid, uid, start_t ORDER BY src_file DESC, line_no DESC) AS down
           FROM trip_record)
SELECT a.uid, count(*) AS corrected, CAST(sum(a.charge - b.charge) AS BIGINT) AS refund
FROM r a JOIN r b ON a.bid = b.bid AND a.uid = b.uid AND a.start_t = b.start_t AND a.up = 1 AND b.down = 1
WHERE (a.origin, a.dest, a.end_t) <> (b.origin, b.dest, b.end_t) GROUP BY a.uid
"""
