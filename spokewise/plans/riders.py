"""Riders: home locations, per-rider summaries and rider data checks.

A rider's home location is the destination they most often reach in the evening. Counts
are aggregated per (uid, dest) first, combining map-side, so a busy account shrinks to
one row per destination before any ranking; the winner per rider is then picked by a
window over those few rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.functions.money import read_money
from spokewise.functions.times import parse_trip_time
from spokewise.operators.intervals import overlap_summary
from spokewise.operators.keyed import first_per_key
from spokewise.operators.updates import add_columns, update_from
from spokewise.plans.fares import charge_trips_narrow
from spokewise.plans.trips import FARED_TRIPS_SQL, TIMED_TRIPS_SQL, load_unique_trips, trip_days, with_times
from spokewise.session import use_utc
from spokewise.sources.store import TableStore
from spokewise.sources.tables import LINE_ORDER, RIDER_FIELDS, read_table

# Evening hours, inclusive, by the hour a trip ends: 18 to 23. Hours run 0-23, so a
# trip ending at midnight is not an evening trip.
EVENING_HOURS = (18, 23)
UPDATE_FEE = 3
COLLATION = "UNICODE_CI_AI_RTRIM"


def evening_counts(trips: DataFrame, hours: tuple[int, int] = EVENING_HOURS) -> DataFrame:
    """Trips per (dest, uid) as ``num`` whose read end time falls in ``hours`` (inclusive;
    the evening by default)."""
    end = parse_trip_time("end_t")
    return (
        trips.where(F.hour(end).between(*hours))
        .groupBy("dest", "uid")
        .agg(F.count(F.lit(1)).alias("num"))
    )


def top_destination(counts: DataFrame) -> DataFrame:
    """Per uid, the dest with the highest ``num``; ties go to the smallest dest.

    Returns (uid, location, evening_trips) where evening_trips is the rider's total.
    ``counts`` holds one row per (uid, dest), so a rider's window has at most one row per
    station however many trips the rider took, and the counts are computed only once.
    """
    ranked = Window.partitionBy("uid").orderBy(F.desc("num"), F.asc("dest"))
    whole = Window.partitionBy("uid")
    best = counts.select(
        "uid", "dest",
        F.row_number().over(ranked).alias("__pos"),
        F.sum("num").over(whole).alias("evening_trips"),
    )
    return best.where(F.col("__pos") == 1).select(
        "uid", F.col("dest").alias("location"), "evening_trips"
    )


def riders_with_money(user_info: DataFrame) -> DataFrame:
    """Rider rows with ``balance`` read as decimal(18,2) (null when unreadable)."""
    return user_info.select("uid", "uname", "phone", read_money("balance").alias("balance"))


def set_home_locations(
    user_info: DataFrame, trips: DataFrame, fee: float | int | None = None
) -> DataFrame:
    """Every rider row with ``location`` added and set from their evening trips.

    ``fee`` subtracts that amount once from each rider given a location.
    """
    riders = add_columns(riders_with_money(user_info), {"location": "string"})
    homes = top_destination(evening_counts(trips)).select("uid", "location")
    return update_from(
        riders,
        homes,
        ["uid"],
        {"location": "location"},
        fee=("balance", fee) if fee else None,
    )


def _write_riders(spark: SparkSession, job: str, riders: DataFrame) -> DataFrame:
    """Write the updated rider table (one row per stored rider) and read it back."""
    return TableStore.fresh(spark, job).write("user_info", riders, key=["uid"], verify_key=False)


def home_location(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = load_unique_trips(spark, data_dir, ["dest", "end_t"])
    riders = set_home_locations(read_table(spark, data_dir, "user_info"), trips)
    return _write_riders(spark, "home-location", riders)


def home_location_with_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = load_unique_trips(spark, data_dir, ["dest", "end_t"])
    riders = set_home_locations(read_table(spark, data_dir, "user_info"), trips, fee=UPDATE_FEE)
    return _write_riders(spark, "home-location-fee", riders)


def evening_destination_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = load_unique_trips(spark, data_dir, ["dest", "end_t"])
    return evening_counts(trips).select("dest", "uid", "num")


def set_home_locations_collated(
    user_info: DataFrame, trip_record: DataFrame, collation: str = COLLATION
) -> DataFrame:
    """Home locations with text compared under ``collation`` (by default ignoring case,
    accents and trailing spaces), as a database with that default collation would.

    Trip keys, destinations and the rider match all use the collation. Among tied
    destination groups the one whose smallest member (bytewise) is least wins, and that
    member is the location.
    """

    def k(c: str) -> F.Column:
        return F.collate(F.col(c), collation)

    keyed = trip_record.select(
        k("bid").alias("kbid"), k("uid").alias("kuid"), k("start_t").alias("kstart"),
        "dest", "end_t", "src_file", "line_no",
    )
    trips = first_per_key(keyed, ["kbid", "kuid", "kstart"], LINE_ORDER, ["dest", "end_t"])
    end = parse_trip_time("end_t")
    counts = (
        trips.where(F.hour(end).between(*EVENING_HOURS))
        .groupBy("kuid", k("dest").alias("kdest"))
        .agg(F.count(F.lit(1)).alias("num"), F.min(F.col("dest")).alias("member"))
    )
    # member compares bytewise (no collation), so ties go to the least smallest member.
    ranked = Window.partitionBy("kuid").orderBy(F.desc("num"), F.asc("member"))
    homes = (
        counts.withColumn("__pos", F.row_number().over(ranked))
        .where(F.col("__pos") == 1)
        .select("kuid", F.col("member").alias("location"))
    )
    riders = riders_with_money(user_info).withColumn("kuid", k("uid"))
    return riders.join(homes, "kuid", "left").select(*RIDER_FIELDS, "location")


def home_location_collated(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    riders = set_home_locations_collated(
        read_table(spark, data_dir, "user_info"), read_table(spark, data_dir, "trip_record")
    )
    return _write_riders(spark, "home-location-collated", riders)


def rider_summary(trips: DataFrame) -> DataFrame:
    fared = charge_trips_narrow(trips)
    return fared.groupBy("uid").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct("bid").alias("bikes"),
        F.sum("minutes").alias("total_minutes"),
        F.sum("charge").cast("long").alias("fares"),
        F.min("start").alias("first_start"),
        F.max("end").alias("last_end"),
    )


def rider_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rider_summary(load_unique_trips(spark, data_dir, ["start_t", "end_t"]))


def unknown_riders(trips: DataFrame, user_info: DataFrame) -> DataFrame:
    """Trip uids with no rider account (bytewise), with their trips and distinct bikes."""
    unknown = trips.join(user_info.select("uid"), "uid", "left_anti")
    return unknown.groupBy("uid").agg(
        F.count(F.lit(1)).alias("trips"), F.count_distinct("bid").alias("bikes")
    )


def unknown_rider_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = load_unique_trips(spark, data_dir, [])
    return unknown_riders(trips, read_table(spark, data_dir, "user_info"))


def unreadable_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders whose text balance does not read as money."""
    users = read_table(spark, data_dir, "user_info")
    return users.where(read_money("balance").isNull()).select("uid", "balance")


def overlapping_trips_of_riders(trips: DataFrame) -> DataFrame:
    """Per rider: pairs of their trips that overlap in time, and the most at one instant.

    Spans are half-open [start, end); only trips that end after they start count. The
    sweep is bucketed by hour, so a busy account is split across many tasks.
    """
    timed = with_times(trips).where(F.col("end") > F.col("start"))
    summary = overlap_summary(timed, ["uid"], "start", "end", ["bid", "start_t"])
    return summary.where(F.col("pairs") > 0).select("uid", "pairs", "max_concurrent")


def overlapping_rider_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return overlapping_trips_of_riders(load_unique_trips(spark, data_dir, ["end_t"]))


def active_riders_by_month(trips: DataFrame) -> DataFrame:
    """Per calendar month of the read start: riders active, new and returning, and trips.

    A rider is new in the month of their first readable trip start and returning in any
    later month they ride. Trips are first reduced to one row per (uid, month), so the
    per-rider window reads a handful of rows per rider however busy the account is.
    """
    starts = with_times(trips, end=False).where(F.col("start").isNotNull())
    per_month = starts.groupBy("uid", F.trunc(F.to_date("start"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    first_month = F.min("month").over(Window.partitionBy("uid"))
    flagged = per_month.withColumn("is_new", (F.col("month") == first_month).cast("long"))
    return flagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_riders"),
        F.sum("is_new").alias("new_riders"),
        (F.count(F.lit(1)) - F.sum("is_new")).alias("returning_riders"),
        F.sum("trips").alias("trips"),
    )


def monthly_active_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_riders_by_month(load_unique_trips(spark, data_dir, []))


# Morning hours, inclusive, by the hour a trip ends: 7 to 10.
MORNING_HOURS = (7, 10)


def work_locations(trips: DataFrame, hours: tuple[int, int] = MORNING_HOURS) -> DataFrame:
    """Per rider with morning trips: the destination they most often reach in the
    morning (ties to the smallest), and how many morning trips they took.

    The same counting and ranking as home locations, over trips ending in ``hours``.
    """
    top = top_destination(evening_counts(trips, hours))
    return top.select("uid", F.col("location").alias("work_location"), F.col("evening_trips").alias("morning_trips"))


def work_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where riders commute to: their most frequent morning destination."""
    return work_locations(load_unique_trips(spark, data_dir, ["dest", "end_t"]))


CHURN_DAYS = 30


def lapsed_riders(trips: DataFrame, last_day: dt.date | None, days: int = CHURN_DAYS) -> DataFrame:
    """Riders whose last readable trip start lies at least ``days`` days before ``last_day``,
    the data's last day, with that day, their trips and the days since.

    Trips that start after ``last_day`` have a wrong date and are left out. One aggregation per
    rider; no rider's trips are ranked or collected.
    """
    end_day = F.lit(last_day).cast("date")
    starts = with_times(trips, end=False).select("uid", F.to_date("start").alias("day"))
    per_rider = starts.where(F.col("day") <= end_day).groupBy("uid").agg(
        F.max("day").alias("last_day"), F.count(F.lit(1)).alias("trips")
    )
    return per_rider.withColumn("days_since", F.datediff(end_day, "last_day")).where(F.col("days_since") >= days)


def rider_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders gone quiet for a month or more, for win-back offers."""
    days = trip_days(read_table(spark, data_dir, "trip_record"))
    return lapsed_riders(load_unique_trips(spark, data_dir, []), days and days[1])


# -- Reference SQL (DuckDB) -------------------------------------------------------------

MONEY_SQL = (
    "CASE WHEN regexp_full_match({c}, ' *[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)? *') "
    "THEN try_cast(trim({c}) AS DECIMAL(18,2)) END"
)

EVENING_DESTINATION_COUNTS_SQL = f"""
SELECT dest, uid, count(*) AS num FROM ({TIMED_TRIPS_SQL})
WHERE hour(et) BETWEEN 18 AND 23 GROUP BY dest, uid
"""

_HOMES_SQL = f"""
WITH c AS ({EVENING_DESTINATION_COUNTS_SQL}),
     m AS (SELECT uid, max(num) AS top FROM c GROUP BY uid),
     loc AS (SELECT c.uid, min(c.dest) AS location FROM c JOIN m ON c.uid = m.uid AND c.num = m.top
             GROUP BY c.uid)
SELECT u.uid, u.uname, u.phone, {MONEY_SQL.format(c='u.balance')} AS bal, loc.location,
       loc.uid IS NOT NULL AS located
FROM user_info u LEFT JOIN loc ON u.uid = loc.uid
"""

HOME_LOCATION_SQL = f"SELECT uid, uname, phone, bal AS balance, location FROM ({_HOMES_SQL})"

HOME_LOCATION_WITH_FEE_SQL = f"""
SELECT uid, uname, phone,
       CASE WHEN located THEN CAST(bal - 3 AS DECIMAL(18,2)) ELSE bal END AS balance, location
FROM ({_HOMES_SQL})
"""

RIDER_TRIP_SUMMARY_SQL = f"""
SELECT uid, count(*) AS trips, count(DISTINCT bid) AS bikes, CAST(sum(minutes) AS BIGINT) AS total_minutes,
       CAST(sum(charge) AS BIGINT) AS fares, min(st) AS first_start, max(et) AS last_end
FROM ({FARED_TRIPS_SQL}) GROUP BY uid
"""

UNKNOWN_RIDER_TRIPS_SQL = f"""
SELECT uid, count(*) AS trips, count(DISTINCT bid) AS bikes FROM ({TIMED_TRIPS_SQL}) t
WHERE NOT EXISTS (SELECT 1 FROM user_info u WHERE u.uid = t.uid) GROUP BY uid
"""

UNREADABLE_BALANCES_SQL = f"SELECT uid, balance FROM user_info WHERE ({MONEY_SQL.format(c='balance')}) IS NULL"

OVERLAPPING_RIDER_TRIPS_SQL = f"""
WITH t AS (SELECT * FROM ({TIMED_TRIPS_SQL}) WHERE et > st),
pairs AS (
  SELECT a.uid, count(*) AS pairs FROM t a JOIN t b
    ON a.uid = b.uid AND a.st < b.et AND b.st < a.et
   AND (a.st, a.bid, a.start_t) < (b.st, b.bid, b.start_t)
  GROUP BY a.uid),
ev AS (SELECT uid, st AS ts, 1 AS d FROM t UNION ALL SELECT uid, et AS ts, -1 AS d FROM t),
run AS (SELECT uid, sum(d) OVER (PARTITION BY uid ORDER BY ts, d ROWS UNBOUNDED PRECEDING) AS active FROM ev),
peak AS (SELECT uid, max(active) AS max_concurrent FROM run GROUP BY uid)
SELECT pairs.uid, pairs.pairs, CAST(peak.max_concurrent AS BIGINT) AS max_concurrent
FROM pairs JOIN peak ON pairs.uid = peak.uid
"""

MONTHLY_ACTIVE_RIDERS_SQL = f"""
WITH m AS (SELECT uid, CAST(date_trunc('month', st) AS DATE) AS month, count(*) AS trips
           FROM ({TIMED_TRIPS_SQL}) WHERE st IS NOT NULL GROUP BY 1, 2),
f AS (SELECT uid, min(month) AS first_month FROM m GROUP BY uid)
SELECT month, count(*) AS active_riders,
       CAST(count(*) FILTER (WHERE month = first_month) AS BIGINT) AS new_riders,
       CAST(count(*) FILTER (WHERE month > first_month) AS BIGINT) AS returning_riders,
       CAST(sum(trips) AS BIGINT) AS trips
FROM m JOIN f USING (uid) GROUP BY month
"""

RIDER_CHURN_SQL = f"""
WITH f AS (SELECT max(regexp_extract(src_file, '([0-9]{{8}})\\.txt$', 1)) AS newest FROM trip_record),
t AS (SELECT uid, st FROM ({TIMED_TRIPS_SQL}), f WHERE strftime(st, '%Y%m%d') <= newest),
e AS (SELECT CAST(max(st) AS DATE) AS end_day FROM t),
r AS (SELECT uid, CAST(max(st) AS DATE) AS last_day, count(*) AS trips FROM t GROUP BY uid)
SELECT r.uid, r.last_day, r.trips, CAST(date_diff('day', r.last_day, e.end_day) AS INTEGER) AS days_since
FROM r, e WHERE date_diff('day', r.last_day, e.end_day) >= 30
"""

WORK_LOCATION_SQL = f"""
WITH c AS (SELECT dest, uid, count(*) AS num FROM ({TIMED_TRIPS_SQL})
           WHERE hour(et) BETWEEN 7 AND 10 GROUP BY dest, uid),
m AS (SELECT uid, max(num) AS top, CAST(sum(num) AS BIGINT) AS morning_trips FROM c GROUP BY uid)
SELECT m.uid, min(c.dest) AS work_location, m.morning_trips
FROM c JOIN m ON c.uid = m.uid AND c.num = m.top GROUP BY m.uid, m.morning_trips
"""
