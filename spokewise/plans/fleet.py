"""Bikes: the repair report, usage, and fleet checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.functions.times import elapsed_minutes, packed_minutes
from spokewise.operators.intervals import overlapping_pairs
from spokewise.operators.ordered import previous_row, running_total, time_bucket
from spokewise.plans.fares import TRIP_FARES_PACKED_SQL
from spokewise.plans.trips import FARED_TRIPS_SQL, TIMED_TRIPS_SQL, load_unique_trips, with_times
from spokewise.session import use_utc
from spokewise.sources.store import TableStore
from spokewise.sources.tables import TRIP_FIELDS, read_table

TOP_BIKES = 100


def _latest_per_bike(timed: DataFrame) -> DataFrame:
    """Trips ending at their bike's latest read end time, ties all kept.

    The rank limit applies before the shuffle, so each task sends on a bike's latest trips only.
    """
    place = F.rank().over(Window.partitionBy("bid").orderBy(F.desc("end")))
    return timed.where(F.col("end").isNotNull()).withColumn("__place", place).where("__place = 1").drop("__place")


def repair_table(trips: DataFrame, duration: str = "elapsed", materialize: bool = True) -> DataFrame:
    """Per ridden bike: each distinct destination of its latest trips and its total minutes.

    A bike whose trips tie on the latest end time gives one row per distinct destination;
    a bike with no readable end time gives none. There is no wear threshold.

    Both the minutes per bike and its latest trips shrink before they are joined. With ``materialize`` the narrow
    timed trips are checkpointed first, so an input that is itself a computation (such as
    the deduplicated trips) runs once; pass False when ``trips`` is a stored table.
    """
    timed = with_times(trips)
    minutes = elapsed_minutes("start", "end") if duration == "elapsed" else packed_minutes("start", "end")
    timed = timed.select("bid", "dest", "end", minutes.cast("long").alias("minutes"))
    if materialize:
        timed = timed.checkpoint(eager=True)
    per_bike = timed.groupBy("bid").agg(F.sum("minutes").alias("usedTime"))
    last = _latest_per_bike(timed).select("bid", F.col("dest").alias("lastLocation")).distinct()
    return last.join(per_bike, "bid").select("bid", "lastLocation", "usedTime")


def create_repair_table(store: TableStore, repair: DataFrame) -> DataFrame:
    """Store the repair table as a new table; fails if one already exists."""
    return store.write("repair", repair, key=["bid", "lastLocation"], if_exists="fail", verify_key=False)


def repair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = load_unique_trips(spark, data_dir, ["start_t", "dest", "end_t"])
    return create_repair_table(TableStore.fresh(spark, "repair"), repair_table(trips))


def repair_report_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = load_unique_trips(spark, data_dir, ["start_t", "dest", "end_t"])
    return create_repair_table(TableStore.fresh(spark, "repair-packed"), repair_table(trips, duration="packed"))


def latest_trip_per_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    # Read twice (per-bike maximum, rows at it): checkpoint the deduplicated trips once.
    timed = with_times(load_unique_trips(spark, data_dir), start=False).checkpoint(eager=True)
    return _latest_per_bike(timed).select(*TRIP_FIELDS)


def most_used_bikes(trips: DataFrame, n: int = TOP_BIKES) -> DataFrame:
    """The ``n`` bikes with the most minutes ridden; ties by bid. A top-k report."""
    timed = with_times(trips).where(F.col("start").isNotNull() & F.col("end").isNotNull())
    per_bike = timed.groupBy("bid").agg(
        F.sum(elapsed_minutes("start", "end")).alias("usedTime"),
        F.count(F.lit(1)).alias("trips"),
    )
    top = per_bike.orderBy(F.desc("usedTime"), F.asc("bid")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("usedTime"), F.asc("bid")))
    return top.select(rank.cast("int").alias("rank"), "bid", "usedTime", "trips")


def top_used_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_used_bikes(load_unique_trips(spark, data_dir, ["start_t", "end_t"]))


def bike_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    timed = with_times(load_unique_trips(spark, data_dir, ["start_t", "end_t"]))
    return (
        timed.where(F.col("start").isNotNull())
        .groupBy("bid", F.to_date("start").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum(elapsed_minutes("start", "end")).alias("minutes"),
            F.count_distinct("uid").alias("riders"),
        )
    )


def unridden_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet bikes no trip row names (every trip row counts)."""
    # Distinct ridden bikes first: combined map-side, so the join sees about one row per
    # bike instead of every trip row.
    ridden = read_table(spark, data_dir, "trip_record").select("bid").distinct()
    return read_table(spark, data_dir, "bike").select("bid").join(ridden, "bid", "left_anti")


def unregistered_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip bids missing from the fleet, with trip counts and last read end."""
    trips = with_times(load_unique_trips(spark, data_dir, ["end_t"]), start=False)
    fleet = read_table(spark, data_dir, "bike").select("bid")
    return (
        trips.join(fleet, "bid", "left_anti")
        .groupBy("bid")
        .agg(F.count(F.lit(1)).alias("trips"), F.max("end").alias("last_end"))
    )


_BIKE_ORDER = ["start", "uid", "start_t"]


def relocations(trips: DataFrame) -> DataFrame:
    """Trips that start somewhere other than where the bike's previous trip ended."""
    timed = with_times(trips, end=False).where(F.col("start").isNotNull())
    prev = previous_row(timed, ["bid"], _BIKE_ORDER, time_bucket("start"), ["dest"])
    return prev.where(F.col("prev_dest").isNotNull() & (F.col("origin") != F.col("prev_dest"))).select(
        "bid", "uid", "start_t", "prev_dest", "origin"
    )


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    return relocations(load_unique_trips(spark, data_dir, ["origin", "dest"]))


def dwell_times(trips: DataFrame) -> DataFrame:
    """Per station: how long bikes left there wait for their next ride."""
    timed = with_times(trips).where(F.col("start").isNotNull() & F.col("end").isNotNull())
    prev = previous_row(timed, ["bid"], _BIKE_ORDER, time_bucket("start"), ["dest", "end"])
    waits = prev.where(F.col("prev_end").isNotNull()).select(
        F.col("prev_dest").alias("station"), elapsed_minutes("prev_end", "start").alias("dwell")
    )
    return waits.groupBy("station").agg(
        F.count(F.lit(1)).alias("waits"),
        F.avg("dwell").alias("avg_dwell"),
        F.max("dwell").cast("long").alias("max_dwell"),
    )


def bike_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return dwell_times(load_unique_trips(spark, data_dir, ["dest", "end_t"]))


def overlapping_trips_of_bikes(trips: DataFrame) -> DataFrame:
    timed = with_times(trips).where(F.col("end") > F.col("start"))
    pairs = overlapping_pairs(timed, ["bid"], "start", "end", ["uid", "start_t"], ["uid", "start_t"])
    return pairs.select(
        "bid",
        F.col("uid_a"), F.col("start_t_a").alias("start_a"),
        F.col("uid_b"), F.col("start_t_b").alias("start_b"),
    )


def overlapping_bike_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return overlapping_trips_of_bikes(load_unique_trips(spark, data_dir, ["end_t"]))


def daily_peak_in_use(trips: DataFrame) -> DataFrame:
    """Per day with trip starts: the most trips under way at one instant, and when.

    Only trips that end after they start count, as half-open spans [start, end). Each
    trip adds +1 at its start and -1 at its end; deltas are summed per instant, and a
    zero delta at each day's midnight makes the count carried over from the day before
    part of that day. The running count over instants is an ordered scan split by hour
    bucket, so no single task sorts the whole timeline. ``peak_at`` is the earliest
    instant of the day at which the peak is reached.
    """
    timed = with_times(trips).where(F.col("end") > F.col("start"))
    days = timed.groupBy(F.to_date("start").alias("day")).agg(
        F.count(F.lit(1)).alias("trips_started")
    )
    events = (
        timed.select(F.col("start").alias("t"), F.lit(1).alias("d"))
        .unionByName(timed.select(F.col("end").alias("t"), F.lit(-1).alias("d")))
        .unionByName(days.select(F.to_timestamp("day").alias("t"), F.lit(0).alias("d")))
    )
    instants = events.groupBy("t").agg(F.sum("d").alias("d"))
    counted = running_total(instants, [], ["t"], time_bucket("t"), "d", "in_use")
    peaks = counted.groupBy(F.to_date("t").alias("day")).agg(
        F.max(F.struct(F.col("in_use"), (-F.unix_micros("t")).alias("neg_t"))).alias("peak")
    )
    return days.join(peaks, "day").select(
        "day",
        "trips_started",
        F.col("peak.in_use").cast("long").alias("peak_in_use"),
        F.timestamp_micros(-F.col("peak.neg_t")).alias("peak_at"),
    )


def daily_peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet sizing: per day, the most trips under way at once."""
    return daily_peak_in_use(load_unique_trips(spark, data_dir, ["end_t"]))


# -- Reference SQL (DuckDB) -------------------------------------------------------------

_LAST_DESTINATIONS = """
SELECT DISTINCT bid, dest AS lastLocation, usedTime
FROM (SELECT bid, dest, et, rank() OVER (PARTITION BY bid ORDER BY et DESC NULLS LAST) AS place,
             CAST(sum(minutes) OVER (PARTITION BY bid) AS BIGINT) AS usedTime
      FROM timed)
WHERE place = 1 AND et IS NOT NULL
"""

REPAIR_REPORT_SQL = f"WITH timed AS ({FARED_TRIPS_SQL}) {_LAST_DESTINATIONS}"

REPAIR_REPORT_PACKED_SQL = f"""
WITH ends AS ({TIMED_TRIPS_SQL}),
     timed AS (SELECT fares.bid, fares.dest, ends.et, fares.minutes
               FROM ({TRIP_FARES_PACKED_SQL}) fares JOIN ends USING (bid, uid, start_t))
{_LAST_DESTINATIONS}
"""

LATEST_TRIP_PER_BIKE_SQL = f"""
SELECT bid, uid, origin, start_t, dest, end_t FROM ({TIMED_TRIPS_SQL}) WHERE et IS NOT NULL
QUALIFY rank() OVER (PARTITION BY bid ORDER BY et DESC) = 1
"""

TOP_USED_BIKES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY usedTime DESC, bid) AS INTEGER) AS rank, bid, usedTime, trips
FROM (SELECT bid, CAST(sum(minutes) AS BIGINT) AS usedTime, count(*) AS trips
      FROM ({FARED_TRIPS_SQL}) WHERE st IS NOT NULL AND et IS NOT NULL GROUP BY bid)
ORDER BY usedTime DESC, bid LIMIT 100
"""

BIKE_DAILY_USAGE_SQL = f"""
SELECT bid, CAST(st AS DATE) AS day, count(*) AS trips, CAST(sum(minutes) AS BIGINT) AS minutes,
       count(DISTINCT uid) AS riders
FROM ({FARED_TRIPS_SQL}) WHERE st IS NOT NULL GROUP BY 1, 2
"""

UNRIDDEN_BIKES_SQL = "SELECT bid FROM bike WHERE bid NOT IN (SELECT bid FROM trip_record)"

UNREGISTERED_BIKES_SQL = f"""
SELECT bid, count(*) AS trips, max(et) AS last_end FROM ({TIMED_TRIPS_SQL}) t
WHERE NOT EXISTS (SELECT 1 FROM bike b WHERE b.bid = t.bid) GROUP BY bid
"""

BIKE_RELOCATIONS_SQL = f"""
SELECT bid, uid, start_t, prev_dest, origin FROM (
  SELECT *, lag(dest) OVER (PARTITION BY bid ORDER BY st, uid, start_t) AS prev_dest
  FROM ({TIMED_TRIPS_SQL}) WHERE st IS NOT NULL)
WHERE prev_dest IS NOT NULL AND origin <> prev_dest
"""

BIKE_DWELL_TIMES_SQL = f"""
SELECT dest AS station, count(*) AS waits, avg(dwell) AS avg_dwell, CAST(max(dwell) AS BIGINT) AS max_dwell
FROM (SELECT dest, date_sub('minute', et, lead(st) OVER w) AS dwell, lead(st) OVER w AS next_start
      FROM ({TIMED_TRIPS_SQL}) WHERE st IS NOT NULL AND et IS NOT NULL
      WINDOW w AS (PARTITION BY bid ORDER BY st, uid, start_t))
WHERE next_start IS NOT NULL GROUP BY dest
"""

OVERLAPPING_BIKE_TRIPS_SQL = f"""
WITH t AS (SELECT * FROM ({TIMED_TRIPS_SQL}) WHERE et > st)
SELECT a.bid, a.uid AS uid_a, a.start_t AS start_a, b.uid AS uid_b, b.start_t AS start_b
FROM t a JOIN t b ON a.bid = b.bid AND a.st < b.et AND b.st < a.et
 AND (a.st, a.uid, a.start_t) < (b.st, b.uid, b.start_t)
"""

DAILY_PEAK_TRIPS_IN_PROGRESS_SQL = f"""
WITH t AS (SELECT st, et FROM ({TIMED_TRIPS_SQL}) WHERE et > st),
days AS (SELECT CAST(st AS DATE) AS day, count(*) AS trips_started FROM t GROUP BY 1),
ev AS (SELECT st AS ts, 1 AS d FROM t UNION ALL SELECT et, -1 FROM t
       UNION ALL SELECT CAST(day AS TIMESTAMP), 0 FROM days),
inst AS (SELECT ts, sum(d) AS d FROM ev GROUP BY ts),
run AS (SELECT ts, sum(d) OVER (ORDER BY ts ROWS UNBOUNDED PRECEDING) AS in_use FROM inst),
peak AS (SELECT CAST(ts AS DATE) AS day, max(in_use) AS top FROM run GROUP BY 1)
SELECT days.day, days.trips_started, CAST(peak.top AS BIGINT) AS peak_in_use,
       (SELECT min(r.ts) FROM run r WHERE CAST(r.ts AS DATE) = days.day AND r.in_use = peak.top) AS peak_at
FROM days JOIN peak ON days.day = peak.day
"""
