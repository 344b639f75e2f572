"""Stations: departures by hour, origin-destination flows, bike flow and stock, and standard names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.functions.times import elapsed_minutes
from spokewise.plans.trips import (
    FARED_TRIPS_SQL,
    TIMED_TRIPS_SQL,
    UNIQUE_TRIPS_SQL,
    load_unique_trips,
    timed_trips,
    with_times,
)
from spokewise.sources.store import TableStore
from spokewise.sources.tables import TRIP_FIELDS, TRIP_KEY

TOP_ROUTES = 20
#: Collation under which the spellings of one station are equal.
SAME_STATION = "UNICODE_CI_AI_RTRIM"


def hourly_departures(trips: DataFrame) -> DataFrame:
    timed = with_times(trips, end=False).where(F.col("start").isNotNull())
    return timed.groupBy("origin", F.hour("start").alias("hour")).agg(
        F.count(F.lit(1)).alias("departures")
    )


def station_hourly_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_departures(load_unique_trips(spark, data_dir, ["origin"]))


def peak_hours(trips: DataFrame) -> DataFrame:
    """Per origin: the busiest start hour (ties to the earliest) and its share.

    One aggregation over the hourly counts: ``max(struct(count, -hour))`` picks the
    highest count and, among equal counts, the smallest hour.
    """
    hourly = hourly_departures(trips)
    per_origin = hourly.groupBy("origin").agg(
        F.max(F.struct(F.col("departures"), (-F.col("hour")).alias("neg_hour"))).alias("peak"),
        F.sum("departures").alias("total"),
    )
    return per_origin.select(
        "origin",
        (-F.col("peak.neg_hour")).cast("int").alias("peak_hour"),
        F.col("peak.departures").alias("departures"),
        (F.col("peak.departures") / F.col("total")).alias("share"),
    )


def peak_hour_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_hours(load_unique_trips(spark, data_dir, ["origin"]))


def origin_destination(trips: DataFrame) -> DataFrame:
    timed = with_times(trips).withColumn("minutes", elapsed_minutes("start", "end"))
    return timed.groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count("minutes").alias("timed"),
        F.avg("minutes").alias("avg_minutes"),
    )


def od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return origin_destination(load_unique_trips(spark, data_dir, ["origin", "dest", "end_t"]))


def busiest_routes(trips: DataFrame, n: int = TOP_ROUTES) -> DataFrame:
    """The ``n`` most travelled (origin, dest) pairs; a top-k report."""
    counts = trips.groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("trips"))
    order = [F.desc("trips"), F.asc("origin"), F.asc("dest")]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "origin", "dest", "trips"
    )


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return busiest_routes(load_unique_trips(spark, data_dir, ["origin", "dest"]))


def net_flow(trips: DataFrame) -> DataFrame:
    """Per station and day: departures (by start date), arrivals (by end date), net.

    Each trip becomes its departure and its arrival in one pass (an array of the two,
    exploded), so the trips are read once; a side whose time does not read is dropped.
    """
    timed = with_times(trips)
    sides = F.array(
        F.struct(F.col("origin").alias("station"), F.to_date("start").alias("day"),
                 F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("dest").alias("station"), F.to_date("end").alias("day"),
                 F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    )
    events = timed.select(F.explode(sides).alias("e")).select("e.*").where(F.col("day").isNotNull())
    flows = events.groupBy("station", "day").agg(
        F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals")
    )
    return flows.withColumn("net", F.col("arrivals") - F.col("departures"))


def station_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return net_flow(load_unique_trips(spark, data_dir, ["origin", "dest", "end_t"]))


def rebalancing_needs(flows: DataFrame) -> DataFrame:
    """Per station, from its daily net flow: active days, days losing and gaining bikes,
    the total net, and the worst day (most bikes lost; ties to the earliest day).

    Stations that lose bikes on most days are where trucks must bring bikes back. One
    aggregation over the (station, day) rows, which combine map-side.
    """
    per_station = flows.groupBy("station").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("net") < 0).alias("losing_days"),
        F.count_if(F.col("net") > 0).alias("gaining_days"),
        F.sum("net").cast("long").alias("total_net"),
        F.min(F.struct("net", "day")).alias("__worst"),
    )
    return per_station.select(
        "station", "days", "losing_days", "gaining_days", "total_net",
        F.col("__worst.net").alias("worst_net"), F.col("__worst.day").alias("worst_day"),
    )


def station_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebalancing_needs(net_flow(load_unique_trips(spark, data_dir, ["origin", "dest", "end_t"])))


def daily_stock(timed: DataFrame) -> DataFrame:
    """Bikes standing at each station at the end of every day on which some trip ends.

    A bike stands where its latest-ended trip left it, ties to the smallest station. Each move is
    one bike more at a station from that day on and one less from the bike's next move; sums over
    the days give the stock, and stretches without a move are filled in. Only days are sorted
    within a bike or a station, never trips.
    """
    ended = timed.where("end is not null").select("bid", "dest", F.to_date("end").alias("day"), "end")
    latest = ended.groupBy("bid", "day").agg(F.min(F.struct(-F.unix_micros("end"), "dest")).alias("last")).checkpoint()
    days = latest.select("day").distinct()
    # One row for each day.
    numbered = days.select("day", F.row_number().over(Window.orderBy("day")).alias("nth")).checkpoint()
    places = latest.join(F.broadcast(numbered), "day").select("bid", "nth", F.col("last.dest").alias("station"))
    moves = Window.partitionBy("bid").orderBy("nth")
    stays = places.withColumn("left", F.lead("nth").over(moves))
    changes = stays.select(
        F.explode(F.array(
            F.struct("station", "nth", F.lit(1).alias("change")),
            F.struct("station", F.col("left").alias("nth"), F.lit(-1).alias("change")),
        )).alias("move")
    ).select("move.*").where("nth is not null")
    net = changes.groupBy("station", "nth").agg(F.sum("change").alias("change"))
    by_day = Window.partitionBy("station").orderBy("nth")
    levels = net.select(
        "station", "nth", F.sum("change").over(by_day).alias("bikes"), F.lead("nth").over(by_day).alias("next")
    ).where("bikes > 0")
    until = F.coalesce(F.col("next") - 1, F.lit(numbered.count()))
    filled = levels.select("station", "bikes", F.explode(F.sequence("nth", until)).alias("nth"))
    return filled.join(F.broadcast(numbered), "nth").select("day", "station", F.col("bikes").cast("long").alias("bikes"))


def station_stock_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where all bikes stand at the end of each day."""
    return daily_stock(timed_trips(spark, data_dir, ["dest", "end_t"]))


def standard_names(trips: DataFrame) -> DataFrame:
    """Each spelling of a station with its standard name and its uses as origin or destination.

    Spellings that differ in case, accents or trailing spaces alone name one station. Its most used
    spelling is the standard, ties to the smallest.
    """
    used = trips.select(F.explode(F.array("origin", "dest")).alias("spelling")).groupBy("spelling").agg(
        F.count(F.lit(1)).alias("uses")
    )
    station = Window.partitionBy(F.collate("spelling", SAME_STATION)).orderBy(F.desc("uses"), "spelling")
    return used.select("spelling", F.first("spelling").over(station).alias("standard"), "uses")


def rename_stations(trips: DataFrame, names: DataFrame) -> DataFrame:
    """Trips with the standard names of both their stations."""
    for column in ("origin", "dest"):
        standard = names.select(F.col("spelling").alias(column), F.col("standard").alias("__standard"))
        trips = trips.join(standard, column).withColumn(column, F.col("__standard")).drop("__standard")
    return trips.select(*TRIP_FIELDS)


def station_standard_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trip table with standard station names; returns the names."""
    store = TableStore.fresh(spark, "station-names")
    trips = load_unique_trips(spark, data_dir).checkpoint()
    names = store.write("station_names", standard_names(trips), key=["spelling"], verify_key=False)
    store.write("record", rename_stations(trips, names), key=TRIP_KEY, verify_key=False)
    return names


# -- Reference SQL (DuckDB) -------------------------------------------------------------

STATION_STOCK_DAILY_SQL = f"""
WITH t AS (SELECT bid, dest, et FROM ({TIMED_TRIPS_SQL}) WHERE et IS NOT NULL),
days AS (SELECT DISTINCT CAST(et AS DATE) AS day FROM t),
l AS (SELECT day, bid, (SELECT dest FROM t WHERE t.bid = b.bid AND CAST(t.et AS DATE) <= day
                        ORDER BY et DESC, dest LIMIT 1) AS station
      FROM days CROSS JOIN (SELECT DISTINCT bid FROM t) b)
SELECT day, station, count(*) AS bikes FROM l WHERE station IS NOT NULL GROUP BY 1, 2
"""

STATION_STANDARD_NAMES_SQL = f"""
WITH u AS (SELECT spelling, count(*) AS uses, lower(strip_accents(rtrim(spelling, ' '))) AS station
           FROM (SELECT unnest([origin, dest]) AS spelling FROM ({UNIQUE_TRIPS_SQL})) GROUP BY spelling)
SELECT spelling, (SELECT b.spelling FROM u b WHERE b.station = a.station ORDER BY uses DESC, b.spelling LIMIT 1) AS standard,
       uses
FROM u a
"""

STATION_HOURLY_DEPARTURES_SQL = f"""
SELECT origin, CAST(hour(st) AS INTEGER) AS hour, count(*) AS departures
FROM ({TIMED_TRIPS_SQL}) WHERE st IS NOT NULL GROUP BY 1, 2
"""

PEAK_HOUR_PER_STATION_SQL = f"""
SELECT origin, hour AS peak_hour, departures, departures / total AS share FROM (
  SELECT *, row_number() OVER (PARTITION BY origin ORDER BY departures DESC, hour) AS rn,
         sum(departures) OVER (PARTITION BY origin) AS total
  FROM ({STATION_HOURLY_DEPARTURES_SQL}))
WHERE rn = 1
"""

OD_MATRIX_SQL = f"""
SELECT origin, dest, count(*) AS trips, count(minutes) AS timed, avg(minutes) AS avg_minutes
FROM ({FARED_TRIPS_SQL}) GROUP BY 1, 2
"""

TOP_ROUTES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY trips DESC, origin, dest) AS INTEGER) AS rank, origin, dest, trips
FROM (SELECT origin, dest, count(*) AS trips FROM ({UNIQUE_TRIPS_SQL}) GROUP BY 1, 2)
ORDER BY trips DESC, origin, dest LIMIT 20
"""

STATION_NET_FLOW_SQL = f"""
WITH t AS ({TIMED_TRIPS_SQL}),
d AS (SELECT origin AS station, CAST(st AS DATE) AS day, count(*) AS n FROM t WHERE st IS NOT NULL GROUP BY 1, 2),
a AS (SELECT dest AS station, CAST(et AS DATE) AS day, count(*) AS n FROM t WHERE et IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(d.station, a.station) AS station, coalesce(d.day, a.day) AS day,
       coalesce(d.n, 0) AS departures, coalesce(a.n, 0) AS arrivals,
       coalesce(a.n, 0) - coalesce(d.n, 0) AS net
FROM d FULL OUTER JOIN a ON d.station = a.station AND d.day = a.day
"""

STATION_REBALANCING_SQL = f"""
WITH f AS ({STATION_NET_FLOW_SQL}),
m AS (SELECT station, min(net) AS worst FROM f GROUP BY station)
SELECT f.station, count(*) AS days, count(*) FILTER (WHERE f.net < 0) AS losing_days,
       count(*) FILTER (WHERE f.net > 0) AS gaining_days, CAST(sum(f.net) AS BIGINT) AS total_net,
       m.worst AS worst_net, min(f.day) FILTER (WHERE f.net = m.worst) AS worst_day
FROM f JOIN m ON f.station = m.station GROUP BY f.station, m.worst
"""
