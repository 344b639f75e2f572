"""Where riders find no bike, and how trucks bring bikes back overnight."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.times import elapsed_minutes
from spokewise.operators.ordered import previous_row, running_total, time_bucket
from spokewise.plans.trips import TIMED_TRIPS_SQL, timed_trips, unique_trips, with_times
from spokewise.session import use_utc
from spokewise.sources.tables import read_table

DAY_SECONDS = 86_400
#: Minutes that a truck needs between two docks that no trip has joined.
UNKNOWN_MINUTES = 60
#: Minutes by which a path must be shorter to replace another.
TOLERANCE = 1e-6


def whole_trips(timed: DataFrame) -> DataFrame:
    """Trips with readable times that don't end before they start."""
    return timed.where(F.col("start") <= F.col("end"))


def bike_stays(trips: DataFrame, first: F.Column, last: F.Column) -> DataFrame:
    """Each time that a bike stood at a station, as ``station``, ``since`` and ``until``.

    Bikes wait at the origin of their first trip from ``first`` on, and after their last trip until
    ``last``. A bike whose next trip starts before this one ends was not left anywhere.
    """
    order = ["start", "uid", "start_t"]
    earlier = previous_row(trips, ["bid"], order, time_bucket("start"), ["dest", "end"])
    begun = earlier.select(
        F.when(F.col("prev_end").isNull(), F.col("origin")).otherwise(F.col("prev_dest")).alias("station"),
        F.coalesce("prev_end", first).alias("since"), F.col("start").alias("until"),
    )
    final = trips.groupBy("bid").agg(F.max(F.struct(*order, "dest", "end")).alias("trip"))
    left = final.select(F.col("trip.dest").alias("station"), F.col("trip.end").alias("since"), last.alias("until"))
    return begun.unionByName(left).where(F.col("since") < F.col("until"))


def empty_times(trips: DataFrame) -> DataFrame:
    """Per station, the minutes without any bike there and the longest such stretch.

    A station's bikes are counted up and down at the seconds at which they come and go. Both the
    count and the step before are found in day-long parts, so a busy station is spread over tasks.
    """
    trips = trips.checkpoint()
    bounds = trips.agg(F.min("start").alias("first"), F.max("end").alias("last")).first()
    first, last = (F.lit(bound).cast("timestamp") for bound in bounds)
    stays = bike_stays(trips, first, last)
    stations = trips.select(F.explode(F.array("origin", "dest")).alias("station")).distinct()

    def steps(rows: DataFrame, *changes: tuple[F.Column, int]) -> DataFrame:
        moments = F.array(*[F.struct(at.alias("at"), F.lit(change).alias("change")) for at, change in changes])
        return rows.select("station", F.inline(moments))

    changes = steps(stays, (F.col("since"), 1), (F.col("until"), -1)).unionByName(steps(stations, (first, 0), (last, 0)))
    net = changes.groupBy("station", "at").agg(F.sum("change").alias("change"))
    day = time_bucket("at", DAY_SECONDS)
    counted = running_total(net, ["station"], ["at"], day, "change", "bikes")
    spans = previous_row(counted, ["station"], ["at"], day, ["at"])
    seconds = F.when(F.col("bikes") == F.col("change"), F.unix_seconds("at") - F.unix_seconds("prev_at"))

    def minutes(total: F.Column) -> F.Column:
        return F.floor(F.coalesce(total, F.lit(0)) / 60).cast("long")

    return spans.groupBy("station").agg(
        minutes(F.sum(seconds)).alias("empty_minutes"), minutes(F.max(seconds)).alias("longest_minutes")
    )


def station_empty_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each station stood without a single bike."""
    return empty_times(whole_trips(timed_trips(spark, data_dir)))


def cheapest_moves(gives: np.ndarray, takes: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Bikes to move from each giver to each taker, all of them, at the least total cost.

    Bikes are sent along the cheapest path again and again, where a path may take back moves that
    were planned before. The plan is the cheapest for what it has moved at every step.
    """
    moves = np.zeros(costs.shape, dtype=np.int64)
    gives, takes = gives.copy(), takes.copy()
    while gives.any():
        giver, taker = np.where(gives > 0, 0.0, np.inf), np.full(len(takes), np.inf)
        best, came_from = np.full(len(takes), -1), np.full(len(gives), -1)
        while True:
            # Predecessors change only where a path gets shorter: an equal one may lead back here.
            through = giver[:, None] + costs
            nearer = through.min(axis=0) < taker - TOLERANCE
            best[nearer], taker[nearer] = through.argmin(axis=0)[nearer], through.min(axis=0)[nearer]
            returned = np.where(moves > 0, taker - costs, np.inf)
            shorter = returned.min(axis=1) < giver - TOLERANCE
            if not shorter.any():
                break
            came_from[shorter], giver[shorter] = returned.argmin(axis=1)[shorter], returned.min(axis=1)[shorter]
        end = int(np.where(takes > 0, taker, np.inf).argmin())
        path, start = [(int(best[end]), end)], int(best[end])
        bikes = takes[end]
        while came_from[start] >= 0:
            back = int(came_from[start])
            bikes = min(bikes, moves[start, back])
            path += [(start, back), (int(best[back]), back)]
            start = int(best[back])
        bikes = min(bikes, gives[start])
        for step, pair in enumerate(path):
            moves[pair] += -bikes if step % 2 else bikes
        gives[start] -= bikes
        takes[end] -= bikes
    return moves


def plan_night(docks: pd.DataFrame) -> pd.DataFrame:
    """One day's moves from its docks' surpluses and the minutes from each dock to others."""
    docks = docks.sort_values("dock")
    givers, takers = docks[docks.surplus > 0], docks[docks.surplus < 0]
    known = [{route["dest"]: route["minutes"] for route in ([] if routes is None else routes)} for routes in givers.routes]
    costs = np.array([[minutes.get(dock, UNKNOWN_MINUTES) for dock in takers.dock] for minutes in known], dtype=float)
    moves = cheapest_moves(givers.surplus.to_numpy(), -takers.surplus.to_numpy(), costs)
    start, end = np.nonzero(moves)
    return pd.DataFrame({
        "day": docks.day.iloc[0], "from_dock": givers.dock.to_numpy()[start],
        "to_dock": takers.dock.to_numpy()[end], "bikes": moves[start, end],
    })


def overnight_moves(trips: DataFrame) -> DataFrame:
    """Per day, the moves that give every dock back the bikes it lost, with the least driving.

    A move costs the median minutes of all trips that way. A day is planned in one task, which gets
    a row for each dock that has bikes to give or take, never the trips themselves.
    """
    trips = trips.select("origin", "dest", F.to_date("start").alias("day"), elapsed_minutes("start", "end").alias("minutes"))
    trips = trips.checkpoint()
    ends = F.array(F.struct(F.col("dest").alias("dock"), F.lit(1).alias("change")),
                   F.struct(F.col("origin").alias("dock"), F.lit(-1).alias("change")))
    surplus = trips.select("day", F.inline(ends)).groupBy("day", "dock").agg(F.sum("change").alias("surplus"))
    medians = trips.groupBy("origin", "dest").agg(F.median("minutes").alias("minutes"))
    routes = medians.groupBy(F.col("origin").alias("dock")).agg(F.collect_list(F.struct("dest", "minutes")).alias("routes"))
    docks = surplus.where("surplus <> 0").join(routes, "dock", "left")
    return docks.groupBy("day").applyInPandas(plan_night, "day date, from_dock string, to_dock string, bikes long")


def overnight_bike_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each night's truck moves between the docks."""
    use_utc(spark)
    return overnight_moves(whole_trips(with_times(unique_trips(read_table(spark, data_dir, "dock_trips")))))


# -- Reference SQL (DuckDB) -------------------------------------------------------------

STATION_EMPTY_TIME_SQL = f"""
WITH t AS (SELECT * FROM ({TIMED_TRIPS_SQL}) WHERE st <= et),
p AS (SELECT min(st) AS a, max(et) AS z FROM t),
o AS (SELECT *, lead(st) OVER w AS next, row_number() OVER w AS nth FROM t WINDOW w AS (PARTITION BY bid ORDER BY st, uid, start_t)),
s AS (SELECT dest AS station, et AS since, coalesce(next, z) AS until FROM o, p
      UNION ALL SELECT origin, a, st FROM o, p WHERE nth = 1),
r AS (SELECT station, since, until FROM s WHERE since < until
      UNION ALL SELECT DISTINCT unnest([origin, dest]), z, z FROM t, p),
g AS (SELECT station, date_diff('second', coalesce(max(until) OVER (PARTITION BY station ORDER BY since, until
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), a), since) AS gap FROM r, p)
SELECT station, CAST(sum(greatest(gap, 0)) // 60 AS BIGINT) AS empty_minutes,
       CAST(max(greatest(gap, 0)) // 60 AS BIGINT) AS longest_minutes
FROM g GROUP BY station
"""
