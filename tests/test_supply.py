"""Truck moves are the cheapest that even out the docks. All trips but the stored ones are made up."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import permutations

import numpy as np
from pyspark.sql import SparkSession

from spokewise.plans import history, publishing, supply
from tests.conftest import duck

TIMED = "bid string, uid string, start_t string, origin string, dest string, start timestamp, end timestamp"


def trip(bike: str, rider: str, origin: str, dest: str, start: int, minutes: int) -> tuple:
    begun = dt.datetime(2021, 4, 1) + dt.timedelta(minutes=start)
    return bike, rider, str(start), origin, dest, begun, begun + dt.timedelta(minutes=minutes)


def test_moves_equal_the_best_of_all_assignments() -> None:
    drawn = np.random.default_rng(5)
    for _ in range(150):
        gives = drawn.integers(1, 3, drawn.integers(1, 4))
        takers = drawn.integers(1, gives.sum() + 1)
        takes = 1 + np.bincount(drawn.integers(0, takers, gives.sum() - takers), minlength=takers)
        costs = drawn.integers(1, 9, (len(gives), takers)).astype(float)
        moves = supply.cheapest_moves(gives, takes, costs)
        assert (moves >= 0).all() and (moves.sum(axis=1) == gives).all() and (moves.sum(axis=0) == takes).all()
        one_by_one = np.repeat(np.arange(len(gives)), gives)
        ends = permutations(np.repeat(np.arange(takers), takes))
        assert (moves * costs).sum() == min(costs[one_by_one, list(order)].sum() for order in ends)


def test_stored_docks_get_back_what_they_lost(spark: SparkSession, sf001: str) -> None:
    moved: Counter = Counter()
    for row in supply.overnight_bike_moves(spark, sf001).collect():
        assert row.bikes > 0 and row.from_dock != row.to_dock
        moved[row.day, row.from_dock] += row.bikes
        moved[row.day, row.to_dock] -= row.bikes
    timed = supply.TIMED_TRIPS_SQL.replace("trip_record", "dock_trips")
    surplus = duck(sf001).execute(f"""
        SELECT day, dock, sum(n) FROM (
          SELECT CAST(st AS DATE) AS day, unnest([origin, dest]) AS dock, unnest([-1, 1]) AS n FROM ({timed}) WHERE st <= et)
        GROUP BY 1, 2 HAVING sum(n) <> 0""").fetchall()
    assert {place: n for place, n in moved.items() if n} == {(day, dock): n for day, dock, n in surplus}


def test_routes_without_trips_take_an_hour(spark: SparkSession) -> None:
    # a gives two bikes; the trip from b to c makes that way known, but b has none to give.
    trips = [trip("1", "u", "c", "a", 0, 5), trip("2", "u", "b", "a", 0, 5), trip("3", "u", "b", "b", 9, 5)]
    moves = supply.overnight_moves(spark.createDataFrame(trips, TIMED)).collect()
    assert {(r.from_dock, r.to_dock, r.bikes) for r in moves} == {("a", "b", 1), ("a", "c", 1)}
    assert supply.overnight_moves(spark.createDataFrame([], TIMED)).count() == 0


def test_a_station_is_empty_between_bikes(spark: SparkSession) -> None:
    trips = [
        trip("1", "u", "a", "b", 10, 10),  # a is left at 10, b reached at 20
        trip("1", "u", "b", "a", 30, 10),  # b stands empty until 20 and from 30, a from 10 to 40
        trip("2", "v", "c", "c", 0, 100),  # c has its bike only at the very end
    ]
    rows = supply.empty_times(spark.createDataFrame(trips, TIMED)).collect()
    assert {tuple(r) for r in rows} == {("a", 30, 30), ("b", 90, 70), ("c", 100, 100)}
    assert supply.empty_times(spark.createDataFrame([], TIMED)).count() == 0


def test_small_groups_are_counted_together(spark: SparkSession) -> None:
    # Six riders go from a to b, but only four at the same hour; "r0 " is the account r0.
    trips = [trip("1", f"r{i}", "a", "b", 60 * (i > 3), 5) for i in range(6)]
    trips += [trip("2", "r0 ", "a", "c", 0, 5), trip("3", "r0", "a", "c", 0, 5)]
    rows = publishing.publishable_counts(spark.createDataFrame(trips, TIMED)).collect()
    assert [tuple(r) for r in rows] == [(2, "a", "b", None, 6)]


def test_return_to_an_older_name_is_a_version(spark: SparkSession) -> None:
    # Made-up riders: Ann marries and goes back to her name; the phone of the new rider is missing.
    riders = spark.createDataFrame([("1", "Ann A", "5")], "uid string, uname string, phone string")
    lines = [("f", 1, "1;Ann A;5;0"), ("f", 2, "1;Ann B;5;0\r"), ("g", 1, "1;Ann A;5"), ("g", 2, ""), ("g", 3, r"2;\N")]
    table = history.rider_versions(riders, spark.createDataFrame(lines, "src_file string, line_no long, line string"))
    assert {tuple(r) for r in table.collect()} == {
        ("1", 1, "Ann A", "5", None, None, "f", 2), ("1", 2, "Ann B", "5", "f", 2, "g", 1),
        ("1", 3, "Ann A", "5", "g", 1, None, None), ("2", 1, "", "", "g", 3, None, None),
    }
