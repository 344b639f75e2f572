"""Hand-built cases for the operational reports: fare drift, monthly riders, peak trips."""

from __future__ import annotations

import datetime as dt

from spokewise.plans.fares import fare_drift
from spokewise.plans.fleet import daily_peak_in_use
from spokewise.plans.riders import active_riders_by_month

TRIPS = "bid string, uid string, origin string, start_t string, dest string, end_t string"


def test_fare_drift_counts_repeats_and_skips_unbilled(spark):
    t = dt.datetime
    # Made-up rentals: a fare that changed, an open rental, a repeated row, a promotional
    # ride that ends before it starts, and a rider never billed.
    rows = [
        ("r1", t(2021, 4, 1, 8, 0), t(2021, 4, 1, 8, 30, 59, 999999), 1),
        ("r1", t(2021, 4, 1, 8, 0), t(2021, 4, 1, 9, 0, 0, 1), 1),
        ("r1", t(2021, 4, 1, 8, 0), t(2021, 4, 1, 9, 0, 0, 1), 1),
        ("r1", t(2021, 4, 2, 8, 0), None, None),
        ("r2", t(2021, 4, 1, 10, 0), t(2021, 4, 1, 9, 0), 0),
        ("r3", t(2021, 4, 1, 10, 0), t(2021, 4, 1, 10, 5), None),
    ]
    rent = spark.createDataFrame(rows, "uid string, start_time timestamp_ntz, end_time timestamp_ntz, charge int")
    got = {r["uid"]: tuple(r)[1:] for r in fare_drift(rent).collect()}
    assert got == {
        "r1": (4, 3, 2, 3, 5, 2),
        "r2": (1, 1, 1, 0, 1, 1),
        "r3": (1, 0, 0, 0, 0, 0),
    }


def test_monthly_riders_split_new_and_returning(spark):
    # Made-up trips: unpadded times, a trip at the last second of a month, an unreadable
    # start that must not make its rider active.
    rows = [
        ("b1", "u1", "A", "2021/04/03-08:00:00", "B", ""),
        ("b2", "u1", "A", "2021/04/20-09:00:00", "B", ""),
        ("b1", "u1", "A", "2021/5/1-0:0:0", "B", ""),
        ("b3", "u2", "A", "2021/05/31-23:59:59", "B", ""),
        ("b4", "u3", "A", "bad", "B", ""),
        ("b5", "u2", "A", "2021/06/01-00:00:00", "B", ""),
    ]
    got = {str(r["month"]): tuple(r)[1:] for r in active_riders_by_month(spark.createDataFrame(rows, TRIPS)).collect()}
    assert got == {
        "2021-04-01": (1, 1, 0, 2),
        "2021-05-01": (2, 1, 1, 2),
        "2021-06-01": (1, 0, 1, 1),
    }


def test_daily_peak_carries_over_midnight_and_uses_half_open_spans(spark):
    # Made-up trips: one crossing midnight, one ending exactly when another starts at
    # midnight, two overlapping late trips, an unreadable end and a trip ending before
    # it starts (neither counts).
    rows = [
        ("b1", "u1", "A", "2021/10/01-08:00:00", "B", "2021/10/01-08:30:59"),
        ("b4", "u4", "A", "2021/10/01-23:50:00", "G", "2021/10/02-00:10:00"),
        ("b2", "u1", "C", "2021/10/02-19:00:00", "H", "2021/10/02-20:00:00"),
        ("b3", "u3", "E", "2021/10/02-21:59:00", "F", "2021/10/02-23:30:00"),
        ("b3", "u2", "E", "2021/10/02-22:00:00", "D", "2021/10/02-23:30:00"),
        ("b5", "u4", "G", "2021/10/03-09:00:00", "A", "bad"),
        ("b6", "u5", "G", "2021/10/03-10:00:00", "A", "2021/10/03-09:00:00"),
        ("b7", "u6", "A", "2021/10/05-23:00:00", "B", "2021/10/06-00:00:00"),
        ("b8", "u7", "B", "2021/10/06-00:00:00", "C", "2021/10/06-00:30:00"),
    ]
    got = {
        str(r["day"]): (r["trips_started"], r["peak_in_use"], r["peak_at"].strftime("%H:%M:%S"))
        for r in daily_peak_in_use(spark.createDataFrame(rows, TRIPS)).collect()
    }
    assert got == {
        "2021-10-01": (2, 1, "08:00:00"),
        "2021-10-02": (3, 2, "22:00:00"),
        "2021-10-05": (1, 1, "23:00:00"),
        "2021-10-06": (1, 1, "00:00:00"),
    }
