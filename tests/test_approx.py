"""Approximate and learned queries against the bounds they promise, on the sf0.01 tables."""

from __future__ import annotations

import math
import os
import statistics
from collections import Counter

import pytest

from spokewise.plans import approx, forecasting, graphs
from spokewise.plans.trips import TIMED_TRIPS_SQL
from tests.conftest import data_root, duck

UNIQUE = """SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bid, uid, start_t
            ORDER BY src_file, line_no) AS rn FROM trip_record) WHERE rn = 1"""


def test_distinct_riders_within_error(spark, sf001):
    exact = dict(duck(sf001).execute(f"SELECT origin, count(DISTINCT uid) FROM ({UNIQUE}) GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in approx.approx_distinct_riders_per_station(spark, sf001).collect()}
    assert set(got) == set(exact)
    errs = [abs(got[o] - exact[o]) / exact[o] for o in exact]
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_quantiles_within_rank_error(spark, sf001):
    from spokewise.plans.trips import TIMED_TRIPS_SQL

    rows = duck(sf001).execute(
        f"SELECT origin, list(date_sub('minute', st, et) ORDER BY date_sub('minute', st, et)) "
        f"FROM ({TIMED_TRIPS_SQL}) WHERE st IS NOT NULL AND et IS NOT NULL GROUP BY 1"
    ).fetchall()
    exact = dict(rows)
    got = {r["origin"]: r for r in approx.approx_duration_quantiles(spark, sf001).collect()}
    assert set(got) == set(exact)
    for origin, values in exact.items():
        n = len(values)
        assert got[origin]["n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[origin][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            target = math.ceil(q * n)
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_frequent_routes_bounds(spark, sf001):
    con = duck(sf001)
    n = con.execute(f"SELECT count(*) FROM ({UNIQUE})").fetchone()[0]
    exact = {(o, d): c for o, d, c in con.execute(f"SELECT origin, dest, count(*) FROM ({UNIQUE}) GROUP BY 1, 2").fetchall()}
    got = {(r[0], r[1]): r[2] for r in approx.frequent_routes_approx(spark, sf001).collect()}
    for pair, c in exact.items():
        if c >= 0.001 * n:
            assert pair in got
        if c < 0.0005 * n:
            assert pair not in got
    for pair, est in got.items():
        assert abs(est - exact[pair]) <= 0.0001 * n


def test_sample_is_reproducible_and_sized(spark, sf001):
    a = approx.trip_sample_by_station(spark, sf001)
    b = approx.trip_sample_by_station(spark, sf001)
    rows = a.collect()
    assert sorted(rows) == sorted(b.collect())
    n = duck(sf001).execute(f"SELECT count(*) FROM ({UNIQUE})").fetchone()[0]
    assert abs(len(rows) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert len({(r["bid"], r["uid"], r["start_t"]) for r in rows}) == len(rows)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_duration_model_beats_the_median(spark, scale):
    folder = os.path.join(data_root(), scale)
    timed = TIMED_TRIPS_SQL.replace("trip_record", "dock_trips")
    late = "st >= TIMESTAMP '2021-06-17'"
    rows = duck(folder).execute(
        f"SELECT bid, uid, start_t, date_sub('minute', st, et), {late} FROM ({timed}) WHERE st IS NOT NULL AND et IS NOT NULL"
    ).fetchall()
    got = {(r[0], r[1], r[2]): r[3] for r in forecasting.trip_duration_model(spark, folder).collect()}
    assert set(got) == {row[:3] for row in rows}
    median = statistics.median(row[3] for row in rows if not row[4])
    held_out = [row for row in rows if row[4]]
    error = sum(abs(got[row[:3]] - row[3]) for row in held_out)
    assert error <= 0.8 * sum(abs(median - row[3]) for row in held_out)


def test_destination_model_beats_the_most_frequent_one(spark, sf001):
    rows = duck(sf001).execute(
        f"SELECT bid, uid, start_t, dest, st >= TIMESTAMP '2021-06-17' FROM ({TIMED_TRIPS_SQL}) WHERE st IS NOT NULL"
    ).fetchall()
    got = {(r[0], r[1], r[2]): r[3] for r in forecasting.trip_destination_model(spark, sf001).collect()}
    assert set(got) == {row[:3] for row in rows}
    known = Counter(row[3] for row in rows if not row[4])
    assert set(got.values()) <= set(known)
    held_out = [row for row in rows if row[4]]
    top = known.most_common(1)[0][0]
    assert sum(got[row[:3]] == row[3] for row in held_out) >= 1.3 * sum(top == row[3] for row in held_out)


def test_models_without_past_trips(spark, sf001):
    late = spark.createDataFrame(
        [("b1", "u1", "A", "2021/06/20-08:00:00", "B", "2021/06/20-08:09:00")],
        "bid string, uid string, origin string, start_t string, dest string, end_t string",
    )
    assert forecasting.duration_predictions(late).first()["predicted_minutes"] is None
    assert forecasting.destination_predictions(late).first()["predicted_dest"] is None


def test_duration_model_beats_median_when_features_matter(spark):
    # Made-up trips where the route decides the duration: 'A'->'B' takes about 5
    # minutes, 'C'->'D' about 40, with a few very long outliers.
    import datetime as dt
    import random

    rnd = random.Random(7)
    rows = []
    day0 = dt.datetime(2021, 5, 1, 6, 0, 0)
    for i in range(4000):
        o, d, base = ("A", "B", 5) if i % 2 else ("C", "D", 40)
        start = day0 + dt.timedelta(minutes=23 * i)
        minutes = base + rnd.randint(-3, 3) + (200 if rnd.random() < 0.03 else 0)
        end = start + dt.timedelta(minutes=minutes, seconds=10)
        fmt = "%Y/%m/%d-%H:%M:%S"
        rows.append((f"b{i % 50}", f"u{i}", o, start.strftime(fmt), d, end.strftime(fmt)))
    trips = spark.createDataFrame(rows, "bid string, uid string, origin string, start_t string, dest string, end_t string")
    cutoff = dt.datetime(2021, 6, 17)
    got = {r["uid"]: r["predicted_minutes"] for r in forecasting.duration_predictions(trips).collect()}
    truth = {f"u{i}": (r, day0 + dt.timedelta(minutes=23 * i) >= cutoff) for i, r in enumerate(rows)}
    minutes = {}
    for uid, (r, _) in truth.items():
        s = dt.datetime.strptime(r[3], "%Y/%m/%d-%H:%M:%S")
        e = dt.datetime.strptime(r[5], "%Y/%m/%d-%H:%M:%S")
        minutes[uid] = int((e - s).total_seconds() // 60)
    train = sorted(minutes[u] for u, (_, late) in truth.items() if not late)
    median = train[len(train) // 2]
    test = [u for u, (_, late) in truth.items() if late]
    assert test
    model_mae = sum(abs(got[u] - minutes[u]) for u in test) / len(test)
    base_mae = sum(abs(median - minutes[u]) for u in test) / len(test)
    assert model_mae < base_mae


def test_station_components_are_closed(spark, sf001):
    rows = graphs.station_components(spark, sf001).collect()
    comp = {r["station"]: r["component"] for r in rows}
    con = duck(sf001)
    for o, d in con.execute(f"SELECT DISTINCT origin, dest FROM ({UNIQUE}) WHERE origin <> '' AND dest <> ''").fetchall():
        assert comp[o] == comp[d]
    for r in rows:
        assert r["component"] <= r["station"]
        assert comp[r["component"]] == r["component"]
        assert r["size"] == sum(1 for v in comp.values() if v == r["component"])


def test_rider_groups_are_closed(spark, sf001):
    rows = {r["uid"]: r for r in graphs.rider_bike_components(spark, sf001).collect()}
    con = duck(sf001)
    pairs = con.execute(f"SELECT DISTINCT uid, bid FROM ({UNIQUE})").fetchall()
    by_bike = {}
    for uid, bid in pairs:
        by_bike.setdefault(bid, set()).add(uid)
    for uids in by_bike.values():
        assert len({rows[u]["group_id"] for u in uids}) == 1
    for uid, r in rows.items():
        assert r["group_id"] <= uid
    groups = {}
    for uid, r in rows.items():
        groups.setdefault(r["group_id"], set()).add(uid)
    for gid, members in groups.items():
        assert min(members) == gid
        assert all(rows[u]["riders"] == len(members) for u in members)
        bikes = {b for u, b in pairs if u in members}
        assert all(rows[u]["bikes"] == len(bikes) for u in members)


def test_demand_forecast_covers_next_week(spark, sf001):
    rows = forecasting.station_demand_forecast(spark, sf001).collect()
    assert rows and all(r["expected_departures"] >= 0 for r in rows)
    hours = sorted({r["forecast_hour"] for r in rows})
    assert len(hours) == 7 * 24 and (hours[-1] - hours[0]).days < 7
    assert len(rows) == len(hours) * len({r["origin"] for r in rows})


def test_station_pagerank_matches_exact_solve(spark, sf001):
    import numpy as np

    con = duck(sf001)
    counts = con.execute(f"SELECT origin, dest, count(*) FROM ({UNIQUE}) GROUP BY 1, 2").fetchall()
    nodes = sorted({o for o, _, _ in counts} | {d for _, d, _ in counts})
    index = {s: i for i, s in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for o, d, c in counts:
        w[index[o], index[d]] += c
    out = w.sum(axis=1)
    # r = 0.15/N + 0.85 * (P^T r + dangling mass / N), with sum(r) = 1.
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    dangling = (out == 0).astype(float)
    a = np.eye(n) - 0.85 * (p.T + np.outer(np.ones(n), dangling) / n)
    exact = np.linalg.solve(a, np.full(n, 0.15 / n))
    exact /= exact.sum()
    got = {r["station"]: r["rank"] for r in graphs.station_pagerank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    worst = max(abs(got[s] - exact[index[s]]) / exact[index[s]] for s in nodes)
    assert worst < 1e-6


def test_demand_forecast_beats_a_flat_rate_on_the_next_week(spark, sf001):
    import datetime as dt

    from pyspark.sql import functions as F

    from spokewise.plans.trips import unique_trips, with_times
    from spokewise.sources.tables import read_table

    cutoff = dt.datetime(2021, 6, 10)
    trips = with_times(unique_trips(read_table(spark, sf001, "trip_record"), ["origin"]), end=False)
    past = trips.where(F.col("start") < F.lit(cutoff))
    first = past.agg(F.to_date(F.min("start"))).first()[0]
    forecast = {
        (r["origin"], r["forecast_hour"]): r["expected_departures"]
        for r in forecasting.demand_forecast(past.drop("start"), (first, cutoff.date() - dt.timedelta(days=1))).collect()
    }
    horizon = cutoff + dt.timedelta(days=7)
    actual = {}
    for r in trips.where((F.col("start") >= F.lit(cutoff)) & (F.col("start") < F.lit(horizon))).select(
        "origin", F.date_trunc("hour", "start").alias("h")
    ).groupBy("origin", "h").count().collect():
        actual[(r["origin"], r["h"])] = r["count"]
    # Flat baseline: each station's mean departures per hour over the same four weeks.
    start4 = cutoff - dt.timedelta(days=28)
    flat = {
        r["origin"]: r["count"] / (28 * 24)
        for r in past.where(F.col("start") >= F.lit(start4)).groupBy("origin").count().collect()
    }
    hours = [cutoff + dt.timedelta(hours=i) for i in range(7 * 24)]
    stations = set(flat) | {o for o, _ in actual}
    model_err = base_err = 0.0
    for o in stations:
        for h in hours:
            y = actual.get((o, h), 0)
            model_err += abs(forecast.get((o, h), 0.0) - y)
            base_err += abs(flat.get(o, 0.0) - y)
    assert forecast and model_err < base_err
