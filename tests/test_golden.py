"""Small hand-built cases for the trip, rider and repair rules, including odd rows."""

from __future__ import annotations

from decimal import Decimal

import pytest

from spokewise.plans.fares import charge_trips
from spokewise.plans.fleet import repair_table
from spokewise.plans.riders import set_home_locations
from spokewise.plans.trips import unique_trips

# Made-up trip lines: duplicate keys, a bad end time, unpadded times, midnight, ties.
RECORD = """b1;u1;A;2017/10/01-08:00:00;B;2017/10/01-08:30:59
b1;u1;B;2017/10/01-17:29:00;H;2017/10/01-18:00:00
b2;u1;C;2017/10/02-19:00:00;H;2017/10/02-20:00:00
b2;u1;H;2017/10/03-20:00:00;C;2017/10/03-21:15:00
b3;u2;A;2017/10/01-18:55:00;E;2017/10/01-19:05:00
b3;u2;E;2017/10/02-22:00:00;D;2017/10/02-23:30:00
b3;u3;E;2017/10/02-21:59:00;F;2017/10/02-23:30:00
b4;u4;A;2017/10/01-23:50:00;G;2017/10/02-00:10:00
b5;u4;G;2017/10/03-09:00:00;A;bad
b4;u9;G;2017/10/4-18:5:0;A;2017/10/4-18:10:0
b1;u1;Z;2017/10/01-08:00:00;Z;2017/10/01-23:00:00"""

USERS = [("u1", "Ann", "100", "50"), ("u2", "Bo", "101", "12.5"), ("u3", "Cy", "102", "2"),
         ("u4", "Di", "103", "20"), ("u5", "Ed", "104", "7")]


@pytest.fixture(scope="module")
def trips(spark):
    rows = [tuple(line.split(";")) + ("record.txt", i) for i, line in enumerate(RECORD.splitlines(), 1)]
    df = spark.createDataFrame(
        rows, "bid string, uid string, origin string, start_t string, dest string, end_t string, "
        "src_file string, line_no bigint",
    )
    return unique_trips(df)


@pytest.fixture(scope="module")
def users(spark):
    return spark.createDataFrame(USERS, "uid string, uname string, phone string, balance string")


def test_repeated_key_keeps_first_line(trips):
    b1 = {r["start_t"]: r["dest"] for r in trips.where("bid = 'b1'").collect()}
    assert b1["2017/10/01-08:00:00"] == "B"
    assert trips.count() == 10


@pytest.mark.parametrize("duration,expected", [
    ("elapsed", {1: (30, 1), 2: (31, 2), 3: (60, 2), 4: (75, 3), 5: (10, 1), 6: (90, 3), 7: (91, 4),
                 8: (20, 1), 9: (None, 4), 10: (5, 1)}),
    ("packed", {1: (30, 1), 2: (None, 4), 3: (0, 1), 4: (15, 1), 5: (50, 2), 6: (30, 1), 7: (None, 4),
                8: (None, 4), 9: (None, 4), 10: (5, 1)}),
])
def test_fares(trips, duration, expected):
    lines = RECORD.splitlines()
    got = {(r["bid"], r["uid"], r["start_t"]): (r["minutes"], r["charge"])
           for r in charge_trips(trips, duration).collect()}
    for line_no, want in expected.items():
        bid, uid, _, start_t, _, _ = lines[line_no - 1].split(";")
        assert got[(bid, uid, start_t)] == want, line_no


def test_home_locations_with_fee(users, trips):
    got = {r["uid"]: (r["location"], r["balance"]) for r in set_home_locations(users, trips, fee=3).collect()}
    assert got == {
        "u1": ("H", Decimal("47.00")), "u2": ("D", Decimal("9.50")), "u3": ("F", Decimal("-1.00")),
        "u4": (None, Decimal("20.00")), "u5": (None, Decimal("7.00")),
    }


def test_home_locations_without_fee_keep_balance(users, trips):
    got = {r["uid"]: r["balance"] for r in set_home_locations(users, trips).collect()}
    assert got["u1"] == Decimal("50.00") and got["u2"] == Decimal("12.50")


@pytest.mark.parametrize("duration,used", [
    ("elapsed", {"b1": 61, "b2": 135, "b3": 191, "b4": 25}),
    ("packed", {"b1": 30, "b2": 15, "b3": 80, "b4": 5}),
])
def test_repair_report(trips, duration, used):
    rows = sorted((r["bid"], r["lastLocation"], r["usedTime"]) for r in repair_table(trips, duration).collect())
    assert rows == sorted([
        ("b1", "H", used["b1"]), ("b2", "C", used["b2"]), ("b3", "D", used["b3"]),
        ("b3", "F", used["b3"]), ("b4", "A", used["b4"]),
    ])


def test_collated_home_location_groups_case_accents_and_trailing_spaces(spark):
    from spokewise.plans.riders import set_home_locations_collated

    # Made-up trips: the first two lines share a key once case and trailing spaces are
    # ignored, so the second is dropped; 'Ash Loop', 'ash loop ' and 'Ásh Loop' are one
    # destination and tie with 'Elm' at three evening trips each.
    lines = [
        ("b1", "U1 ", "A", "2021/04/01-19:00:00", "Ash Loop", "2021/04/01-19:10:00"),
        ("B1", "u1", "A", "2021/04/01-19:00:00", "Xyz", "2021/04/01-19:20:00"),
        ("b2", "u1", "A", "2021/04/02-19:00:00", "ash loop ", "2021/04/02-19:30:00"),
        ("b3", "u1", "A", "2021/04/03-19:00:00", "Ásh Loop", "2021/04/03-19:30:00"),
        ("b4", "u1", "A", "2021/04/04-19:00:00", "Elm", "2021/04/04-19:30:00"),
        ("b5", "u1", "A", "2021/04/05-19:00:00", "Elm", "2021/04/05-19:30:00"),
        ("b6", "u1", "A", "2021/04/06-19:00:00", "ELM", "2021/04/06-19:30:00"),
        ("b7", "u1", "A", "2021/04/07-09:00:00", "Xyz", "2021/04/07-09:30:00"),
    ]
    record = spark.createDataFrame(
        [line + ("f.txt", i) for i, line in enumerate(lines, 1)],
        "bid string, uid string, origin string, start_t string, dest string, end_t string, "
        "src_file string, line_no bigint",
    )
    users = spark.createDataFrame([("u1", "Ann", "1", " 7 "), ("u2", "Bo", "2", "N/A")],
                                  "uid string, uname string, phone string, balance string")
    got = {r["uid"]: (r["location"], r["balance"]) for r in set_home_locations_collated(users, record).collect()}
    assert got["u1"][0] in {"Ash Loop", "ash loop ", "Ásh Loop"}
    assert got["u1"][1] == Decimal("7.00")
    assert got["u2"] == (None, None)
