"""Runs that start from text files or change a part of a stored table. All rows are made up."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

from pyspark.sql import SparkSession

from spokewise.plans.fares import charge_trips
from spokewise.plans.pipeline import run_daily
from spokewise.plans.stations import daily_stock, rename_stations, standard_names
from spokewise.plans.totals import TOTALS, daily_totals, refresh_totals
from spokewise.plans.trips import with_times
from spokewise.sources.store import TableStore

TRIPS = "bid string, uid string, origin string, start_t string, dest string, end_t string"


def test_a_file_in_many_splits(spark: SparkSession, tmp_path: Path) -> None:
    # Each rider ends three evenings at H and one at K. A later line repeats a key with another station.
    trips = [f"b{i};u{i % 50};A;2021/04/{1 + i % 4:02d}-18:{i // 50 % 60:02d}:00;{'HHHK'[i % 4]};2021/04/01-19:00:00" for i in range(3000)]
    late = [line.replace(";H;", ";Z;") for line in trips]
    for name, lines in (("trips/zone1/a.txt", trips + late), ("riders/zone1/r.txt", ["u1;Ann;1;10\r", "", "u0;Old;2;5", "u99;New"])):
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines), newline="")
    stored = spark.createDataFrame([("u0", "Bo", "3", "7.50")], "uid string, uname string, phone string, balance string")
    record = spark.createDataFrame([], f"{TRIPS}, src_file string, line_no long")
    store = TableStore.fresh(spark, "daily-test")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        riders = run_daily(store, record, stored, str(tmp_path / "trips"), str(tmp_path / "riders")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    places = {f"u{n}": "H" if any(i % 4 < 3 for i in range(n, 3000, 50)) else "K" for n in (0, 1)}
    assert sorted(map(tuple, riders)) == [
        ("u0", "Bo", "3", Decimal("4.50"), places["u0"]), ("u1", "Ann", "1", Decimal("7.00"), places["u1"]), ("u99", "New", "", None, None),
    ]
    written = store.read("record")
    assert written.count() == 3000 and written.where("dest = 'Z' or charge is null").isEmpty()
    assert store.read("repair").count() == 3000


def test_only_touched_days_are_rewritten(spark: SparkSession) -> None:
    def trip(bike: str, day: int) -> tuple:
        return (bike, "u1", "A", f"2021/04/{day:02d}-08:00:00", "B", f"2021/04/{day:02d}-08:40:00")

    store = TableStore.fresh(spark, "totals-test")
    old = charge_trips(spark.createDataFrame([trip("b1", day) for day in range(1, 6)], TRIPS))
    new = charge_trips(spark.createDataFrame([trip("b2", 3), trip("b2", 9)], TRIPS))
    store.write(TOTALS, daily_totals(old), key=["day"], partition_by=["day"])
    before = set(store.read(TOTALS).inputFiles())
    touched = refresh_totals(store, old.union(new), new).collect()
    assert sorted((r.day.day, r.added, r.trips, r.riders, r.fares) for r in touched) == [(3, 1, 2, 1, 4), (9, 1, 1, 1, 2)]
    after = store.read(TOTALS)
    assert sorted((r.day.day, r.trips) for r in after.collect()) == [(1, 1), (2, 1), (3, 2), (4, 1), (5, 1), (9, 1)]
    assert len(before & set(after.inputFiles())) == 4


def test_stock_adds_up_to_all_bikes_left_so_far(spark: SparkSession) -> None:
    rows = [
        ("b1", "u", "A", "s", "B", "2021/04/01-08:00:00"), ("b1", "u", "A", "s", "C", "2021/04/05-08:00:00"),
        ("b2", "u", "A", "s", "B", "2021/04/03-08:00:00"), ("b2", "u", "A", "s", "A", "2021/04/03-08:00:00"),
        ("b3", "u", "A", "s", "A", "2099/04/03-08:00:00"), ("b4", "u", "A", "s", "A", "never"),
    ]
    stock = daily_stock(with_times(spark.createDataFrame(rows, TRIPS))).collect()
    assert sorted((str(r.day), r.station, r.bikes) for r in stock) == [
        ("2021-04-01", "B", 1), ("2021-04-03", "A", 1), ("2021-04-03", "B", 1), ("2021-04-05", "A", 1),
        ("2021-04-05", "C", 1), ("2099-04-03", "A", 2), ("2099-04-03", "C", 1),
    ]


def test_a_standard_name_is_its_own_standard(spark: SparkSession) -> None:
    spelled = ["Café", "cafe ", "cafe ", "CAFE", " cafe", "", "  ", "東门"]
    trips = spark.createDataFrame([("b", f"u{i}", name, "s", name, "e") for i, name in enumerate(spelled)], TRIPS)
    names = standard_names(trips)
    standard = {r.spelling: r.standard for r in names.collect()}
    assert standard == {"Café": "cafe ", "cafe ": "cafe ", "CAFE": "cafe ", " cafe": " cafe", "": "", "  ": "", "東门": "東门"}
    assert {r.dest for r in rename_stations(trips, names).collect()} == set(standard.values())
