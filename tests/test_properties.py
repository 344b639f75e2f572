"""Laws the jobs must keep on the stored tables, whatever the data."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from spokewise.plans.fares import refare_rentals
from spokewise.plans.ingest import merge_trip_lines
from spokewise.plans.riders import set_home_locations
from spokewise.plans.trips import unique_trips
from spokewise.plans.wallets import charge_totals, settle
from spokewise.sources.tables import read_table


def test_updates_keep_every_rider_row(spark, sf001):
    users = read_table(spark, sf001, "user_info")
    trips = unique_trips(read_table(spark, sf001, "trip_record"))
    updated = set_home_locations(users, trips, fee=3)
    assert updated.count() == users.count()
    assert updated.select("uid").distinct().count() == users.count()


def test_settlement_removes_exactly_the_matched_totals(spark, sf001):
    wallets = read_table(spark, sf001, "user_money")
    totals = charge_totals(refare_rentals(read_table(spark, sf001, "rent")))
    settled = settle(wallets, totals)
    assert settled.count() == wallets.count()
    matched = wallets.join(totals.where(F.col("total").isNotNull()), "uid").where(F.col("money").isNotNull())
    before = matched.agg(F.sum("money"), F.sum("total")).first()
    after = (
        settled.join(totals.where(F.col("total").isNotNull()).select("uid"), "uid")
        .where(F.col("money").isNotNull())
        .agg(F.sum("money"))
        .first()[0]
    )
    assert Decimal(after) == Decimal(before[0]) - Decimal(before[1])


def test_loading_the_same_lines_again_changes_nothing(spark, sf001):
    stored = read_table(spark, sf001, "trip_record")
    lines = read_table(spark, sf001, "trip_lines")
    once = merge_trip_lines(stored, lines)
    as_record = once.withColumn("src_file", F.lit("")).withColumn("line_no", F.lit(0).cast("long"))
    twice = merge_trip_lines(as_record, lines)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_results_ignore_partitioning(spark, sf001):
    record = read_table(spark, sf001, "trip_record")
    a = unique_trips(record.repartition(13))
    b = unique_trips(record.repartition(3, "src_file").sortWithinPartitions(F.desc("line_no")))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
