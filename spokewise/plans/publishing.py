"""Trips made ready for others: a typed star schema for reports, and counts that are safe to publish."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.operators.ordered import number_rows
from spokewise.plans.trips import FARED_TRIPS_SQL, TIMED_TRIPS_SQL, load_unique_trips, timed_trips, with_fare, with_times
from spokewise.sources.store import TableStore
from spokewise.sources.tables import read_table

#: The fewest riders that a published row may stand for.
LEAST_RIDERS = 5
#: Stands for an unreadable start while groups are compared, as nulls never join.
NO_HOUR = -1
#: What trips are grouped by, from the most detailed counts to the total.
LEVELS = (["origin", "dest", "hour"], ["origin", "dest"], ["origin"], [])


def publishable_counts(trips: DataFrame, least: int = LEAST_RIDERS) -> DataFrame:
    """Trip counts as detailed as possible, no row standing for fewer than ``least`` riders.

    Groups with too few riders are counted again one level up, together with others of their kind.
    What is too small even in total is withheld. Trips are summed per rider first, so a group's
    riders are its rows. Accounts that differ in trailing spaces alone are one rider.
    """
    hour = F.coalesce(F.hour("start"), F.lit(NO_HOUR))
    rows = trips.select("origin", "dest", hour.alias("hour"), F.rtrim("uid").alias("rider"), F.lit(1).alias("trips"))
    published = []
    for level, keys in enumerate(LEVELS, start=1):
        rows = rows.groupBy(*keys, "rider").agg(F.sum("trips").alias("trips")).checkpoint()
        groups = rows.groupBy(*keys).agg(F.count("rider").alias("riders"), F.sum("trips").alias("trips"))
        shown = [F.col(c) if c in keys else F.lit(None).cast("string").alias(c) for c in ("origin", "dest")]
        shown.append((F.nullif("hour", F.lit(NO_HOUR)) if "hour" in keys else F.lit(None)).cast("int").alias("hour"))
        published.append(groups.where(F.col("riders") >= least).select(F.lit(level).alias("level"), *shown, "trips"))
        if keys:
            rows = rows.join(groups.where(F.col("riders") < least).select(*keys), keys, "left_semi")
    return reduce(DataFrame.unionByName, published)


def open_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip counts to publish as open data."""
    return publishable_counts(with_times(load_unique_trips(spark, data_dir, ["origin", "dest"]), end=False))


def numbered_texts(*columns: DataFrame) -> DataFrame:
    """The distinct texts of one-column tables, with ids from 1 in byte order."""
    texts = reduce(DataFrame.union, columns).toDF("text").distinct()
    return number_rows(texts.orderBy("text").checkpoint(), "id").select((F.col("id") + 1).alias("id"), "text")


def write_star_schema(store: TableStore, trips: DataFrame, riders: DataFrame, bikes: DataFrame) -> DataFrame:
    """Write the tables ``stations``, ``riders``, ``bikes`` and ``trips``; returns the last.

    Trips name the others' rows by their ids. Riders and bikes without trips have ids too.
    """
    trips = with_fare(trips).checkpoint()
    texts = {
        "stations": numbered_texts(trips.select("origin"), trips.select("dest")),
        "riders": numbered_texts(trips.select("uid"), riders.select("uid")),
        "bikes": numbered_texts(trips.select("bid"), bikes.select("bid")),
    }
    tables = {name: store.write(name, rows, key=["id"], verify_key=False) for name, rows in texts.items()}
    facts = trips
    for column, name, table in (
        ("bid", "bike_id", "bikes"), ("uid", "rider_id", "riders"), ("origin", "origin_id", "stations"), ("dest", "dest_id", "stations"),
    ):
        facts = facts.join(tables[table].select(F.col("text").alias(column), F.col("id").alias(name)), column)
    return store.write("trips", facts.select(
        "bike_id", "rider_id", "origin_id", "dest_id",
        F.col("start").alias("started_at"), F.col("end").alias("ended_at"), "minutes", "charge",
    ))


def trip_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all trips as a star schema; returns its fact table."""
    store = TableStore.fresh(spark, "star-schema")
    riders, bikes = (read_table(spark, data_dir, name) for name in ("user_info", "bike"))
    return write_star_schema(store, timed_trips(spark, data_dir), riders, bikes)


# -- Reference SQL (DuckDB) -------------------------------------------------------------


def _level_sql(level: int, keys: str) -> str:
    """Marks the groups of one level that have enough riders among trips not counted before."""
    return f"""
l{level} AS (SELECT *, count(DISTINCT CASE WHEN level IS NULL THEN rider END)
                    OVER (PARTITION BY level IS NULL{keys}) >= {LEAST_RIDERS} AS enough FROM t{level - 1}),
t{level} AS (SELECT origin, dest, hour, rider, CASE WHEN level IS NULL AND enough THEN {level} ELSE level END AS level
             FROM l{level})"""


OPEN_TRIP_COUNTS_SQL = f"""
WITH t0 AS (SELECT origin, dest, CAST(hour(st) AS INTEGER) AS hour, rtrim(uid, ' ') AS rider, CAST(NULL AS INTEGER) AS level
            FROM ({TIMED_TRIPS_SQL})),
{_level_sql(1, ', origin, dest, hour')}, {_level_sql(2, ', origin, dest')}, {_level_sql(3, ', origin')}, {_level_sql(4, '')}
SELECT level, CASE WHEN level < 4 THEN origin END AS origin, CASE WHEN level < 3 THEN dest END AS dest,
       CASE WHEN level < 2 THEN hour END AS hour, count(*) AS trips
FROM t4 WHERE level IS NOT NULL GROUP BY ALL
"""

TRIP_STAR_SCHEMA_SQL = f"""
WITH t AS ({FARED_TRIPS_SQL}),
s AS (SELECT text, row_number() OVER (ORDER BY text) AS id FROM (SELECT origin AS text FROM t UNION SELECT dest FROM t)),
r AS (SELECT text, row_number() OVER (ORDER BY text) AS id FROM (SELECT uid AS text FROM t UNION SELECT uid FROM user_info)),
b AS (SELECT text, row_number() OVER (ORDER BY text) AS id FROM (SELECT bid AS text FROM t UNION SELECT bid FROM bike))
SELECT b.id AS bike_id, r.id AS rider_id, o.id AS origin_id, d.id AS dest_id,
       st AS started_at, et AS ended_at, minutes, charge
FROM t JOIN b ON b.text = bid JOIN r ON r.text = uid JOIN s o ON o.text = origin JOIN s d ON d.text = dest
"""
