"""Bike repairs: importing workshop files into the repair history, and wear since the last repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.text import MAX_TEXT, split_fields, strip_one_cr
from spokewise.functions.times import elapsed_minutes, parse_trip_time
from spokewise.plans.trips import TIMED_TRIPS_SQL, timed_trips, trip_time_sql
from spokewise.session import use_utc
from spokewise.sources.store import TableStore
from spokewise.sources.tables import REPAIR_FIELDS, REPAIR_KEY, read_table

HISTORY = "bike_repairs"
REFUSED = "refused_repair_files"


def repair_rows(lines: DataFrame) -> DataFrame:
    """Repairs of workshop files: (src_file, line_no, bid, repaired_at, work, fault).

    Per file one trailing ``\\r`` and empty lines are dropped and the first remaining line is the
    header. ``fault`` says what is wrong with a line by itself, else it is null.
    """
    text = lines.select("src_file", "line_no", strip_one_cr("line").alias("text")).where("text != ''")
    header = text.groupBy("src_file").agg(F.min("line_no").alias("header"))
    body = text.join(header, "src_file").where(F.col("line_no") != F.col("header"))
    fields = F.col("fields")
    body = body.withColumn("fields", split_fields("text", ";", keep_trailing_empty=False))
    fault = F.when(F.size(fields) != len(REPAIR_FIELDS), "fields").when(
        F.exists(fields, lambda value: F.length(value) > MAX_TEXT), "length"
    )
    return body.select(
        "src_file", "line_no", *[F.get(fields, i).alias(n) for i, n in enumerate(REPAIR_FIELDS)], fault.alias("fault")
    )


def own_faults(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Files refused whatever other files hold, with the least of their reasons."""
    sound = rows.where("fault is null")
    repeated = sound.groupBy("src_file", *REPAIR_KEY).count().where("count > 1").select("src_file", F.lit("repeated").alias("fault"))
    known = sound.join(stored.select(*REPAIR_KEY), REPAIR_KEY, "left_semi").select("src_file", F.lit("stored").alias("fault"))
    faults = rows.where("fault is not null").select("src_file", "fault").union(repeated).union(known)
    return faults.groupBy("src_file").agg(F.min("fault").alias("fault"))


def refused_for_others(keys: DataFrame) -> DataFrame:
    """Files refused because an earlier accepted file brought one of their keys.

    ``keys`` has a row for each (src_file, key) of files sound in themselves. Importing one file
    after another accepts a file exactly if no accepted earlier one shares a key with it. So in each
    round every file that comes first for all of its keys is accepted and the others with one of its
    keys are refused; what is left goes to the next round. Only files that share keys take part, and
    the first of them is settled in every round. Rounds are as many as the longest chain of files
    that wait for each other.
    """
    shared = keys.groupBy(*REPAIR_KEY).count().where("count > 1").select(*REPAIR_KEY)
    undecided = keys.join(shared, REPAIR_KEY, "left_semi").checkpoint()
    refused = undecided.select("src_file").limit(0)
    while not undecided.isEmpty():
        first = undecided.groupBy(*REPAIR_KEY).agg(F.min("src_file").alias("first"))
        ranked = undecided.join(first, REPAIR_KEY)
        waits = ranked.groupBy("src_file").agg(F.bool_or(F.col("src_file") != F.col("first")).alias("waits"))
        marked = undecided.join(waits, "src_file")
        taken = marked.groupBy(*REPAIR_KEY).agg(F.bool_or(~F.col("waits")).alias("taken"))
        beaten = marked.join(taken, REPAIR_KEY).groupBy("src_file").agg(F.bool_or("taken").alias("beaten"))
        # Accepted files do not wait; a waiting one is beaten once a key of its own is taken.
        settled = marked.join(beaten, "src_file").checkpoint()
        refused = refused.union(settled.where("waits and beaten").select("src_file").distinct())
        undecided = settled.where("waits and not beaten").select("src_file", *REPAIR_KEY)
    return refused


def import_repairs(store: TableStore, lines: DataFrame) -> DataFrame:
    """Append the repairs of acceptable files to the history table and list the refused files.

    The result is that of importing the files one after another by name, each whole or not at all:
    a file with an odd row, or with a key that the table then holds, adds nothing.
    """
    rows = repair_rows(lines).checkpoint()
    faulty = own_faults(rows, store.read(HISTORY)).checkpoint()
    sound = rows.join(faulty, "src_file", "left_anti").select("src_file", *REPAIR_FIELDS)
    late = refused_for_others(sound.select("src_file", *REPAIR_KEY))
    refused = store.write(REFUSED, faulty.union(late.select("src_file", F.lit("other file"))))
    return store.append(HISTORY, sound.join(refused, "src_file", "left_anti").select(*REPAIR_FIELDS))


def import_repair_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repair history after importing the new workshop files."""
    store = TableStore.fresh(spark, "repair-files")
    store.write(HISTORY, read_table(spark, data_dir, "bike_repairs").select(*REPAIR_FIELDS), key=REPAIR_KEY)
    return import_repairs(store, read_table(spark, data_dir, "repair_lines"))


def wear_since_repair(timed: DataFrame, repairs: DataFrame) -> DataFrame:
    """Per ridden bike its latest repair, and the trips and minutes ridden since.

    Trips meet only their bike's one latest repair, so a bike's trips need not come together.
    """
    last = repairs.groupBy("bid").agg(F.max(parse_trip_time("repaired_at")).alias("last_repair"))
    trips = timed.where("start is not null").select("bid", "start", elapsed_minutes("start", "end").alias("minutes"))
    joined = trips.join(last, "bid", "left")
    since = F.col("last_repair").isNull() | (F.col("start") >= F.col("last_repair"))
    return joined.groupBy("bid").agg(
        F.max("last_repair").alias("last_repair"),
        F.count_if(since).alias("trips_since"),
        F.coalesce(F.sum(F.when(since, F.col("minutes"))), F.lit(0)).cast("long").alias("minutes_since"),
    )


def minutes_since_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ridden bike's wear since its last repair, for the workshop."""
    use_utc(spark)
    return wear_since_repair(timed_trips(spark, data_dir, ["end_t"]), read_table(spark, data_dir, "bike_repairs"))


# -- Reference SQL (DuckDB) -------------------------------------------------------------

MINUTES_SINCE_REPAIR_SQL = f"""
WITH t AS (SELECT * FROM ({TIMED_TRIPS_SQL}) WHERE st IS NOT NULL),
r AS (SELECT bid, max({trip_time_sql('repaired_at')}) AS last_repair FROM bike_repairs GROUP BY bid),
j AS (SELECT t.bid, last_repair, date_sub('minute', st, et) AS minutes,
             last_repair IS NULL OR st >= last_repair AS since
      FROM t LEFT JOIN r ON t.bid = r.bid)
SELECT bid, any_value(last_repair) AS last_repair, count(*) FILTER (WHERE since) AS trips_since,
       CAST(coalesce(sum(minutes) FILTER (WHERE since), 0) AS BIGINT) AS minutes_since
FROM j GROUP BY bid
"""
