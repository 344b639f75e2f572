"""Bulk loads of trip and rider files into keyed tables.

A load keeps what is stored and adds each new key once, from its first line by
(src_file, line_no): the stored row wins over any new line, and among new lines the
earliest wins. Loading the same lines again changes nothing. Stored rows and new lines
are decided in one aggregation per key, with stored rows ranked first, so each input is
read once and no key's rows are sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.operators.keyed import first_per_key
from spokewise.plans.fares import charge_trips
from spokewise.plans.trips import tier_sql, trip_time_sql, unique_trips
from spokewise.session import use_utc
from spokewise.sources.lines import bind_fields, cut_fields
from spokewise.sources.store import TableStore
from spokewise.sources.tables import LINE_ORDER, RIDER_FIELDS, TRIP_FIELDS, TRIP_KEY, read_table
from spokewise.streaming.sinks import read_batches_or_empty, write_batch


def new_keyed_rows(
    lines: DataFrame, names: Sequence[str], key: Sequence[str], stored_keys: DataFrame | None
) -> DataFrame:
    """Parsed lines reduced to their first line per key, minus keys already stored.

    Stored keys are first narrowed to those the lines carry (a semi-join whose small side,
    the new keys, adaptive execution broadcasts), so a small load against a large table
    scans the stored key columns without shuffling them.
    """
    key = list(key)
    parsed = bind_fields(lines, names)
    firsts = first_per_key(parsed, key, LINE_ORDER, [n for n in names if n not in key])
    if stored_keys is not None:
        known = stored_keys.select(*key).join(firsts.select(*key), key, "left_semi")
        firsts = firsts.join(known, key, "left_anti")
    return firsts


def merge_keyed(
    stored: DataFrame, lines: DataFrame, names: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Stored rows plus parsed new lines, one row per key, with ``__new`` marking the rows
    the load adds.

    One first-row-per-key pass over the union decides every key: stored rows rank before
    new lines (``__new`` false before true), then rows go by (src_file, line_no). Each map
    task keeps one row per key before the shuffle, so repeated lines and hot keys shrink
    before they move, and neither table is read twice.
    """
    names, key = list(names), list(key)
    order = ["__new", *LINE_ORDER]
    old = stored.select(
        *names, F.lit(False).alias("__new"),
        *[F.col(c) if c in stored.columns else F.lit(None).cast(t).alias(c)
          for c, t in (("src_file", "string"), ("line_no", "bigint"))],
    )
    new = bind_fields(lines, names).select(*names, F.lit(True).alias("__new"), *LINE_ORDER)
    merged = first_per_key(old.unionByName(new), key, order, [n for n in names if n not in key])
    return merged.select(*names, "__new")


def merge_trip_lines(trip_record: DataFrame, trip_lines: DataFrame) -> DataFrame:
    """The trip table after loading new lines: one row per key, stored or new."""
    stored = cut_fields(trip_record, TRIP_FIELDS)
    return merge_keyed(stored, trip_lines, TRIP_FIELDS, TRIP_KEY).select(*TRIP_FIELDS)


TRIP_TABLE_SCHEMA = ", ".join(f"{c} string" for c in TRIP_FIELDS)
RIDER_TABLE_SCHEMA = ", ".join(f"{c} string" for c in RIDER_FIELDS)


def load_trip_files_into(store: TableStore, trip_record: DataFrame, trip_lines: DataFrame) -> DataFrame:
    """Create the keyed trip table if absent, then write the merged table.

    The merge yields one row per key by construction, so the write skips the key scan.
    """
    store.create("record", TRIP_TABLE_SCHEMA, TRIP_KEY)
    merged = merge_trip_lines(trip_record, trip_lines)
    return store.write("record", merged, key=TRIP_KEY, verify_key=False)


def load_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore.fresh(spark, "trip-load")
    return load_trip_files_into(
        store, read_table(spark, data_dir, "trip_record"), read_table(spark, data_dir, "trip_lines")
    )


def merge_rider_lines(user_info: DataFrame, rider_lines: DataFrame) -> DataFrame:
    """The rider table after loading new lines: stored riders win, then first lines."""
    stored = cut_fields(user_info.select(*RIDER_FIELDS), RIDER_FIELDS)
    return merge_keyed(stored, rider_lines, RIDER_FIELDS, ["uid"]).select(*RIDER_FIELDS)


def load_rider_files(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore.fresh(spark, "rider-load")
    store.create("user_info", RIDER_TABLE_SCHEMA, ["uid"])
    merged = merge_rider_lines(
        read_table(spark, data_dir, "user_info"), read_table(spark, data_dir, "rider_lines")
    )
    return store.write("user_info", merged, key=["uid"], verify_key=False)


def added_trips_with_fares(trip_record: DataFrame, trip_lines: DataFrame) -> DataFrame:
    """Trips a load adds (keys not yet stored, first line each), charged a fare.

    ``trip_record`` is the stored trips, raw or already one row per key.
    """
    added = new_keyed_rows(trip_lines, TRIP_FIELDS, TRIP_KEY, cut_key(trip_record, TRIP_KEY))
    return charge_trips(added.select(*TRIP_FIELDS))


def load_and_fare_new_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the trips a load adds, with their fares, to the trip table; the added rows."""
    use_utc(spark)
    store = TableStore.fresh(spark, "trip-load-fares")
    trip_record = read_table(spark, data_dir, "trip_record")
    stored = store.write("record", charge_trips(unique_trips(trip_record)), key=TRIP_KEY, verify_key=False)
    # The committed trip table already holds one row per key: load against it rather
    # than deduplicating the raw trip rows a second time.
    lines = read_table(spark, data_dir, "trip_lines")
    added = store.write("record_added", added_trips_with_fares(stored.select(*TRIP_FIELDS), lines))
    store.append("record", added)
    return added


def cut_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.select(*[F.substring(c, 1, 255).alias(c) for c in key])


# -- loads that survive a stop --------------------------------------------------------

STAGED_SCHEMA = (
    "bid string, uid string, start_t string, src_file string, line_no bigint, origin string, "
    "dest string, end_t string, batch_id bigint"
)


FINISHED_SCHEMA = "src_file string, batch_id bigint"
#: Files that the first round takes, and how many times more each further one takes.
FILES_PER_BATCH = 1000
BATCH_GROWTH = 4


def load_trip_files_resumable(
    store: TableStore,
    trip_record: DataFrame,
    trip_lines: DataFrame,
    files_per_batch: int = FILES_PER_BATCH,
    max_batches: int | None = None,
) -> bool:
    """Load trip files a batch at a time so a stopped load can resume.

    The first round takes up to ``files_per_batch`` unfinished files (by name), and each further
    one four times as many, so that the lines are read a few times however many files there are.
    A round stages the first line per key of its lines, and then lists the files as finished, also
    those without any line to load. Finished files offered again are skipped, and staged lines count only once
    their file is listed, so a stop between the two steps has no effect. Once no offered file is
    pending, the staged lines are merged with the stored trips exactly as
    :func:`merge_trip_lines` does and published as the trip table; until then the table is not
    touched. ``max_batches`` bounds the rounds of this call. Returns True when the table was
    published.
    """
    spark = trip_lines.sparkSession
    staging, listing = f"{store.root}/_staging/trip_lines", f"{store.root}/_staging/trip_files"
    offered = trip_lines.select("src_file").distinct().checkpoint()
    rounds = 0
    while True:
        finished = read_batches_or_empty(spark, listing, FINISHED_SCHEMA)
        pending = offered.join(finished, "src_file", "left_anti")
        first = pending.orderBy("src_file").limit(files_per_batch * BATCH_GROWTH**rounds)
        newest = first.agg(F.max("src_file")).first()[0]
        if newest is None:
            break
        if max_batches is not None and rounds >= max_batches:
            return False
        last = finished.agg(F.max("batch_id")).first()[0]
        batch_id = 0 if last is None else last + 1
        chosen = pending.where(F.col("src_file") <= F.lit(newest)).checkpoint()
        lines = trip_lines.where(F.col("src_file") <= F.lit(newest)).join(chosen, "src_file", "left_semi")
        write_batch(new_keyed_rows(lines, TRIP_FIELDS, TRIP_KEY, None), staging, batch_id)
        write_batch(chosen, listing, batch_id)
        rounds += 1
    staged = read_batches_or_empty(spark, staging, STAGED_SCHEMA).join(finished, "src_file", "left_semi")
    # As in merge_keyed: one aggregation, stored rows first, then staged first lines.
    rows = cut_fields(trip_record, TRIP_FIELDS).select(
        *TRIP_FIELDS, F.lit(False).alias("__new"), *LINE_ORDER
    )
    rows = rows.unionByName(staged.select(*TRIP_FIELDS, F.lit(True).alias("__new"), *LINE_ORDER))
    others = [c for c in TRIP_FIELDS if c not in TRIP_KEY]
    merged = first_per_key(rows, TRIP_KEY, ["__new", *LINE_ORDER], others).select(*TRIP_FIELDS)
    store.create("record", TRIP_TABLE_SCHEMA, TRIP_KEY)
    store.write("record", merged, key=TRIP_KEY, verify_key=False)
    return True


# -- Reference SQL (DuckDB) -------------------------------------------------------------


def _bound_lines_sql(table: str, names: list[str]) -> str:
    cols = ", ".join(
        rf"substr(CASE WHEN f[{i}] IS NULL OR f[{i}] = '\N' THEN '' ELSE f[{i}] END, 1, 255) AS {n}"
        for i, n in enumerate(names, start=1)
    )
    return rf"""
SELECT src_file, line_no, {cols} FROM (
  SELECT src_file, line_no, string_split(t, ';') AS f FROM (
    SELECT src_file, line_no, regexp_replace(line, '\r$', '') AS t FROM {table}) WHERE t <> '')
"""


def _first_new_sql(table: str, names: list[str], key: list[str]) -> str:
    part = ", ".join(key)
    return f"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY src_file, line_no) AS rn
               FROM ({_bound_lines_sql(table, names)})) WHERE rn = 1
"""


_CUT_TRIPS = ", ".join(f"substr({c}, 1, 255) AS {c}" for c in TRIP_FIELDS)
_TRIP_ON = " AND ".join(f"s.{c} = n.{c}" for c in TRIP_KEY)
_TRIP_COLS = ", ".join(TRIP_FIELDS)

LOAD_TRIP_FILES_SQL = f"""
WITH stored AS (
  SELECT {_TRIP_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY bid, uid, start_t ORDER BY src_file, line_no) AS rn
    FROM (SELECT {_CUT_TRIPS}, src_file, line_no FROM trip_record)) WHERE rn = 1),
new AS ({_first_new_sql('trip_lines', TRIP_FIELDS, TRIP_KEY)})
SELECT {_TRIP_COLS} FROM stored
UNION ALL
SELECT {_TRIP_COLS} FROM new n WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE {_TRIP_ON})
"""

_CUT_RIDERS = ", ".join(f"substr({c}, 1, 255) AS {c}" for c in RIDER_FIELDS)
_RIDER_COLS = ", ".join(RIDER_FIELDS)

LOAD_RIDER_FILES_SQL = f"""
WITH stored AS (SELECT {_CUT_RIDERS} FROM user_info),
new AS ({_first_new_sql('rider_lines', RIDER_FIELDS, ['uid'])})
SELECT {_RIDER_COLS} FROM stored
UNION ALL
SELECT {_RIDER_COLS} FROM new n WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.uid = n.uid)
"""

LOAD_AND_FARE_NEW_TRIPS_SQL = f"""
WITH new AS ({_first_new_sql('trip_lines', TRIP_FIELDS, TRIP_KEY)}),
added AS (SELECT {_TRIP_COLS}, {trip_time_sql('start_t')} AS st, {trip_time_sql('end_t')} AS et FROM new n
          WHERE NOT EXISTS (SELECT 1 FROM trip_record s WHERE {_TRIP_ON}))
SELECT {_TRIP_COLS}, minutes, {tier_sql('minutes')} AS charge
FROM (SELECT *, date_sub('minute', st, et) AS minutes FROM added)
"""
