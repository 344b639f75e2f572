"""The main bike-share job and its restartable form.

The job charges every unique trip a fare, sets riders' home locations with the update fee,
and builds the repair table. The charged trip table is written first and the two later
tables are computed from it, so trips are deduplicated and parsed once, and each later
step reads a committed table instead of recomputing the lineage.

Every output is computed from the unchanged inputs, never by updating an earlier output
in place, so running the job again cannot charge a rider's fee twice. With ``resume`` a
rerun keeps the tables a stopped run already committed and replaces the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewise.plans.fares import charge_trips
from spokewise.plans.fleet import REPAIR_REPORT_SQL, repair_table
from spokewise.plans.ingest import RIDER_TABLE_SCHEMA, TRIP_TABLE_SCHEMA, merge_rider_lines, merge_trip_lines
from spokewise.plans.riders import UPDATE_FEE, set_home_locations
from spokewise.plans.trips import load_unique_trips
from spokewise.session import use_utc
from spokewise.sources.lines import read_text_lines
from spokewise.sources.store import TableExists, TableStore
from spokewise.sources.tables import TRIP_KEY, read_table

TRIPS = "record"
RIDERS = "user_info"
REPAIR = "repair"


def write_fared_trips(store: TableStore, spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique trips with the ``charge`` column added and set from elapsed minutes."""
    fared = charge_trips(load_unique_trips(spark, data_dir))
    # One row per key by construction (first line per key), so skip the key scan.
    return store.write(TRIPS, fared, key=TRIP_KEY, verify_key=False)


def write_riders(store: TableStore, spark: SparkSession, data_dir: str, trips: DataFrame) -> DataFrame:
    """Riders with the ``location`` column added, set from evening trips, fee charged."""
    riders = set_home_locations(read_table(spark, data_dir, "user_info"), trips, fee=UPDATE_FEE)
    # One row per stored rider: uid is unique in user_info and the update joins at most
    # one home per uid, so the key scan is skipped.
    return store.write(RIDERS, riders, key=["uid"], verify_key=False)


def write_repair(store: TableStore, trips: DataFrame, if_exists: str = "fail") -> DataFrame:
    """The repair table; by default refuses to replace an existing one."""
    # ``trips`` is the committed trip table, cheap to read twice: no checkpoint needed.
    repair = repair_table(trips, materialize=False)
    return store.write(REPAIR, repair, key=["bid", "lastLocation"], if_exists=if_exists)


def run_bike_share(
    spark: SparkSession, data_dir: str, store: TableStore, resume: bool = False
) -> DataFrame:
    """Run the main job into ``store`` and return the repair table.

    Without ``resume`` the job fails before doing any work if a repair table exists.
    With ``resume`` committed tables are kept and missing or half-written ones rebuilt.
    """
    use_utc(spark)
    if not resume and store.exists(REPAIR):
        raise TableExists(f"table {REPAIR} already exists in {store.root}")
    if resume and store.exists(TRIPS):
        trips = store.read(TRIPS)
    else:
        trips = write_fared_trips(store, spark, data_dir)
    if not (resume and store.exists(RIDERS)):
        write_riders(store, spark, data_dir, trips)
    if resume and store.exists(REPAIR):
        return store.read(REPAIR)
    return write_repair(store, trips)


def bike_share_main(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job into a fresh store below the checkpoint folder; the repair table."""
    return run_bike_share(spark, data_dir, TableStore.fresh(spark, "bike-share"))


def run_daily(
    store: TableStore, trip_record: DataFrame, user_info: DataFrame, trip_files: str, rider_files: str
) -> DataFrame:
    """The whole run from new text files to finished tables; returns the rider table.

    ``trip_files`` and ``rider_files`` are folders of delimited text. Their lines join the stored
    trips and riders, then riders get home locations and pay the fee, trips get their charge, and
    the repair table is built, which must not exist yet.
    """
    spark = store.spark
    use_utc(spark)
    if store.exists(REPAIR):
        raise TableExists(f"table {REPAIR} already exists in {store.root}")
    store.create(TRIPS, TRIP_TABLE_SCHEMA, TRIP_KEY)
    store.create(RIDERS, RIDER_TABLE_SCHEMA, ["uid"])
    merged = merge_trip_lines(trip_record, read_text_lines(spark, trip_files))
    trips = store.write(TRIPS, charge_trips(merged), key=TRIP_KEY, verify_key=False)
    riders = merge_rider_lines(user_info, read_text_lines(spark, rider_files))
    located = store.write(RIDERS, set_home_locations(riders, trips, fee=UPDATE_FEE), key=["uid"], verify_key=False)
    write_repair(store, trips)
    return located


# -- Reference SQL (DuckDB) -------------------------------------------------------------

# The main job returns the repair table, which is the repair report over the unique trips.
BIKE_SHARE_MAIN_SQL = REPAIR_REPORT_SQL
