"""Approximate station statistics and trip sampling for quick study at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.times import elapsed_minutes
from spokewise.operators.sketches import heavy_hitters, keyed_sample
from spokewise.plans.trips import load_unique_trips, with_times
from spokewise.sources.tables import TRIP_FIELDS, TRIP_KEY

# Relative standard deviation asked of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries (1 / accuracy of the rows).
QUANTILE_ACCURACY = 10_000
# Heavy routes: at least this share of trips; estimates within ROUTE_ERROR of all trips.
ROUTE_SUPPORT = 0.001
ROUTE_ERROR = 0.00005
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20210401


def distinct_riders_per_origin(trips: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return trips.groupBy("origin").agg(
        F.approx_count_distinct("uid", rsd).cast("double").alias("riders_estimate")
    )


def approx_distinct_riders_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_riders_per_origin(load_unique_trips(spark, data_dir, ["origin"]))


def duration_quantiles(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    timed = with_times(trips).withColumn("minutes", elapsed_minutes("start", "end"))
    timed = timed.where(F.col("minutes").isNotNull())
    q = F.percentile_approx("minutes", [0.5, 0.9, 0.99], accuracy)
    per = timed.groupBy("origin").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per.select(
        "origin", "n", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return duration_quantiles(load_unique_trips(spark, data_dir, ["origin", "end_t"]))


def frequent_routes(
    trips: DataFrame, support: float = ROUTE_SUPPORT, error: float = ROUTE_ERROR
) -> DataFrame:
    """Routes (origin, dest) taking at least about ``support`` of all trips."""
    found, _ = heavy_hitters(trips.select("origin", "dest"), ["origin", "dest"], support, error)
    return found.select("origin", "dest", F.col("estimate").alias("trips_estimate"))


def frequent_routes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_routes(load_unique_trips(spark, data_dir, ["origin", "dest"]))


def sample_trips(trips: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    return keyed_sample(trips, TRIP_KEY, fraction, seed).select(*TRIP_FIELDS)


def trip_sample_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_trips(load_unique_trips(spark, data_dir))
