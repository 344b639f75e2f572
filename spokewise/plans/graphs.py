"""Station and rider graphs built from trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.operators.graph import connected_components, pagerank
from spokewise.plans.trips import load_unique_trips

DAMPING = 0.85


def station_ranks(trips: DataFrame, damping: float = DAMPING) -> DataFrame:
    """PageRank of stations in the directed graph weighted by trip counts."""
    # Nodes and edges both come from the weighted edge table: compute it once.
    edges = trips.groupBy(F.col("origin").alias("src"), F.col("dest").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight")
    ).checkpoint(eager=True)
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node")))
    ranks = pagerank(nodes, edges, damping=damping)
    return ranks.select(F.col("node").alias("station"), "rank")


def station_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_ranks(load_unique_trips(spark, data_dir, ["origin", "dest"]))


def station_clusters(trips: DataFrame) -> DataFrame:
    """Stations grouped by trips in either direction; empty station texts left out."""
    # Nodes and edges both come from the distinct station pairs: compute them once.
    pairs = trips.select("origin", "dest").distinct().checkpoint(eager=True)
    named = pairs.where((F.col("origin") != "") & (F.col("dest") != ""))
    edges = named.select(F.col("origin").alias("src"), F.col("dest").alias("dst"))
    nodes = (
        pairs.select(F.col("origin").alias("node"))
        .unionByName(pairs.select(F.col("dest").alias("node")))
        .where(F.col("node") != "")
    )
    comps = connected_components(nodes, edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("station"), "component", "size"
    )


def station_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_clusters(load_unique_trips(spark, data_dir, ["origin", "dest"]))


def rider_bike_groups(trips: DataFrame) -> DataFrame:
    """Riders linked through shared bikes. Rider and bike ids live in separate name
    spaces (prefixed ``u:`` and ``b:``), so a rider and a bike with equal text differ."""
    # Nodes and edges both come from the distinct (rider, bike) pairs: compute them once.
    pairs = trips.select("uid", "bid").distinct().checkpoint(eager=True)
    edges = pairs.select(
        F.concat(F.lit("u:"), "uid").alias("src"), F.concat(F.lit("b:"), "bid").alias("dst")
    )
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node")))
    comps = connected_components(nodes, edges)
    is_rider = F.col("node").startswith("u:")
    text = F.expr("substring(node, 3)")
    per_comp = comps.groupBy("component").agg(
        F.min(F.when(is_rider, text)).alias("group_id"),
        F.count_if(is_rider).alias("riders"),
        F.count_if(~is_rider).alias("bikes"),
    )
    return (
        comps.where(is_rider)
        .join(per_comp, "component")
        .select(text.alias("uid"), "group_id", "riders", "bikes")
    )


def rider_bike_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return rider_bike_groups(load_unique_trips(spark, data_dir, []))
