"""The route network: hop distances, connected parts and airport importance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.graph import (
    airports, connected_components, hop_distances, pagerank, route_edges, route_pairs,
)
from contrail.sources.tables import flights as read_flights


def hop_distance_table(flights: DataFrame) -> DataFrame:
    """Fewest legs from each airport to each other reachable airport."""
    return hop_distances(route_edges(flights)).select(
        "from_airport", "to_airport", F.col("hops").cast("int"))


def airport_hop_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Fewest flight legs needed between every ordered pair of airports."""
    return hop_distance_table(read_flights(spark, folder))


def airport_components(flights: DataFrame) -> DataFrame:
    """Each airport with the smallest airport code of its undirected connected part."""
    pairs = route_pairs(flights)
    labels = connected_components(airports(pairs), route_edges(pairs))
    return labels.select(F.col("node").alias("airport"), F.col("label").alias("component"))


def route_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group airports into connected parts of the route network, ignoring direction."""
    return airport_components(read_flights(spark, folder))


def airport_scores(flights: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of airports over routes weighted by their number of flights."""
    pairs = route_pairs(flights)
    edges = (pairs.where(F.col("origin").isNotNull() & F.col("dest").isNotNull())
             .select(F.col("origin").alias("src"), F.col("dest").alias("dst"),
                     F.col("flights").cast("double").alias("w")))
    return pagerank(airports(pairs), edges, damping)


def airport_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Importance score per airport, by PageRank with damping 0.85 over the route network."""
    return airport_scores(read_flights(spark, folder))
