"""Iterative graph algorithms over the route network, as DataFrame joins.

The route network has one node per airport and one edge per directed route, so
its size is bounded by the number of airports squared, however many flights
feed it.  Each algorithm runs a short driver loop of distributed join and
aggregate steps; the loop only inspects small scalars (row counts, sums).
Lineage is cut with reliable checkpoints into the shared checkpoint folder so
that a lost executor recomputes one step, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import shared_root


def route_pairs(flights: DataFrame) -> DataFrame:
    """Flights per (origin, dest) pair, NULL endpoints included, from one scan, stored.

    Nodes, edges and edge weights of the route network are all derived from this
    small table, so graph jobs read the flight table once.
    """
    shared_root(flights.sparkSession)
    return (flights.groupBy("origin", "dest").agg(F.count("*").alias("flights"))
            .where(F.col("origin").isNotNull() | F.col("dest").isNotNull())
            .checkpoint(eager=True))


def route_edges(flights: DataFrame) -> DataFrame:
    """Distinct directed edges (src, dst) with both endpoints present."""
    return (flights.where(F.col("origin").isNotNull() & F.col("dest").isNotNull())
            .select(F.col("origin").alias("src"), F.col("dest").alias("dst")).distinct())


def airports(flights: DataFrame) -> DataFrame:
    """Every non-null origin or destination, once."""
    ends = flights.select(F.explode(F.array("origin", "dest")).alias("airport"))
    return ends.where(F.col("airport").isNotNull()).distinct()


def _materialize(df: DataFrame) -> DataFrame:
    """Write a loop state to the shared checkpoint folder and continue from the written copy.

    This cuts the lineage at every step, so the plans stay one step deep and a
    lost executor costs one step, and nothing is left cached in executor memory.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def hop_distances(edges: DataFrame) -> DataFrame:
    """Fewest edges from every node to every other reachable node (breadth-first search).

    Level h+1 is level h extended by one edge, minus pairs already reached.  The
    loop ends when a level is empty (after at most the graph's diameter steps).
    """
    # The edges are read once, not once per level.
    edges = _materialize(edges.where(F.col("src") != F.col("dst")))
    frontier = edges.select(F.col("src").alias("from_airport"), F.col("dst").alias("to_airport"),
                            F.lit(1).alias("hops"))
    # `reached` is the union of the stored levels; each level is stored once.
    reached = frontier
    hops = 1
    while True:
        hops += 1
        step = (frontier.join(edges, frontier["to_airport"] == edges["src"])
                .select("from_airport", F.col("dst").alias("to_airport"))
                .where(F.col("from_airport") != F.col("to_airport"))
                .distinct()
                .join(reached.select("from_airport", "to_airport"), ["from_airport", "to_airport"], "left_anti")
                .withColumn("hops", F.lit(hops)))
        step = _materialize(step)
        if step.isEmpty():
            break
        reached = reached.unionByName(step)
        frontier = step
    return reached


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Per node, the smallest node id connected to it, ignoring edge direction.

    Min-label propagation: every node repeatedly takes the smallest label among
    itself and its neighbours until no label changes.
    """
    links = _materialize(edges.where(F.col("src") != F.col("dst")))
    undirected = links.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        links.select(F.col("dst").alias("u"), F.col("src").alias("v"))).distinct()
    undirected = _materialize(undirected)
    labels = _materialize(nodes.select(F.col("airport").alias("node"), F.col("airport").alias("label")))
    while True:
        offered = undirected.join(labels, undirected["u"] == labels["node"]) \
            .select(F.col("v").alias("node"), "label")
        new = labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label"))
        new = _materialize(new)
        changed = new.join(labels.withColumnRenamed("label", "old"), "node") \
            .where(F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels


def pagerank(nodes: DataFrame, weighted_edges: DataFrame, damping: float = 0.85,
             rel_tol: float = 1e-8, max_iter: int = 2000, steps_per_check: int = 10) -> DataFrame:
    """PageRank over weighted edges (src, dst, w); dangling nodes spread evenly.

    The scores solve p = d M p + (d D + 1 - d) / N, where M spreads each node's
    score over its out-edges by weight and D is the score held by nodes without
    out-edges.  The last term is the same for every node, so p is proportional to
    the fixed point y of y = d M y + (1 - d) / N, which needs no global sum per
    step; p is y divided by its total.  Steps are chained without driver round
    trips; every `steps_per_check` steps the scores are checkpointed (cutting the
    lineage) and compared with the previous checkpoint, and iteration stops when
    no score moved by more than `rel_tol` of itself over those steps.
    """
    shared_root(nodes.sparkSession)
    n = nodes.count()
    out_w = weighted_edges.groupBy("src").agg(F.sum("w").alias("out_weight"))
    norm = weighted_edges.join(out_w, "src") \
        .select("src", "dst", (F.col("w") / F.col("out_weight")).alias("share")).checkpoint(eager=True)
    ids = nodes.select("airport").checkpoint(eager=True)
    teleport = F.lit((1.0 - damping) / n)
    scores = ids.select("airport", F.lit(1.0 / n).alias("score")).checkpoint(eager=True)
    checked = scores
    for step in range(1, max_iter + 1):
        contrib = (norm.join(scores.select(F.col("airport").alias("src"), "score"), "src")
                   .groupBy(F.col("dst").alias("airport"))
                   .agg(F.sum(F.col("score") * F.col("share")).alias("c")))
        scores = ids.join(contrib, "airport", "left").select(
            "airport", (teleport + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("score"))
        if step % steps_per_check == 0:
            scores = scores.checkpoint(eager=True)
            change = (scores.join(checked.withColumnRenamed("score", "_old"), "airport")
                      .agg(F.max(F.abs(F.col("score") - F.col("_old")) / F.col("score"))).first()[0])
            checked = scores
            if change < rel_tol:
                break
    else:
        raise RuntimeError(f"PageRank did not converge in {max_iter} steps")
    total = scores.agg(F.sum("score")).first()[0]
    return scores.select("airport", (F.col("score") / F.lit(total)).alias("score"))
