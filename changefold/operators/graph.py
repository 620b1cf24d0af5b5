"""Graph algorithms using iterative joins. Iterations are materialized to shared storage and cleaned up at the end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.folders import keeps_only_result, materialize
from changefold.operators.keyed import lookup_join, union_by_name


@keeps_only_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node in its component, given edges with columns ``one`` and ``other``.

    Returns ``node`` and ``component``. The smallest node in each component is its own label and is omitted.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and long chains converge in O(log n) iterations.
    """
    high = F.col("high")
    low = F.col("low")
    min_neighbour = F.col("least")
    links = edges.select(
        F.greatest("one", "other").alias("high"), F.least("one", "other").alias("low")
    )
    links = materialize(
        links.filter(high != low).distinct().withColumn("moved", F.lit(True))
    )
    while not links.filter("moved").isEmpty():
        low_neighbours = _min_neighbours(links).withColumnRenamed("high", "low")
        large_star = lookup_join(links, low_neighbours, ["low"]).select(
            high,
            F.coalesce(min_neighbour, low).alias("low"),
            min_neighbour.isNotNull().alias("moved"),
        )
        small_star = lookup_join(
            large_star, _min_neighbours(large_star), ["high"]
        ).select(
            F.when(low == min_neighbour, high).otherwise(low).alias("high"),
            min_neighbour.alias("low"),
            (F.col("moved") | (low != min_neighbour)).alias("moved"),
        )
        links = materialize(
            small_star.groupBy("high", "low").agg(F.max("moved").alias("moved"))
        )
    return links.select(high.alias("node"), low.alias("component"))


@keeps_only_result
def nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Find shortest paths from ``sources`` (``node``) over distinct ``memberships`` (``node``, ``hub``), at any depth.

    Nodes that share a hub are one hop apart. Traversing through hubs avoids a pairwise join of their members.
    Returns ``node``, ``hops`` and the smallest ``source`` at that distance for each reachable node.

    Each iteration propagates newly improved distances one hop further and to every node of the chains that
    start there, so a chain of any length takes a single iteration.
    """
    shortcuts = _chain_shortcuts(memberships, sources)
    path_cost = F.struct("hops", "source")
    seeds = sources.select(
        "node", F.lit(0).cast("bigint").alias("hops"), F.col("node").alias("source")
    )
    visited = materialize(seeds.distinct().withColumn("improved", F.lit(True)))
    while not (frontier := visited.filter("improved")).isEmpty():
        hub_paths = (
            lookup_join(memberships, frontier, ["node"], "inner")
            .groupBy("hub")
            .agg(F.min(path_cost).alias("best"))
        )
        neighbour_paths = lookup_join(memberships, hub_paths, ["hub"], "inner").select(
            "node", "best.*", F.lit(1).alias("length")
        )
        shortcut_paths = lookup_join(
            shortcuts, frontier.withColumnRenamed("node", "end"), ["end"], "inner"
        ).drop("end")
        new_paths = union_by_name(neighbour_paths, shortcut_paths).withColumns(
            {"hops": F.col("hops") + F.col("length"), "improved": F.lit(True)}
        )
        candidates = union_by_name(
            visited.withColumn("improved", F.lit(False)), new_paths
        )
        shortest_paths = candidates.groupBy("node").agg(
            F.min(F.struct("hops", "source", "improved")).alias("best")
        )
        visited = materialize(shortest_paths.select("node", "best.*"))
    return visited.drop("improved")


@keeps_only_result
def follow_chains(links: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from a start node through one or more ``successor`` links.

    ``links`` must be acyclic, with one row per ``node`` holding its ``successor`` and ``is_start``. Pointer
    jumping doubles the distance covered in each iteration, so a chain of length n takes about log2(n) iterations.
    """
    links = materialize(links)
    start_nodes = links.filter("is_start").select("node")
    jumps = links.select("node", "successor")
    frontier = links.filter("is_start").select(F.col("successor").alias("node"))
    visited = frontier
    while not frontier.isEmpty():
        next_jumps = jumps.select(
            F.col("node").alias("successor"), F.col("successor").alias("beyond")
        )
        doubled = lookup_join(jumps, next_jumps, ["successor"], "inner")
        jumps = materialize(doubled.select("node", F.col("beyond").alias("successor")))
        reachable_jumps = jumps.join(
            union_by_name(start_nodes, visited), "node", "left_semi"
        )
        frontier = materialize(reachable_jumps.select(F.col("successor").alias("node")))
        visited = union_by_name(visited, frontier)
    return visited.distinct()


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("least"))


@keeps_only_result
def _chain_shortcuts(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """For each ``node`` in a two-member hub, return the ``end`` and ``length`` of the chain through that hub.

    A chain's interior nodes belong to exactly two such hubs and are not sources. Pointer jumping doubles the
    distance covered in each iteration, until only cycles remain unresolved.
    """
    size = F.count("*").alias("size")
    hub_members = memberships.groupBy("hub").agg(
        F.min("node").alias("one"), F.max("node").alias("other"), size
    )
    both_directions = F.stack(F.lit(2), "one", "other", "other", "one").alias(
        "node", "end"
    )
    edges = hub_members.filter("size = 2").select("hub", both_directions)
    interior_nodes = edges.groupBy("end").agg(
        F.min("hub").alias("one"), F.max("hub").alias("other"), size
    )
    interior_nodes = interior_nodes.filter("size = 2").join(
        sources.select(F.col("node").alias("end")), "end", "left_anti"
    )
    next_hub = (
        F.when(F.col("hub") == F.col("one"), F.col("other"))
        .otherwise(F.col("one"))
        .alias("onward")
    )
    links = lookup_join(edges, interior_nodes, ["end"]).select(
        "node", "hub", "end", next_hub, F.lit(1).cast("bigint")
    )
    links = materialize(links.toDF("node", "hub", "end", "onward", "length"))
    prev_n_unresolved = None
    while (n_unresolved := links.filter("onward IS NOT NULL").count()) not in (
        0,
        prev_n_unresolved,
    ):
        next_links = links.select("node", "hub", F.struct("end", "onward", "length"))
        doubled = links.filter("onward IS NOT NULL").join(
            next_links.toDF("end", "onward", "rest"), ["end", "onward"]
        )
        extended = doubled.select(
            "node",
            "hub",
            "rest.end",
            "rest.onward",
            F.col("length") + F.col("rest.length"),
        )
        links = materialize(links.filter("onward IS NULL").union(extended))
        prev_n_unresolved = n_unresolved
    return links.filter("length > 1").select("node", "end", "length")
