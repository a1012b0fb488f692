"""Connected components of a large graph, by contracting its edges round after round.

In each round every node joins its neighbour (or itself) of the least priority, edges are
carried over to what their ends joined, and edges within one node vanish. Priorities are drawn
anew each round, so long chains shrink by a constant share, as dense groups do at once. Nothing
but the number of remaining edges reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerlens.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: bigint, not null); the component is
    named by one of its nodes. Nodes without edges aren't listed."""
    edges = stored(edges.select("a", "b").where("a != b").distinct(), "graph-edges")
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    joined, rounds = [], 0
    while not edges.isEmpty():
        rounds += 1
        priority = F.struct(F.xxhash64(F.lit(rounds), "b"), "b")
        both_ways = edges.union(edges.select("b", "a"))
        # Each node also counts as its own neighbour.
        around = both_ways.union(both_ways.select("a", F.col("a").alias("b")))
        joined.append(stored(around.groupBy("a").agg(F.min_by("b", priority).alias("into")), "graph-joined"))
        ends = joined[-1].select(F.col("a").alias("b"), F.col("into").alias("into_b"))
        moved = edges.join(joined[-1], "a").join(ends, "b").where("into != into_b")
        edges = stored(moved.select(F.least("into", "into_b").alias("a"), F.greatest("into", "into_b").alias("b")).distinct(), "graph-edges")
    found = nodes.withColumn("component", F.col("node"))
    for step in joined:
        found = found.join(step, found["component"] == step["a"], "left").select("node", F.coalesce("into", "component").alias("component"))
    return stored(found, "graph-components")
