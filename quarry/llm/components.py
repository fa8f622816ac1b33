"""Connected components of a graph whose edges and labels stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quarry.llm.arrow_text import stored


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_003), F.sum(F.hash("u", "v").cast("long"))).first())


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with ``low``, the smallest node among u and all its partners.

    The minimum is a map-side aggregate and the join may split a hot node, so a hub with a
    third of all edges never meets one task.
    """
    low = edges.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return edges.join(low, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the undirected edges (u, v) with the smallest node it reaches.

    Alternates two rewrites until the edges rest: every node hands its larger partners to
    the smallest node it knows, then does so with its smaller ones. Both keep components
    intact and turn them into stars around their smallest node in few passes. Each pass is
    written to the shared folder. Returns (node, root) for every node with an edge to
    another node; loops and edges with a null end are ignored.
    """
    edges = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u <> v").distinct()
    edges = stored(edges, "components")
    before = _signature(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).where("u <> v").distinct()
        linked = _with_smallest(large)
        small = (linked.select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
                 .where("u <> v").distinct())
        edges = stored(small, "components")
        after = _signature(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
