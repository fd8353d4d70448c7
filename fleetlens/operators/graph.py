"""Connected components by alternating star contraction on DataFrames.

Every round hangs each node's neighbours on the smallest node it sees, first among
its larger neighbours, then among its smaller ones.  Chains fold together, so the
number of rounds grows with the logarithm of a component's size.  A round is two
hash aggregates and two joins on the node; nothing is enumerated within a group,
and each round's edges are checkpointed to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.plans.workspace import ensure_checkpoint_dir


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Every node's larger neighbours, hung on the smallest node among it and its neighbours."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    larger = both.filter(F.col("b") > F.col("a")).join(smallest, on="a")
    return larger.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours, hung on the smallest of these; edges lead from larger to smaller."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
    others = edges.join(smallest, on="a").filter(F.col("b") != F.col("low"))
    return smallest.select("a", F.col("low").alias("b")).union(others.select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the first two columns, read as undirected edges.

    ``component`` is the smallest node connected to it.  Edges with a NULL end, repeated
    edges and loops are allowed; a node that has loops only is its own component.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    known = edges.toDF("a", "b").filter(F.col("a").isNotNull() & F.col("b").isNotNull())
    linked = known.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    current = linked.filter(F.col("a") != F.col("b"))
    mark = None
    while True:
        current = _hang_smaller(_hang_larger(current)).checkpoint()
        # Stars keep their edges, so equal edges twice in a row mean that only stars are left.
        found = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == mark:
            break
        mark = found
    nodes = linked.select(F.col("a").alias("node")).union(linked.select("b")).distinct()
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.join(stars, on="node", how="left").select("node", F.coalesce("component", "node").alias("component"))


def link_components(members: DataFrame, item: str, link: str) -> DataFrame:
    """One row per distinct non-NULL ``item``: ``component`` is the smallest item connected to it.

    Items are connected when they share a link value (vehicles a trip number, map cells
    an edge).  Each link's items are tied to the smallest of them, never to each other.
    """
    pairs = members.filter(F.col(item).isNotNull()).select(F.col(item).alias("a"), F.col(link).alias("_link"))
    firsts = pairs.filter(F.col("_link").isNotNull()).groupBy("_link").agg(F.min("a").alias("b"))
    tied = pairs.join(firsts, on="_link", how="left").select("a", F.coalesce("b", "a").alias("b"))
    return connected_components(tied).withColumnRenamed("node", item)


def shared_trip_components(df: DataFrame) -> DataFrame:
    """Vehicles grouped into components linked, transitively, by shared trip numbers."""
    members = df.select("veh_id", "trip_id")
    comps = link_components(members, "veh_id", "trip_id")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, on="component").select(
        "veh_id", F.col("component").alias("component_id"), "component_size"
    )
