"""Connected components by alternating star contractions.

Every round points each node at the smallest node among its neighbours, first
from the larger side of its edges and then from the smaller.  The edge list
never grows, and the rounds needed grow with the logarithm of the longest
chain of links, so long chains need no limit on rounds.  Each round's edges are
written to the shared work folder, which cuts the lineage and survives the loss
of executors; the previous round's copy is then removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.sources.storage import drop_staged, stage


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest one."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest one (all edges point to the smaller node)."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def link_components(links: DataFrame, left: str = "u", right: str = "v") -> DataFrame:
    """``(node, label)`` for every node that any link names; ``label`` is its component's smallest node.

    Links with a NULL end are ignored; a node linked only to itself is its own component.
    """
    ends = links.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u is not null and v is not null")
    edges, place = stage(ends.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(),
                         "components")
    selves = edges.where("u = v").select("u", "v")
    mark = F.struct(F.count("*"), F.coalesce(F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")), F.lit(0)))
    current, before = edges.where("u != v"), None
    places = []
    while True:
        current, own = stage(_small_star(_large_star(current)), "components")
        places.append(own)
        if len(places) > 1:
            drop_staged(links.sparkSession, places.pop(0))
        now = current.agg(mark).first()[0]
        if now == before or now[0] == 0:
            break
        before = now
    roots = current.select("v").union(selves.select("v")).distinct()
    nodes = current.union(roots.select(F.col("v").alias("u"), "v"))
    return nodes.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("label"))


def connected_components(links: DataFrame, node: str = "node", hub: str = "hub") -> DataFrame:
    """``(node, label)`` for every node; nodes that share a hub are linked.

    ``label`` is the smallest node of the component.  Each hub links its nodes
    to its smallest one, so a hub shared by millions of nodes costs as many
    links, not their square.
    """
    pairs = links.select(F.col(node).alias("n"), F.col(hub).alias("h")).distinct()
    first = pairs.groupBy("h").agg(F.min("n").alias("m"))
    found = link_components(pairs.join(first, "h"), "n", "m")
    return found.select(F.col("node").alias(node), "label")
