"""Connected components of a graph held as an edge table, by alternating large-star and small-star rounds.

The algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014),
rewrites the edge list until every component is a star around its smallest node. Each
operation is a grouped minimum (combined map-side, so a hub node costs one partial row per
task) and an equi-join back onto the edges. It converges in O(log^2 n) rounds whatever the
graph's diameter, so a long chain of linked nodes needs no more rounds than a compact one,
and it runs until the edge list stops changing, with no round limit. Edges are checkpointed
every round, so lineage stays short and a lost executor only recomputes the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorline.session import work_root

# Tags that keep left and right node names apart in one node space.
LEFT_TAG = "L\x1f"
RIGHT_TAG = "R\x1f"


def _neighbours(edges: DataFrame) -> DataFrame:
    """Both directions of every undirected edge ``(_a, _b)`` as ``(_u, _v)``."""
    forward = edges.select(F.col("_a").alias("_u"), F.col("_b").alias("_v"))
    backward = edges.select(F.col("_b").alias("_u"), F.col("_a").alias("_v"))
    return forward.unionByName(backward)


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One large-star (``large``) or small-star round.

    Large-star links every neighbour larger than a node to the smallest of the node and its
    neighbours. Small-star links the node and its neighbours not larger than it to the
    smallest of them.
    """
    nb = _neighbours(edges)
    side = nb.where(F.col("_v") > F.col("_u")) if large else nb.where(F.col("_v") <= F.col("_u"))
    smallest = nb if large else side
    mins = smallest.groupBy("_u").agg(F.least(F.min("_v"), F.col("_u")).alias("_m"))
    linked = side.join(mins, "_u").select(F.col("_v").alias("_a"), F.col("_m").alias("_b"))
    if not large:
        linked = linked.unionByName(mins.select(F.col("_u").alias("_a"), F.col("_m").alias("_b")))
    return linked.where(F.col("_a") != F.col("_b")).distinct()


def _signature(edges: DataFrame) -> tuple:
    """Row count and order-free hash of an edge list without repeats: equal lists agree."""
    mixed = F.xxhash64("_a", "_b").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(mixed)).first())


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node of the undirected edges ``(left, right)``.

    ``component`` is the smallest node reachable from ``node``. Both columns have one type and
    no NULLs; repeated edges are harmless, an edge from a node to itself adds nothing.
    """
    work_root(edges.sparkSession)  # names the checkpoint folder where the session has none
    current = edges.select(F.col(left).alias("_a"), F.col(right).alias("_b")).where("_a <> _b").distinct().checkpoint()
    before = _signature(current)
    while before[0]:
        current = _star(_star(current, large=True), large=False).checkpoint()
        after = _signature(current)
        if after == before:
            break
        before = after
    # Every component is now a star around its smallest node: a node's label is the
    # smallest of itself and its neighbours.
    return _neighbours(current).groupBy(F.col("_u").alias("node")).agg(F.least(F.min("_v"), F.min("_u")).alias("component"))


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(left, component)`` where component is the smallest left value in the component.

    ``edges`` holds non-NULL ``(left, right)`` pairs; repeats are harmless.
    """
    tagged = edges.select(
        F.concat(F.lit(LEFT_TAG), F.col(left)).alias("_l"), F.concat(F.lit(RIGHT_TAG), F.col(right)).alias("_r")
    )
    labels = connected_components(tagged, "_l", "_r")
    lefts = labels.where(F.col("node").startswith(LEFT_TAG)).select(
        F.expr(f"substring(node, {len(LEFT_TAG) + 1})").alias(left), F.col("component").alias("_label")
    )
    component = lefts.groupBy("_label").agg(F.min(left).alias("component"))
    return lefts.join(component, "_label").select(left, "component")
