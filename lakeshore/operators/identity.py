"""Connected components of linked records.

``link_components`` labels the nodes of a link table with the smallest node of
their component.  It alternates two contractions, each a grouped minimum that
combines on the map side and one equi-join: first every node hands its larger
neighbours to its smallest neighbour, then its smaller ones.  Components
shrink to stars in a number of rounds that grows with the logarithm of the
longest chain.  Links are checkpointed every round, so the plan does not grow
and a lost executor does not replay earlier rounds.

``connected_components`` links ids that share a value (customers that share an
email) through the smallest id of that value, so a value shared by a huge
number of ids never needs all their pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.session import cut_lineage


def link_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Label each node of ``links`` with the smallest node it can reach.

    Returns one row ``node, label`` per node that has a link to another node.
    Links from a node to itself and links with a missing end are ignored;
    repeated links count once.
    """
    a, b = F.col(left), F.col(right)
    edges = cut_lineage(
        links.where(a.isNotNull() & b.isNotNull() & (a != b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct()
    )
    state = None
    while True:
        edges = cut_lineage(_hand_down_smaller(_hand_down_larger(edges)))
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    roots = edges.select(F.col("low").alias("node")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("label")).unionByName(
        roots.withColumn("label", F.col("node"))
    )


def _hand_down_larger(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    upward = edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
    both = upward.unionByName(edges.select(F.col("high").alias("node"), F.col("low").alias("other")))
    least = both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("least"))
    return upward.join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _hand_down_smaller(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where(F.col("low") != F.col("least")).select(F.col("low").alias("high"), "least")
    return moved.unionByName(least).withColumnRenamed("least", "low").distinct()


def connected_components(pairs: DataFrame, node: str, value: str) -> DataFrame:
    """Label each ``node`` of ``pairs`` (node, value) with the smallest node of its component.

    Returns ``node, label``, a node that shares no value being its own label.
    """
    known = cut_lineage(pairs.select(node, value).where(F.col(node).isNotNull() & F.col(value).isNotNull()).distinct())
    first = known.groupBy(value).agg(F.min(node).alias("first_node"))
    labels = link_components(known.join(first, value), node, "first_node")
    return (
        known.select(node).distinct()
        .join(labels.withColumnRenamed("node", node), node, "left")
        .select(node, F.coalesce("label", node).alias("label"))
    )
