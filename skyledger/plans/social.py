"""Reviewer friendship circles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.graph import connected_components, undirected_edges


def reviewer_friend_components(reviewer: DataFrame) -> DataFrame:
    """Each reviewer's circle: the smallest user_id it reaches through friend links, and the
    circle's size. A link counts in both directions when either side lists the other."""
    accounts = reviewer.dropDuplicates(["user_id"])
    nodes = accounts.select(F.col("user_id").alias("id"))
    pairs = accounts.select(F.col("user_id").alias("src"), F.explode("friends").alias("dst"))
    comps = connected_components(nodes, undirected_edges(pairs, nodes))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (comps.join(sizes, "component")
            .select(F.col("id").alias("user_id"), F.col("component").alias("component_id"),
                    F.col("component_size").cast("long")))
