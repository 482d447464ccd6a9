"""Connected components by contraction.

Every node with a smaller neighbour points to its smallest one. Following these
pointers leads to nodes that are smaller than all of their neighbours. Each of them
then stands for all nodes that lead to it, and the links between such groups are
contracted in the same way until none is left. A node that stands for others is the
smallest of them, and each time at least half of the linked nodes drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import saved


def undirected_edges(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Distinct links between known nodes in both directions; self-links dropped.

    ``pairs`` has columns ``src`` and ``dst``; ``nodes`` a column ``id``.
    """
    known = nodes.select(F.col("id").alias("dst"))
    kept = (pairs.where(F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
            .join(known, "dst", "left_semi")
            .join(known.select(F.col("dst").alias("src")), "src", "left_semi"))
    both = kept.select("src", "dst").unionByName(kept.select(F.col("dst").alias("src"),
                                                             F.col("src").alias("dst")))
    return both.distinct()


def _follow(pointers: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """``table`` with each id in ``column`` replaced by the one that it points to, if any."""
    step = pointers.select(F.col("id").alias(column), F.col("label").alias("_to"))
    return table.join(step, column, "left").withColumn(column, F.coalesce("_to", column)).drop("_to")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Columns id, component (the smallest id reachable from it, itself included).

    ``edges`` has every link in both directions, as ``undirected_edges`` returns them.
    """
    links, rounds = saved(edges.where(F.col("src") > F.col("dst")).select("src", "dst")), []
    while not links.isEmpty():
        pointers = saved(links.groupBy(F.col("src").alias("id")).agg(F.min("dst").alias("label")))
        while not pointers.join(pointers.select(F.col("id").alias("label")), "label", "left_semi").isEmpty():
            pointers = saved(_follow(pointers, pointers, "label").select("id", "label"))
        rounds.append(pointers)
        met = _follow(pointers, _follow(pointers, links, "src"), "dst").where(F.col("src") != F.col("dst"))
        links = saved(met.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    labels = nodes.select("id", F.col("id").alias("component")).distinct()
    if not rounds:
        return labels
    # The last groups are the fewest, so the pointers are put together from the end.
    last = rounds.pop()
    while rounds:
        earlier = rounds.pop()
        last = saved(_follow(last, earlier, "label").select("id", "label").unionByName(last))
    return _follow(last, labels, "component").select("id", "component")
