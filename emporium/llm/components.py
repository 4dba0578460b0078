"""Connected components of a link table, by joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.tables import stored


# Each node's least neighbour is written before links are joined with it. Read from a table, it is sent to all tasks
# where it is small; where it is not, the join reads two plain shuffles, and Spark splits a node with very many links.


def _larger_to_least(links: DataFrame, name: str) -> DataFrame:
    """Link each node's larger neighbours to its least neighbour (itself included)."""
    both = links.union(links.select("b", "a"))
    least = stored(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least")), name)
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _smaller_to_least(links: DataFrame, name: str) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    least = stored(links.groupBy("a").agg(F.min("b").alias("least")), name)
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least)


def connected_components(links: DataFrame, name: str) -> DataFrame:
    """``node`` and ``component`` (its least node) of every node in ``links``.

    ``links`` has two columns of node ids. Each round moves links towards the
    least node of their component; when a round changes nothing, every node is
    linked with that node alone. Rounds grow with the logarithm of the longest
    path. Every round is written, so a lost executor costs one round at most.
    """
    a, b = (F.col(c) for c in links.columns)
    links = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    links, state = stored(links, name), None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or found[0] == 0:
            break
        state = found
        links = stored(_larger_to_least(links, name).distinct(), name)
        links = stored(_smaller_to_least(links, name).distinct(), name)
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(links.select("b", "b").distinct())
