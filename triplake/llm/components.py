"""Connected components of large graphs by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.shared import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (long columns a and b): node, component.

    In each round every node joins its smallest neighbour, in a fixed random
    order, and the links between joined nodes go; so a star takes two rounds
    and a chain a number that grows with the logarithm of its length. The
    component's number is one of its nodes, hashed. Neither links nor
    components pass through the driver.
    """
    # xxhash64 of one long is a bijection, so hashed nodes stay distinct.
    edges = checkpointed(links.select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b")).where("a != b").distinct())
    ends = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = ends.select("node", F.xxhash64("node").alias("component"))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        nearest = checkpointed(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("old"), F.least("a", "b").alias("new")))
        labels = checkpointed(
            labels.join(nearest, F.col("component") == F.col("old"), "left").select("node", F.coalesce("new", "component").alias("component"))
        )
        for end in ("a", "b"):
            edges = edges.join(nearest, F.col(end) == F.col("old")).drop(end, "old").withColumnRenamed("new", end)
        edges = checkpointed(edges.select("a", "b").where("a != b").distinct())
    return labels
