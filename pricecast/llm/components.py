"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.session import materialize


def _smallest(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("root"))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node of an edge; a component is named by its smallest node.

    Two steps take turns until nothing changes: link every larger neighbour of a
    node to the node's smallest one, then every smaller neighbour. The number of
    turns grows with the logarithm of a component's diameter, and no step brings
    a component together in one place.
    """
    links = edges.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("near")).where("node > near").distinct()
    links, state = materialize(links), None
    while True:
        both = links.unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
        larger = both.join(_smallest(both), "node").where("near > node").select(F.col("near").alias("node"), F.col("root").alias("near"))
        larger = materialize(larger.distinct())
        smaller = larger.join(_smallest(larger), "node")
        links = materialize(
            smaller.select("node", F.col("root").alias("near"))
            .unionByName(smaller.where("near > root").select(F.col("near").alias("node"), F.col("root").alias("near"))).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("near").alias("node")).distinct()
    return links.select("node", F.col("near").alias("component")).unionByName(roots.select("node", F.col("node").alias("component")))
