"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.runtime import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns node and root.

    ``links`` has two columns of the same type, in any order and direction; nulls and
    self-links count for nothing. Links are moved towards the smallest neighbour, in turn from
    larger and from smaller nodes, until every component is a star; the number of turns grows
    with the logarithm of the longest chain. Hubs are joined, never gathered.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    edges, before = cut_lineage(edges.distinct()), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_003)).first()
        if tuple(state) == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct()
            )
        before = tuple(state)
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        near = large.join(least, "u")
        small = near.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(near.select("u", "m"))
        edges = cut_lineage(small.distinct())
