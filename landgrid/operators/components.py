"""Connected components of a large, possibly very uneven graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landgrid.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node in ``links`` (two columns of one orderable type), the root being the least node.

    Alternates the large-star and small-star steps, which point every node at
    smaller ones until each component is a star. A step needs only a minimum
    per node and a join with it, so a node with very many links is summed up
    before the shuffle and its join can be split.
    """
    a, b = links.columns
    stars = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node > root").distinct()
    stars, seen = stored(stars, "components"), None
    while True:
        found = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if found == seen:
            break
        seen = found
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        large = (
            both.join(least, "node").where("root > node")
            .select(F.col("root").alias("node"), F.least("least", "node").alias("root")).distinct()
        )
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        stars = stored(small.unionByName(least.withColumnRenamed("least", "root")).distinct(), "components")
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())
