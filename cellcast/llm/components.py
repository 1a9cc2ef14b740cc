"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.session import materialize


def components(links: DataFrame) -> DataFrame:
    """The smallest id that every linked id can reach, as ``id`` and ``component_id``.

    ``links`` has long columns ``a`` and ``b``; direction, repeats and links of
    an id to itself don't matter.  Every round points all neighbours of an id at
    the smallest of them, first those above the id, then those below, until
    nothing changes; paths halve in length each time.  Only sums reach the
    driver, and an id with many links costs no more than its links.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a > b").distinct())
    seen = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        above = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .where("a > b").distinct())
        least = above.groupBy("a").agg(F.min("b").alias("least"))
        below = above.join(least, "a").select(F.greatest("b", "least").alias("a"), F.least("b", "least").alias("b"))
        below = below.unionByName(least.select("a", F.col("least").alias("b"))).where("a > b").distinct()
        links = materialize(below)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(
        links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())
