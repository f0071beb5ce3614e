"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.session import written


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (a long, b long), as (node, root).

    ``root`` is the smallest node that can be reached. Works by repeated star
    contraction: every node's neighbours are moved to the smallest node that it
    touches, first the larger ones and then the smaller ones, until each component
    is one star. The rounds grow with the logarithm of the longest chain. The
    smallest neighbour is found with a ``min`` that aggregates before the shuffle
    and written before it is joined, so the joins read plain exchanges and Spark
    can split the links of a hub. Self-links and nulls are ignored.
    """
    stars = written(_ordered(links), "links")
    seen = None
    while True:
        both = stars.select("a", "b").union(stars.select(F.col("b"), F.col("a")))
        low = written(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "hubs")
        larger = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = written(_ordered(larger), "links")

        low = written(larger.groupBy("a").agg(F.min("b").alias("low")), "hubs")
        smaller = larger.join(low, "a").select("b", "low").union(low.select("a", "low"))
        stars = written(_ordered(smaller.toDF("a", "b")), "links")

        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                stars.select("b", "b").distinct()
            )
        seen = state


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with the larger end in ``a``."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
