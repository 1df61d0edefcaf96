"""Connected components of a link table that may be too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.staging import staged


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with over any number of links.

    ``links`` has the columns ``a`` and ``b``; nodes without a link don't appear. Every node hands
    its smallest neighbour to the larger ones, then to the others, until the links are stars around
    the smallest nodes. That takes a number of passes near the logarithm of the longest chain. A
    node with very many links is pre-aggregated, never gathered.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    stars = staged(links.where("a != b").select(larger, smaller).distinct(), "links")
    before, now = None, _state(stars)
    while now != before:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(
            F.col("a").alias("of"), F.least("a", "low").alias("low"))
        # The larger neighbours b of each node a now point at a's smallest neighbour.
        outward = (stars.join(lowest, F.col("b") == F.col("of"))
                   .select("a", F.col("low").alias("b")).distinct())
        least = outward.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "of")
        inward = outward.join(least, F.col("a") == F.col("of"))
        stars = staged(inward.select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .unionByName(inward.select("a", F.col("low").alias("b")))
                       .where("a != b").distinct(), "links")
        before, now = now, _state(stars)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
