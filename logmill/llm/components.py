"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.sinks.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node in ``links`` (longs ``a``, ``b``).

    Nodes are hung again and again on the smallest node around them, first from the
    larger neighbours' side, then from the smaller ones', until every component is a star. The
    number of rounds grows with the logarithm of the longest chain, and no round has
    more links than the one before. Self-links and repeated links are allowed, nulls are not.
    """
    stars, before = stage(_hang(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))), "stars"), None
    while (state := tuple(stars.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())) != before:
        before = state
        both = stars.union(stars.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("low"))
        larger = both.join(lowest, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("low").alias("v"))
        stars = stage(_hang(larger), "stars")
    return (stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(stars.select("v", "v").distinct()))


def _hang(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them. ``u`` is the larger end."""
    links = links.where("u > v").distinct()
    lowest = links.groupBy("u").agg(F.min("v").alias("low"))
    others = links.join(lowest, "u").where(F.col("v") > F.col("low")).select(F.col("v").alias("u"), F.col("low").alias("v"))
    return others.union(lowest).distinct()
