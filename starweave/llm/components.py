"""Connected components of a link table, computed by repeated joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    ``links`` has two bigint columns, ``a`` and ``b``.  Returns ``node`` and
    ``component``.  Each pass moves every node's larger neighbours, then its
    smaller ones, to the smallest node among them, until each component is a
    star around its smallest node.  A node's minimum is aggregated before the
    shuffle and joined back, so a node with very many links is no bottleneck.
    The link table is checkpointed after each pass, which cuts its lineage.
    """
    stars = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .filter("a <> b").distinct())
    before = None
    while (now := _fingerprint(stars)) != before:
        before = now
        stars = checkpointed(_pull_smaller(_pull_larger(stars)))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct())


def _pull_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node near it."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _pull_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    """A count and an order-free checksum: equal for equal link tables."""
    row = links.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("hash")).first()
    return row["n"], row["hash"]
