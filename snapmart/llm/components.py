"""Connected components of a graph of links, as Spark joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.session import Staged


def local_components(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest node reachable from each of ``n`` nodes by the links a-b of one task."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbourhood."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    others = links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.union(least)


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has two columns of long node ids, in any order and with any
    repeats. Returns ``node`` and ``component`` for the nodes that have a
    link to another; nodes without one are left out. Rounds of two kinds of
    star join run until nothing changes, a number that grows with the
    logarithm of the graph. Each round is written to the shared folder, so a
    lost executor costs no earlier round.
    """
    spark, (a, b) = links.sparkSession, links.columns
    larger, smaller = F.greatest(a, b).alias("a"), F.least(a, b).alias("b")
    now, before = Staged(spark, links.where(F.col(a) != F.col(b)).select(larger, smaller).distinct(), "links"), None
    while True:
        found = now.df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == before or not found[0]:
            return now.df.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = found
        after = Staged(spark, _small_star(_large_star(now.df)).distinct(), "links")
        now.drop()
        now = after
