"""Connected components of a graph given by its links, in a logarithmic number of rounds.

Each round rewires every neighbourhood to its smallest node: first the larger
neighbours of each node, then the smaller ones.  Long chains shrink
exponentially, so the number of rounds grows with the logarithm of their length,
and the rounds go on until the links no longer change.  Neighbourhoods are never
gathered: their smallest node comes from a partial aggregation that is joined
back, so a node with very many links is no burden for one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maternis.session import ensure_checkpoint_dir


def _larger_neighbours(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _smaller_neighbours(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every node with a link.

    ``links`` holds the two ends in its first two columns, of one orderable type;
    direction, repeats, loops and nulls don't matter.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns[:2]
    now = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").distinct().checkpoint()
    before = None
    while True:
        now = _smaller_neighbours(_larger_neighbours(now)).checkpoint()
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    ends = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return ends.union(ends.select("component", "component")).distinct()
