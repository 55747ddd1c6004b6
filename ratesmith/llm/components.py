"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratesmith.llm.text import in_few_parts, stored


def components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge, as columns ``node`` and ``root`` (its smallest node).

    ``edges`` has bigint columns ``a`` and ``b``. Alternating star contraction hangs
    neighbours under smaller nodes until every tree is a star. Minima are taken per
    node with partial sums, so a node with very many neighbours loads no single task.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct()
            )
        seen = state
        # No step has more than twice as many links as the one before.
        rows = 2 * state[0]
        # Larger neighbours of each node move under the smallest node around it.
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(in_few_parts(moved.where("a <> b").distinct(), rows), "links")
        # Each node and its smaller neighbours move under the smallest of these.
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(in_few_parts(moved.union(least).where("a <> b").distinct(), rows), "links")
