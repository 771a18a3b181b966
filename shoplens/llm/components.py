"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import staged


def _larger_to_least(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest neighbour or itself."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _smaller_to_least(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as columns node and component.

    ``links`` has columns a and b (long, not null). Two steps alternate until every
    component is a star around its smallest node; each keeps the number of links from
    growing, and the number of rounds rises with the logarithm of the longest path.
    """
    now = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .where("a <> b").distinct(), "links")
    state = None
    while True:
        seen = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = seen
        now = staged(_smaller_to_least(_larger_to_least(now).distinct()).distinct(), "links")
