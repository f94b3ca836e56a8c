"""Connected components of a graph given as a table of links, without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedload.llm.staging import staged


def _is_final(links: DataFrame) -> bool:
    """True if every ``a`` has one link, to a ``b`` that has none itself."""
    twice = links.groupBy("a").count().where("count > 1").limit(1)
    chained = links.join(links.select(F.col("a").alias("b")), "b", "left_semi").select(F.col("b").alias("a"), F.lit(2).alias("count")).limit(1)
    return twice.unionByName(chained).isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """For each node but the smallest of its component: that smallest node.  Columns a and b, in and out.

    Alternates two steps: every node links its larger neighbours to the smallest node it knows, then its
    smaller ones.  Each step groups and joins, so a node with very many links is no single task's burden,
    and the number of steps grows with the logarithm of the graph's width.  Links to oneself and repeated
    links do no harm; links with a null are left out.
    """
    links = staged(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _is_final(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # Smallest nodes lose no link: their larger neighbours now point to them.
        links = staged(larger.where("a != b").distinct(), "links")
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        smaller = links.join(least, "a").select(F.explode(F.array(F.struct("b", "least"), F.struct(F.col("a").alias("b"), "least"))).alias("link"))
        links = staged(smaller.select(F.col("link.b").alias("a"), F.col("link.least").alias("b")).where("a != b").distinct(), "links")
    return links
