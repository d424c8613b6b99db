"""Connected components of a graph held as a table of links, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import written


def toward_minimum(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours (links run from ``a`` down to ``b``) to the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def larger_to_minimum(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the least node around it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    # links from a larger node u down to v: v is the centre, u moves to the least node around v
    return links.select(F.col("a").alias("u"), F.col("b").alias("a")).join(least, "a").select(
        F.col("u").alias("a"), F.col("least").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """The least node of every linked node's component.

    ``links`` has two columns of one orderable type; order, repeats and links of a
    node to itself do not matter.  Returns ``node, component`` for every node
    except the least of each component.  Groups are never gathered: a node with
    millions of links is one key of a combined minimum and of a join.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    before = None
    while True:
        links = written(toward_minimum(larger_to_minimum(links)), "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
