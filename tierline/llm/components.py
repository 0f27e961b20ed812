"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.storage import stored


def _star(links: DataFrame) -> DataFrame:
    """Every node of each neighbourhood linked to its smallest node instead."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return larger.where("a != b").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours linked to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionAll(least.select("a", F.col("least").alias("b"))).where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every linked node but the smallest.

    ``links`` has two integer columns, a and b. Neighbourhoods are folded onto
    their smallest nodes until each component is a star; the number of passes
    grows with the logarithm of the longest chain. Each pass is stored, and only
    two numbers reach the driver.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        links = stored(_small_star(_star(links)), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
