"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.common import checkpointed


def component_roots(links: DataFrame) -> DataFrame:
    """Per ``node`` of the links (columns a, b) its ``root``, the smallest node it is connected to.

    Each round links larger neighbours to the smallest one (large star), then smaller neighbours
    (small star), until nothing changes. Rounds grow with the logarithm of the graph's size, and
    the number of links never grows.
    """
    links = checkpointed(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        links = checkpointed(_small_star(_large_star(links)).distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("a").alias("b"), F.col("b").alias("a")))
    least = F.least("a", F.min("b").over(Window.partitionBy("a")))
    return both.select("a", "b", least.alias("least")).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.select("a", "b", F.min("b").over(Window.partitionBy("a")).alias("least"))
    own = least.select("a", F.col("least").alias("b"))
    return own.unionByName(least.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")))
