"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from movewise.llm.blocks import through_table


def connect(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Each round hangs every node's larger neighbours, and then its smaller ones, below the
    smallest of them, until only stars are left.  The number of links never grows, and
    rounds rise with the logarithm of the longest path.
    """
    links = through_table(_downward(links.select("a", "b")))
    while not _only_stars(links):
        links = through_table(_small_star(_large_star(links)))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def _only_stars(links: DataFrame) -> bool:
    """Whether every node hangs below one node, and none hangs below a node that hangs itself."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("hangs")).union(links.select("b", F.lit(0)).distinct())
    return ends.groupBy("node").agg(F.count("*").alias("ends")).where("ends > 1").isEmpty()


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = F.least(F.min("b").over(Window.partitionBy("a")), F.col("a"))
    return _downward(both.withColumn("least", least).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.withColumn("least", F.min("b").over(Window.partitionBy("a")))
    return _downward(least.select("b", "least").union(least.select("a", "least")).toDF("a", "b"))
