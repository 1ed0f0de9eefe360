"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.llm.frames import saved

EDGES_PER_PARTITION = 1_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """(id, class) for every id in the edges (a, b): ``class`` is the smallest id that it is connected with.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond": each rewires the neighbours of a node to the
    smallest among them, until every component is a star. Edges never grow in number,
    and nothing gathers the neighbours of a node.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                  .filter("hi != lo").distinct())
    parts = 1 + edges.count() // EDGES_PER_PARTITION
    while True:
        edges = saved(_rewired(edges).coalesce(parts))
        if edges.filter("moved").isEmpty():
            break
    roots = edges.select(F.col("lo").alias("id"), F.col("lo").alias("class")).distinct()
    return edges.select(F.col("hi").alias("id"), F.col("lo").alias("class")).unionByName(roots)


def _rewired(edges: DataFrame) -> DataFrame:
    """Both steps once; ``moved`` marks edges that were not there before."""
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = both.filter("v > u").join(least, "u").select(
        F.col("v").alias("hi"), F.col("m").alias("lo"), (F.col("m") != F.col("u")).alias("moved"))
    least = large.groupBy("hi").agg(F.min("lo").alias("m"))
    near = F.when(F.col("lo") == F.col("m"), F.struct("hi", "m", "moved")).otherwise(
        F.struct(F.col("lo").alias("hi"), "m", F.lit(True).alias("moved")))
    small = large.join(least, "hi").select(near.alias("edge")).select("edge.*")
    return small.groupBy("hi", F.col("m").alias("lo")).agg(F.max("moved").alias("moved"))
