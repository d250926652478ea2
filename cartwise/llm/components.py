"""Connected components of an edge table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.joins import stored


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    """For columns a and b: a and the smallest of a and its b values."""
    return edges.groupBy("a").agg(F.min("b").alias("low")).select(
        F.col("a").alias("_a"), F.least("a", "low").alias("low")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns node and root: each node with an edge, and the smallest node it reaches.

    ``edges`` has two 64-bit columns.  Each round links the larger neighbours
    of every node, then its smaller ones, to the smallest neighbour, until
    nothing changes; the number of rounds grows with the logarithm of the
    longest path.  Every round is checkpointed, so lineage stays short.
    """
    first, second = edges.columns
    edges = stored(edges.select(
        F.greatest(first, second).alias("a"), F.least(first, second).alias("b")
    ).where("a <> b").distinct())
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            break
        state = found
        both = edges.union(edges.select("b", "a"))
        larger = both.join(_smallest_neighbours(both), F.col("a") == F.col("_a")).where("b > a").select(
            F.col("b").alias("a"), F.col("low").alias("b")
        ).distinct()
        low = _smallest_neighbours(larger)
        smaller = larger.join(low, F.col("a") == F.col("_a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(smaller.union(low).where("a <> b").distinct())
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return members.union(edges.select("b", "b").distinct())
