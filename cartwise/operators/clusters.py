"""Clusters of products that are bought together more than by chance.

Products are the nodes of a graph, weighted links join products that go
together, and a grouping is good if much more weight lies inside its groups than
the products' own link weights would lead one to expect (modularity).

Groups start as single products and merge in rounds.  In each round every group
looks for the neighbour with which it gains most; a coin per group decides who
joins and who is joined, so that all groups can act at once.  Groups that join the
same neighbour do so best first, and only while the next one still adds to the
modularity with all earlier ones counted against it.  So no round lowers the
modularity, groups stay connected, and the number of rounds grows with the
logarithm of the number of products.  Weights are whole numbers, which makes sums
exact and the result repeatable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEIGHT_SCALE = 1_000_000  # link weights are kept to six decimals


def weighted_links(pairs: DataFrame) -> DataFrame:
    """Links a, b, weight in both directions from pair statistics, for pairs with a lift above 1."""
    above = F.col("co_orders").cast("decimal(19,0)") * F.col("total_orders") > (
        F.col("orders_a").cast("decimal(19,0)") * F.col("orders_b")
    )
    weight = F.round(F.col("lift") * WEIGHT_SCALE).cast("bigint").alias("weight")
    links = pairs.where(above).select(F.col("prod_a").alias("a"), F.col("prod_b").alias("b"), weight)
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight"))


def _store(rows: DataFrame, work_dir: str) -> DataFrame:
    """Write and reread: a checkpoint would carry the constraints of all earlier rounds into the next plan."""
    path = f"{work_dir}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def modularity(links: DataFrame, groups: DataFrame) -> float:
    """Modularity of ``groups`` (product_id, cluster_id) over :func:`weighted_links`; 0 without links."""
    a = groups.select(F.col("product_id").alias("a"), F.col("cluster_id").alias("_ga"))
    b = groups.select(F.col("product_id").alias("b"), F.col("cluster_id").alias("_gb"))
    per_group = links.join(a, "a").join(b, "b").groupBy("_ga").agg(
        F.sum("weight").alias("all"), F.sum(F.when(F.col("_ga") == F.col("_gb"), F.col("weight"))).alias("inside")
    )
    row = per_group.agg(
        F.sum("all"), F.sum("inside"), F.sum(F.col("all").cast("double") * F.col("all"))
    ).first()
    total = row[0] or 0
    return (row[1] or 0) / total - row[2] / total**2 if total else 0.0


def _coin(group: str, round_no: int):
    return F.pmod(F.xxhash64(F.lit(round_no), F.col(group)), F.lit(2))


def merge_groups(links: DataFrame, groups: DataFrame, work_dir: str, by_chance: float = 1.0) -> DataFrame:
    """Merge ``groups`` (product_id, cluster_id, weight) along links until no merge gains anything.

    ``weight`` is the sum of all links of the product.  ``by_chance`` scales the
    weight expected between two groups; with 0, all linked groups become one.
    """
    total = groups.agg(F.sum("weight")).first()[0]
    if not total:
        return groups
    label = groups.select("product_id", "cluster_id")
    links = links.join(label.toDF("a", "_a"), "a").join(label.toDF("b", "_b"), "b").select(
        F.col("_a").alias("a"), F.col("_b").alias("b"), "weight"
    )
    round_no = 0
    while True:
        links = _store(links.where("a != b").groupBy("a", "b").agg(F.sum("weight").alias("weight")), work_dir)
        sizes = groups.groupBy("cluster_id").agg(F.sum("weight").alias("size"))
        expected = F.col("size_a").cast("double") * F.col("size_b") * by_chance / total
        best = _store(links.join(sizes.toDF("a", "size_a"), "a").join(sizes.toDF("b", "size_b"), "b").withColumn(
            "gain", F.col("weight") - expected
        ).where("gain > 0").groupBy("a").agg(
            F.max(F.struct("gain", (-F.col("b")).alias("minus_b"), "b", "weight", "size_a", "size_b")).alias("m")
        ).select("a", "m.*"), work_dir)
        if best.isEmpty():
            return groups
        earlier = Window.partitionBy("b").orderBy(F.desc("gain"), "a").rowsBetween(Window.unboundedPreceding, -1)
        joined = F.col("size_b") + F.coalesce(F.sum("size_a").over(earlier), F.lit(0))
        moves = best.where((_coin("a", round_no) == 0) & (_coin("b", round_no) == 1)).withColumn(
            "joined", joined
        ).where(F.col("weight") > F.col("size_a").cast("double") * F.col("joined") * by_chance / total).select(
            F.col("a").alias("cluster_id"), F.col("b").alias("_to")
        )
        groups = _store(groups.join(moves, "cluster_id", "left").select(
            "product_id", F.coalesce("_to", "cluster_id").alias("cluster_id"), "weight"
        ), work_dir)
        links = links.join(moves.toDF("a", "_a"), "a", "left").join(moves.toDF("b", "_b"), "b", "left").select(
            F.coalesce("_a", "a").alias("a"), F.coalesce("_b", "b").alias("b"), "weight"
        )
        round_no += 1


def product_clusters(pairs: DataFrame, products: DataFrame, work_dir: str) -> DataFrame:
    """One row per product with a link: its cluster (named by its smallest product) and the cluster's size.

    ``pairs`` are product pair statistics, ``products`` has product_id and
    aisle_id; interim results go to new folders under ``work_dir``.  If the aisles themselves are the better grouping, the connected parts
    of the aisles are the start instead of single products.
    """
    links = _store(weighted_links(pairs), work_dir)
    single = _store(links.groupBy(F.col("a").alias("product_id")).agg(F.sum("weight").alias("weight")).select(
        "product_id", F.col("product_id").alias("cluster_id"), "weight"
    ), work_dir)
    found = merge_groups(links, single, work_dir)
    aisles = products.select("product_id", F.col("aisle_id").alias("cluster_id"))
    if modularity(links, found) < modularity(links, aisles):
        same_aisle = links.join(aisles.toDF("a", "_a"), "a").join(aisles.toDF("b", "_b"), "b").where("_a = _b")
        pieces = merge_groups(same_aisle.select("a", "b", "weight"), single, work_dir, by_chance=0.0)
        found = merge_groups(links, pieces, work_dir)
    names = found.groupBy("cluster_id").agg(
        F.min("product_id").alias("_name"), F.count(F.lit(1)).alias("cluster_size")
    )
    return found.join(names, "cluster_id").select("product_id", F.col("_name").alias("cluster_id"), "cluster_size")
