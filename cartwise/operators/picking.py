"""Fast-pick zone scores: frequent products that go early into the cart.

The candidate set is a top-k report (the most ordered products), taken with
``orderBy().limit()``, which Spark runs as a per-partition top-k heap and a
small final merge.  Min and max for normalisation are one-row aggregates over
the kept rows (or one row per department), broadcast back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.numeric import mean_round_half_away

SCORE_EPS = 1e-6
NORM_EPS = 1e-9


def picker_candidates(lines: DataFrame, products: DataFrame, limit: int = 20000) -> DataFrame:
    """The ``limit`` most ordered catalogue products with score = occurrences / (pos + eps)."""
    per_product = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("occurrences"), F.sum("add_to_cart_order").alias("_pos")
    )
    j = products.join(per_product, "product_id")
    top = j.orderBy(F.col("occurrences").desc(), F.col("product_id").asc()).limit(limit)
    avg_pos = mean_round_half_away("_pos", "occurrences", precision=6)
    return top.select(
        "product_id", "product_name", "aisle_id", "department_id", "occurrences",
        avg_pos.alias("avg_add_pos"),
    ).withColumn(
        "score", F.col("occurrences").cast("double") / (F.col("avg_add_pos").cast("double") + F.lit(SCORE_EPS))
    )


def _normalise(df: DataFrame, lo: str, hi: str) -> DataFrame:
    return df.withColumn(
        "score_norm", (F.col("score") - F.col(lo)) / (F.col(hi) - F.col(lo) + F.lit(NORM_EPS))
    ).drop(lo, hi)


def picker_scores(lines: DataFrame, products: DataFrame, limit: int = 20000) -> DataFrame:
    cand = picker_candidates(lines, products, limit)
    bounds = cand.agg(F.struct(F.min("score").alias("lo"), F.max("score").alias("hi"))).scalar()
    with_bounds = cand.withColumn("_lo", bounds.getField("lo")).withColumn("_hi", bounds.getField("hi"))
    return _normalise(with_bounds, "_lo", "_hi")


def picker_scores_by_department(lines: DataFrame, products: DataFrame, limit: int = 20000) -> DataFrame:
    cand = picker_candidates(lines, products, limit)
    bounds = cand.groupBy("department_id").agg(F.min("score").alias("_lo"), F.max("score").alias("_hi"))
    return _normalise(cand.join(F.broadcast(bounds), "department_id"), "_lo", "_hi").select(
        "product_id", "product_name", "aisle_id", "department_id", "occurrences", "avg_add_pos",
        "score", "score_norm",
    )


def picker_top(scores: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` best products by normalised score, with pick_rank 1..n."""
    top = scores.orderBy(F.col("score_norm").desc(), F.col("product_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("score_norm").desc(), F.col("product_id").asc()))
    return top.withColumn("pick_rank", rank.cast("int"))
