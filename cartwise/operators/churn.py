"""Churn and lifetime-value targets and features per order snapshot.

All windows run per user under one shuffle: prior and train orders are joined
to their line counts on order_id first (both sides already keyed by order_id),
then every per-user quantity is a window over that one partitioning.  The
"items in the next N days" target is a range frame over the user's own time
axis (``rangeBetween(1, N)``), not a self join, so it costs one sort per user
instead of a quadratic join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.numeric import safe_div
from cartwise.operators.customers import running_days

HISTORY_SETS = ("prior", "train")


def _churn_base(orders: DataFrame, basket: DataFrame, ltv_days: int) -> DataFrame:
    """Prior/train orders with lines: timeline, basket size, next and max position."""
    pt = orders.filter(F.col("eval_set").isin(*HISTORY_SETS))
    items = basket.groupBy("order_id").agg(F.count(F.lit(1)).alias("items_in_order"))
    j = pt.join(items, "order_id", "left")
    user = Window.partitionBy("user_id")
    dsf = F.sum(F.coalesce(F.col("days_since_prior_order"), F.lit(0))).over(running_days()).cast("bigint")
    timeline = j.select("user_id", "order_id", "order_number", "items_in_order",
                        dsf.alias("days_since_first_order"))
    timeline = timeline.withColumn("_max", F.max("days_since_first_order").over(user))
    with_lines = timeline.filter(F.col("items_in_order").isNotNull())
    seq = Window.partitionBy("user_id").orderBy("order_number", "order_id")
    ahead = Window.partitionBy("user_id").orderBy("days_since_first_order").rangeBetween(1, ltv_days)
    return with_lines.select(
        "user_id", "order_id", "order_number", "days_since_first_order", "items_in_order", "_max",
        F.lead("days_since_first_order").over(seq).alias("_next"),
        F.coalesce(F.sum("items_in_order").over(ahead), F.lit(0)).cast("bigint").alias("_ahead"),
    )


def churn_order_items(orders: DataFrame, basket: DataFrame) -> DataFrame:
    base = _churn_base(orders, basket, 1)
    return base.select("user_id", "order_id", "order_number", "days_since_first_order", "items_in_order")


def _labelled(base: DataFrame, churn_days: int, ltv_days: int) -> DataFrame:
    d, nxt, mx = F.col("days_since_first_order"), F.col("_next"), F.col("_max")
    label = (
        F.when(nxt.isNotNull() & (nxt - d >= churn_days), F.lit(1))
        .when(nxt.isNotNull(), F.lit(0))
        .when(mx - d >= churn_days, F.lit(1))
    )
    kept = base.filter(d + F.lit(ltv_days) <= mx)
    return kept.select(
        "user_id",
        F.col("order_number").alias("snapshot_order_number"),
        F.col("items_in_order").alias("items_in_snapshot"),
        "days_since_first_order",
        nxt.alias("next_days_since_first"),
        mx.alias("max_days_since_first"),
        label.cast("int").alias("churn_label"),
        F.col("_ahead").alias("items_next_n_days"),
    )


def churn_labels(orders: DataFrame, basket: DataFrame, churn_days: int = 30, ltv_days: int = 90) -> DataFrame:
    """Snapshots with enough future history, labelled churned (1) or not (0)."""
    out = _labelled(_churn_base(orders, basket, ltv_days), churn_days, ltv_days)
    return out.drop("items_next_n_days")


def ltv_future_items(orders: DataFrame, basket: DataFrame, churn_days: int = 30, ltv_days: int = 90) -> DataFrame:
    """Labelled snapshots with the items bought in the next ``ltv_days`` days."""
    out = _labelled(_churn_base(orders, basket, ltv_days), churn_days, ltv_days)
    return out.filter(F.col("churn_label").isNotNull()).drop("max_days_since_first")


def churn_features(ltv: DataFrame) -> DataFrame:
    """Observed orders, recency, running items per order and their product; nulls to 0."""
    user = Window.partitionBy("user_id")
    upto = Window.partitionBy("user_id").orderBy("snapshot_order_number").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    avg_items = safe_div(F.sum("items_in_snapshot").over(upto), "snapshot_order_number")
    out = ltv.select(
        *ltv.columns,
        F.count(F.lit(1)).over(user).alias("observed_orders"),
        F.col("days_since_first_order").alias("recency"),
        avg_items.alias("avg_items_per_order"),
    ).withColumn("recency_x_avg_items", F.col("recency") * F.col("avg_items_per_order"))
    return out.fillna(0, subset=["next_days_since_first", "avg_items_per_order", "recency_x_avg_items"])
