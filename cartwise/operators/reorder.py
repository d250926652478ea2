"""Leakage-free reorder features and the next-order label per bought line.

For each line (user, product, order) the history is the same user's lines of
the same product in orders with a smaller order number.  Everything is one
window over (user_id, product_id) ordered by order_number, so the job has one
shuffle after the line join and no self join:

* ``rangeBetween(unboundedPreceding, -1)`` is "strictly earlier orders", also
  when two orders of a user share a number;
* ``rangeBetween(1, 1)`` finds a line of the same product in order n + 1.

Groups are bounded by the user's order count (order numbers are smallints).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.sampling import seeded_hash, smallest_by_hash

KEY = ("user_id", "product_id", "snapshot_order_number")
NO_HISTORY_POSITION = 999.0


def reorder_frame(basket: DataFrame, timeline: DataFrame) -> DataFrame:
    """Per line: the five history features and label_next_order."""
    tl = timeline.select("order_id", "days_since_first_order")
    lines = basket.select("user_id", "product_id", "order_id", "order_number", "add_to_cart_order",
                          "reordered", "days_since_prior_order").join(tl, "order_id")
    by = Window.partitionBy("user_id", "product_id").orderBy("order_number")
    before = by.rangeBetween(Window.unboundedPreceding, -1)
    nxt = by.rangeBetween(1, 1)
    return lines.select(
        "user_id",
        "product_id",
        F.col("order_number").alias("snapshot_order_number"),
        F.count(F.lit(1)).over(before).alias("times_seen_before"),
        F.coalesce(F.sum(F.col("reordered").cast("long")).over(before), F.lit(0)).alias("times_reordered_before"),
        F.coalesce(F.avg("add_to_cart_order").over(before), F.lit(NO_HISTORY_POSITION)).alias("avg_add_to_cart_before"),
        F.last("days_since_first_order").over(before).alias("last_seen_days_since_first"),
        F.max("days_since_prior_order").over(before).alias("max_gap_before"),
        (F.count(F.lit(1)).over(nxt) > 0).cast("int").alias("label_next_order"),
    )


def reorder_features(frame: DataFrame) -> DataFrame:
    return frame.drop("label_next_order")


def next_order_label(frame: DataFrame) -> DataFrame:
    return frame.select(*KEY, "label_next_order")


def reorder_training_rows(frame: DataFrame) -> DataFrame:
    return frame.drop("max_gap_before")


def sample_training_rows(rows: DataFrame, max_rows: int = 200000, seed: int = 42) -> DataFrame:
    """Exactly min(max_rows, rows) rows, chosen by a seeded hash of the key."""
    keyed = rows.withColumn("_h", seeded_hash(seed, *KEY))
    return smallest_by_hash(keyed, max_rows, "_h", list(KEY)).drop("_h")
