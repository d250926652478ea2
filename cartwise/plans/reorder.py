"""Reorder training-set jobs: history features, next-order labels, the written table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.config import run_path
from cartwise.operators import customers as cu
from cartwise.operators import reorder as ro
from cartwise.plans.basket import BasketData
from cartwise.plans.clean_sql import CLEAN_CTES


def _frame(spark: SparkSession, data_dir: str) -> DataFrame:
    b = BasketData.read(spark, data_dir)
    return ro.reorder_frame(b.basket, cu.user_timeline(b.orders))


def reorder_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """History features per bought (user, product, order), before that order."""
    return ro.reorder_features(_frame(spark, data_dir))


def next_order_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each bought product is in the user's next order."""
    return ro.next_order_label(_frame(spark, data_dir))


def write_training_rows(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the full training table as Parquet to ``out_dir`` and read it back.

    Overwrites ``out_dir`` as a whole, so a rerun after a failure leaves the
    same table.
    """
    ro.reorder_training_rows(_frame(spark, data_dir)).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def reorder_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """History features and next-order label per bought line, written as one table."""
    return write_training_rows(spark, data_dir, run_path(spark, data_dir, "reorder_training_rows"))


def reorder_rows_sample(spark: SparkSession, data_dir: str, max_rows: int = 200000, seed: int = 42) -> DataFrame:
    """Reproducible random sample of up to 200,000 training rows."""
    rows = ro.reorder_training_rows(_frame(spark, data_dir))
    return ro.sample_training_rows(rows, max_rows, seed)


FRAME_CTE = """,
timeline AS (
    SELECT o.order_id, CAST((SELECT sum(coalesce(x.days_since_prior_order, 0)) FROM clean_orders x
                      WHERE x.user_id = o.user_id AND x.order_number <= o.order_number) AS BIGINT) AS dsf
    FROM clean_orders o
),
rl AS (SELECT b.*, t.dsf FROM basket b JOIN timeline t USING (order_id)),
frame AS (
    SELECT c.user_id, c.product_id, c.order_number AS snapshot_order_number,
           count(e.order_id) AS times_seen_before,
           coalesce(sum(CASE WHEN e.reordered THEN 1 ELSE 0 END), 0) AS times_reordered_before,
           coalesce(avg(e.add_to_cart_order), 999) AS avg_add_to_cart_before,
           arg_max(e.dsf, e.order_number) AS last_seen_days_since_first,
           max(e.days_since_prior_order) AS max_gap_before,
           CAST(CASE WHEN EXISTS (SELECT 1 FROM basket n WHERE n.user_id = c.user_id
                                  AND n.product_id = c.product_id AND n.order_number = c.order_number + 1)
                     THEN 1 ELSE 0 END AS INTEGER) AS label_next_order
    FROM rl c LEFT JOIN rl e
      ON e.user_id = c.user_id AND e.product_id = c.product_id AND e.order_number < c.order_number
    GROUP BY c.user_id, c.product_id, c.order_number, c.order_id
)
"""

REORDER_FEATURES_SQL = CLEAN_CTES + FRAME_CTE + """
SELECT user_id, product_id, snapshot_order_number, times_seen_before, times_reordered_before,
       avg_add_to_cart_before, last_seen_days_since_first, max_gap_before FROM frame
"""

NEXT_ORDER_LABEL_SQL = CLEAN_CTES + FRAME_CTE + """
SELECT user_id, product_id, snapshot_order_number, label_next_order FROM frame
"""

REORDER_TRAINING_ROWS_SQL = CLEAN_CTES + FRAME_CTE + """
SELECT user_id, product_id, snapshot_order_number, times_seen_before, times_reordered_before,
       avg_add_to_cart_before, last_seen_days_since_first, label_next_order FROM frame
"""
