"""Churn and lifetime-value jobs: snapshot timelines, labels, targets, features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators import churn as ch
from cartwise.plans.basket import BasketData
from cartwise.plans.clean_sql import CLEAN_CTES


def churn_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per prior/train order with lines: timeline position and basket size."""
    b = BasketData.read(spark, data_dir)
    return ch.churn_order_items(b.orders, b.basket)


def churn_labels(spark: SparkSession, data_dir: str, churn_days: int = 30, ltv_days: int = 90) -> DataFrame:
    """Snapshots with enough future history, labelled by the gap to the next order."""
    b = BasketData.read(spark, data_dir)
    return ch.churn_labels(b.orders, b.basket, churn_days, ltv_days)


def ltv_future_items(spark: SparkSession, data_dir: str, churn_days: int = 30, ltv_days: int = 90) -> DataFrame:
    """Churn label plus items bought in the next ``ltv_days`` days per snapshot."""
    b = BasketData.read(spark, data_dir)
    return ch.ltv_future_items(b.orders, b.basket, churn_days, ltv_days)


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn / LTV model features per labelled snapshot."""
    b = BasketData.read(spark, data_dir)
    return ch.churn_features(ch.ltv_future_items(b.orders, b.basket))


COI_CTE = """,
pt AS (SELECT * FROM clean_orders WHERE eval_set IN ('prior', 'train')),
ptl AS (
    SELECT o.*, CAST((SELECT sum(coalesce(x.days_since_prior_order, 0)) FROM pt x
                      WHERE x.user_id = o.user_id AND x.order_number <= o.order_number) AS BIGINT) AS dsf
    FROM pt o
),
coi AS (
    SELECT p.user_id, p.order_id, p.order_number, p.dsf AS days_since_first_order, i.items_in_order
    FROM ptl p JOIN (SELECT order_id, count(*) AS items_in_order FROM clean_lines GROUP BY 1) i USING (order_id)
),
labels AS (
    SELECT n.user_id, n.order_number AS snapshot_order_number, n.items_in_order AS items_in_snapshot,
           n.days_since_first_order, n.nxt AS next_days_since_first, m.mx AS max_days_since_first,
           CAST(CASE WHEN n.nxt IS NOT NULL AND n.nxt - n.days_since_first_order >= 30 THEN 1
                     WHEN n.nxt IS NOT NULL THEN 0
                     WHEN m.mx - n.days_since_first_order >= 30 THEN 1 END AS INTEGER) AS churn_label
    FROM (SELECT c.*, lead(days_since_first_order) OVER (PARTITION BY user_id ORDER BY order_number, order_id) AS nxt
          FROM coi c) n
    JOIN (SELECT user_id, max(dsf) AS mx FROM ptl GROUP BY 1) m USING (user_id)
    WHERE n.days_since_first_order + 90 <= m.mx
),
ltv AS (
    SELECT l.user_id, l.snapshot_order_number, l.items_in_snapshot, l.days_since_first_order,
           l.next_days_since_first, l.churn_label,
           CAST(coalesce((SELECT sum(x.items_in_order) FROM coi x WHERE x.user_id = l.user_id
                 AND x.days_since_first_order > l.days_since_first_order
                 AND x.days_since_first_order <= l.days_since_first_order + 90), 0) AS BIGINT) AS items_next_n_days
    FROM labels l WHERE l.churn_label IS NOT NULL
)
"""

CHURN_ORDER_ITEMS_SQL = CLEAN_CTES + COI_CTE + "SELECT * FROM coi"

CHURN_LABELS_SQL = CLEAN_CTES + COI_CTE + "SELECT * FROM labels"

LTV_FUTURE_ITEMS_SQL = CLEAN_CTES + COI_CTE + "SELECT * FROM ltv"

CHURN_FEATURES_SQL = CLEAN_CTES + COI_CTE + """,
f AS (
    SELECT l.*, count(*) OVER (PARTITION BY user_id) AS observed_orders,
           l.days_since_first_order AS recency,
           (SELECT sum(x.items_in_snapshot) FROM ltv x WHERE x.user_id = l.user_id
             AND x.snapshot_order_number <= l.snapshot_order_number) / l.snapshot_order_number AS avg_items_per_order
    FROM ltv l
)
SELECT user_id, snapshot_order_number, items_in_snapshot, days_since_first_order,
       coalesce(next_days_since_first, 0) AS next_days_since_first, churn_label, items_next_n_days,
       observed_orders, recency, avg_items_per_order, recency * avg_items_per_order AS recency_x_avg_items
FROM f
"""
