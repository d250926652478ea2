"""Recommender table jobs: snapshots, candidates, labels, features, sampling, split."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cartwise.config import output_path
from cartwise.operators import recommender as rc
from cartwise.operators.models import materialize
from cartwise.plans.basket import BasketData
from cartwise.plans.clean_sql import CLEAN_CTES, round2


def _labels(b: BasketData) -> DataFrame:
    return rc.labelled_candidates(rc.recent_snapshots(b.orders), b.basket)


def _with_features(b: BasketData, labels: DataFrame) -> DataFrame:
    return rc.training_sample(labels, rc.user_feats(b.orders), rc.product_feats(b.lines, b.products))


def _sampled(b: BasketData, n_neg: int = 3, seed: int = 42) -> DataFrame:
    """Negatives are chosen before the features are joined, so that only the rows kept are moved."""
    labels = rc.few_negatives(rc.recent_snapshots(b.orders), b.basket, n_neg, seed)
    return _with_features(b, rc.negative_sample(labels, n_neg, seed))


def stored_orders(b: BasketData) -> BasketData:
    """The same export with its cleaned orders written once.

    Features read the orders several times.  Copies are found by comparing whole
    rows, so each time all columns would move; of the written table only those in use do.
    """
    path = output_path(b.spark, "work", "orders", uuid.uuid4().hex)
    return b.with_orders(materialize(b.orders, path))


def features_frame(b: BasketData, n_neg: int = 3, seed: int = 42) -> DataFrame:
    """Feature rows of the sampled candidates.

    The sample is written first: it is far smaller than the candidates, and
    scaling popularity, splitting users and training each read it again.
    """
    path = output_path(b.spark, "work", "sampled_candidates", uuid.uuid4().hex)
    return rc.recommender_features(materialize(_sampled(stored_orders(b), n_neg, seed), path))


def latest_candidates(b: BasketData, limits: DataFrame) -> DataFrame:
    """Feature rows of all products that each user bought, as of the user's latest order."""
    b = stored_orders(b)
    latest = rc.labelled_candidates(rc.recent_snapshots(b.orders, 1), b.basket)
    return rc.recommender_features(_with_features(b, latest), limits)


def recent_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's ten latest prior/train orders."""
    return rc.recent_snapshots(BasketData.read(spark, data_dir).orders)


def snapshot_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products each user bought up to each snapshot."""
    b = BasketData.read(spark, data_dir)
    return rc.snapshot_candidates(rc.recent_snapshots(b.orders), b.basket)


def candidate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot candidates labelled by presence in the user's next order."""
    return _labels(BasketData.read(spark, data_dir))


def user_feats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: orders and mean order number."""
    return rc.user_feats(BasketData.read(spark, data_dir).orders)


def product_feats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue product: line count and mean cart position."""
    b = BasketData.read(spark, data_dir)
    return rc.product_feats(b.lines, b.products)


def recommender_training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled candidates with user and product features."""
    b = BasketData.read(spark, data_dir)
    return _with_features(b, _labels(b))


def negative_sample(spark: SparkSession, data_dir: str, n_neg: int = 3, seed: int = 42) -> DataFrame:
    """All positives and up to three seeded-random negatives per snapshot."""
    return _sampled(BasketData.read(spark, data_dir), n_neg, seed)


def recommender_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final recommender feature table."""
    return features_frame(BasketData.read(spark, data_dir))


def split_by_user(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Recommender users split 80/20, no user on both sides."""
    return rc.split_by_user(features_frame(BasketData.read(spark, data_dir)), test_size, seed)


def rule_based_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top products per user from frequency, recency and product reorder affinity."""
    b = BasketData.read(spark, data_dir)
    return rc.rule_based_recommender(b.basket, b.orders)


SNAP_CTE = """,
snaps AS (
    SELECT user_id, order_number AS snapshot_order_number
    FROM (SELECT DISTINCT user_id, order_number FROM clean_orders WHERE eval_set IN ('prior', 'train'))
    QUALIFY dense_rank() OVER (PARTITION BY user_id ORDER BY order_number DESC) <= 10
),
cands AS (
    SELECT DISTINCT s.user_id, s.snapshot_order_number, b.product_id
    FROM snaps s JOIN basket b ON b.user_id = s.user_id AND b.order_number <= s.snapshot_order_number
    WHERE b.eval_set IN ('prior', 'train')
),
labels AS (
    SELECT c.*, CAST(CASE WHEN EXISTS (SELECT 1 FROM basket n WHERE n.user_id = c.user_id
                     AND n.product_id = c.product_id AND n.order_number = c.snapshot_order_number + 1)
                THEN 1 ELSE 0 END AS INTEGER) AS label_next
    FROM cands c
),
ufeats AS (SELECT user_id, count(*) AS total_orders, avg(order_number) AS avg_order_number FROM clean_orders GROUP BY 1),
pfeats AS (
    SELECT p.product_id, count(l.order_id) AS global_order_count,
           CASE WHEN count(l.order_id) > 0 THEN """ + round2("sum(l.add_to_cart_order)", "count(l.order_id)", 5) + """ END
           AS global_avg_add_pos
    FROM clean_products p LEFT JOIN clean_lines l USING (product_id) GROUP BY 1
)
"""

RECENT_SNAPSHOTS_SQL = CLEAN_CTES + SNAP_CTE + "SELECT * FROM snaps"
SNAPSHOT_CANDIDATES_SQL = CLEAN_CTES + SNAP_CTE + "SELECT * FROM cands"
CANDIDATE_LABELS_SQL = CLEAN_CTES + SNAP_CTE + "SELECT * FROM labels"
USER_FEATS_SQL = CLEAN_CTES + SNAP_CTE + "SELECT * FROM ufeats"
PRODUCT_FEATS_SQL = CLEAN_CTES + SNAP_CTE + "SELECT * FROM pfeats"
RECOMMENDER_TRAINING_SAMPLE_SQL = CLEAN_CTES + SNAP_CTE + """
SELECT l.user_id, l.product_id, l.snapshot_order_number, l.label_next, u.total_orders,
       p.global_order_count, p.global_avg_add_pos
FROM labels l LEFT JOIN ufeats u USING (user_id) LEFT JOIN pfeats p USING (product_id)
"""
