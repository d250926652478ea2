"""Customer jobs: timelines, cadence, customer value, segments and re-engagement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators import customers as cu
from cartwise.plans.basket import BasketData
from cartwise.plans.clean_sql import CLEAN_CTES, round2


def _metrics(b: BasketData) -> DataFrame:
    uoi = cu.user_order_items(cu.user_timeline(b.orders), b.basket)
    return cu.customer_metrics(uoi, cu.user_cadence(b.orders))


def user_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: cumulative days since the user's first order, over all eval sets."""
    return cu.user_timeline(BasketData.read(spark, data_dir).orders)


def user_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order with lines: timeline position, basket size, reordered lines."""
    b = BasketData.read(spark, data_dir)
    return cu.user_order_items(cu.user_timeline(b.orders), b.basket)


def replenishment_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatedly bought products per user, their usual interval and whether they are due."""
    b = BasketData.read(spark, data_dir)
    return cu.replenishment_due(b.orders, b.basket)


def user_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's median gap in days between orders."""
    return cu.user_cadence(BasketData.read(spark, data_dir).orders)


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: orders, basket size, reorder rate, span, cadence, value tile, retention."""
    return _metrics(BasketData.read(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """The customers with the most items bought."""
    return cu.top_customers(_metrics(BasketData.read(spark, data_dir)), limit)


def retention_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and items per value segment and retention flag."""
    return cu.retention_summary(_metrics(BasketData.read(spark, data_dir)))


def behaviour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent / infrequent x big / small basket segments and their size."""
    return cu.behaviour_segments(_metrics(BasketData.read(spark, data_dir)))


def reengagement_gap_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders still coming after at least d days without an order, per d."""
    return cu.reengagement_gap_curve(BasketData.read(spark, data_dir).orders)


def order_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per gap in days since the previous order (null: first orders)."""
    return cu.order_gap_histogram(BasketData.read(spark, data_dir).orders)


TIMELINE_CTE = """,
timeline AS (
    SELECT o.*, CAST((SELECT sum(coalesce(x.days_since_prior_order, 0)) FROM clean_orders x
                      WHERE x.user_id = o.user_id AND x.order_number <= o.order_number) AS BIGINT)
                AS days_since_first_order
    FROM clean_orders o
)
"""

UOI_CTE = TIMELINE_CTE + """,
uoi AS (
    SELECT t.user_id, t.order_id, t.order_number, t.days_since_first_order, t.days_since_prior_order,
           c.items_in_order, c.reordered_in_order
    FROM timeline t JOIN (SELECT order_id, count(*) AS items_in_order,
                                 count(*) FILTER (WHERE reordered) AS reordered_in_order
                          FROM clean_lines GROUP BY 1) c USING (order_id)
),
cadence AS (
    SELECT user_id, CAST(quantile_cont(days_since_prior_order, 0.5) AS DOUBLE) AS median_days_between_orders
    FROM clean_orders WHERE days_since_prior_order IS NOT NULL GROUP BY 1
)
"""

METRICS_CTE = UOI_CTE + f""",
pu AS (
    SELECT user_id, count(*) AS total_orders, sum(items_in_order) AS total_items,
           sum(reordered_in_order) AS r, max(days_since_first_order) AS span,
           (list(days_since_prior_order ORDER BY order_number DESC, order_id DESC))[1] AS last_gap
    FROM uoi GROUP BY 1
),
metrics AS (
    SELECT pu.user_id, pu.total_orders,
           {round2('pu.total_items', 'pu.total_orders')} AS avg_items_per_order,
           CAST(pu.total_items AS BIGINT) AS total_items,
           pu.r / pu.total_items AS overall_reorder_rate,
           CAST(pu.span AS BIGINT) AS days_from_first_to_last,
           c.median_days_between_orders,
           pu.last_gap AS days_since_last_order,
           CAST(ntile(20) OVER (ORDER BY pu.total_items DESC, pu.user_id) AS INTEGER) AS decile_by_items,
           CASE WHEN ntile(20) OVER (ORDER BY pu.total_items DESC, pu.user_id) = 1
                THEN 'high_value' ELSE 'normal' END AS value_segment,
           CASE WHEN c.median_days_between_orders IS NULL THEN 'insufficient_history'
                WHEN pu.last_gap > 2 * c.median_days_between_orders THEN 'at_risk'
                ELSE 'active' END AS retention_flag
    FROM pu LEFT JOIN cadence c USING (user_id)
)
"""

USER_TIMELINE_SQL = CLEAN_CTES + TIMELINE_CTE + "SELECT * FROM timeline"

USER_ORDER_ITEMS_SQL = CLEAN_CTES + UOI_CTE + "SELECT * FROM uoi"

USER_CADENCE_SQL = CLEAN_CTES + UOI_CTE + "SELECT * FROM cadence"

CUSTOMER_METRICS_SQL = CLEAN_CTES + METRICS_CTE + "SELECT * FROM metrics"

TOP_CUSTOMERS_SQL = CLEAN_CTES + METRICS_CTE + """
SELECT * FROM metrics ORDER BY total_items DESC, user_id LIMIT 100
"""

RETENTION_SUMMARY_SQL = CLEAN_CTES + METRICS_CTE + """
SELECT value_segment, retention_flag, count(*) AS users, CAST(sum(total_items) AS BIGINT) AS total_items,
       avg(total_orders) AS avg_total_orders
FROM metrics GROUP BY 1, 2
"""

BEHAVIOUR_SEGMENTS_SQL = CLEAN_CTES + METRICS_CTE + """,
m AS (SELECT quantile_cont(total_orders, 0.5) AS mo,
             quantile_cont(CAST(avg_items_per_order AS DOUBLE), 0.5) AS mb,
             sum(total_items) AS all_items FROM metrics)
SELECT CASE WHEN total_orders >= m.mo THEN 'frequent' ELSE 'infrequent' END AS frequency,
       CASE WHEN CAST(avg_items_per_order AS DOUBLE) >= m.mb THEN 'big' ELSE 'small' END AS basket,
       count(*) AS users, CAST(sum(total_items) AS BIGINT) AS total_items,
       avg(overall_reorder_rate) AS avg_reorder_rate,
       sum(total_items) / any_value(m.all_items) AS share_of_items
FROM metrics, m GROUP BY 1, 2
"""

REENGAGEMENT_GAP_CURVE_SQL = CLEAN_CTES + """,
gaps AS (SELECT days_since_prior_order AS g FROM clean_orders WHERE days_since_prior_order IS NOT NULL),
d AS (SELECT CAST(range AS INTEGER) AS threshold_days FROM range(0, (SELECT max(g) + 1 FROM gaps)))
SELECT d.threshold_days,
       (SELECT count(*) FROM gaps WHERE g >= d.threshold_days) AS orders_at_least,
       (SELECT count(*) FROM gaps WHERE g >= d.threshold_days) / (SELECT count(*) FROM gaps) AS share_at_least,
       (SELECT count(*) FROM gaps WHERE g = d.threshold_days) AS orders_exactly
FROM d
"""

ORDER_GAP_HISTOGRAM_SQL = CLEAN_CTES + """
SELECT days_since_prior_order, count(*) AS orders,
       count(*) / (SELECT count(*) FROM clean_orders) AS share_of_orders
FROM clean_orders GROUP BY days_since_prior_order
"""

REPLENISHMENT_DUE_SQL = CLEAN_CTES + """,
timeline AS (
    SELECT order_id, user_id,
           sum(coalesce(days_since_prior_order, 0)) OVER (PARTITION BY user_id ORDER BY order_number) AS day
    FROM clean_orders
),
newest AS (SELECT user_id, max(day) AS today FROM timeline GROUP BY user_id),
purchases AS (
    SELECT user_id, product_id, day, day - lag(day) OVER (PARTITION BY user_id, product_id ORDER BY day) AS gap
    FROM clean_lines JOIN timeline USING (order_id)
)
SELECT user_id, product_id, count(*) AS times_bought, CAST(median(gap) AS DOUBLE) AS median_interval_days,
       CAST(any_value(today) - max(day) AS BIGINT) AS days_since_last,
       any_value(today) - max(day) >= median(gap) AS is_due
FROM purchases JOIN newest USING (user_id) GROUP BY user_id, product_id HAVING count(*) > 1
"""
