"""Demand forecast inputs: window sales, lag features, heatmap, product split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators import forecast as fc
from cartwise.plans.basket import BasketData
from cartwise.plans.clean_sql import CLEAN_CTES


def sku_window_sales(spark: SparkSession, data_dir: str, window_size: int = 7) -> DataFrame:
    """Units sold per product per pseudo-week of seven order numbers."""
    return fc.sku_window_sales(BasketData.read(spark, data_dir).basket, window_size)


def sku_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense per-product window series with lags, rolling mean and next-window target."""
    return fc.sku_time_features(fc.sku_window_sales(BasketData.read(spark, data_dir).basket))


def sku_window_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product x window matrix of units for the 40 most bought products."""
    b = BasketData.read(spark, data_dir)
    return fc.sku_window_heatmap(b.lines, fc.sku_window_sales(b.basket), windows=15)


def split_by_product(spark: SparkSession, data_dir: str, sample_size: int = 2000, seed: int = 42) -> DataFrame:
    """Up to 2,000 random forecast products, split 80/20 into train and test."""
    feats = fc.sku_time_features(fc.sku_window_sales(BasketData.read(spark, data_dir).basket))
    return fc.split_by_product(feats, sample_size, seed)


def aisle_smoothed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKU demand forecast shrunk toward its aisle's mean demand per window."""
    b = BasketData.read(spark, data_dir)
    return fc.aisle_smoothed_forecast(fc.sku_window_sales(b.basket), b.products)


SWS_CTE = """,
sws AS (
    SELECT CAST(floor((order_number - 1) / 7) AS BIGINT) AS window_id, product_id, count(*) AS units_sold
    FROM basket WHERE eval_set IN ('prior', 'train') GROUP BY 1, 2
)
"""

SKU_WINDOW_SALES_SQL = CLEAN_CTES + SWS_CTE + "SELECT * FROM sws"

SKU_TIME_FEATURES_SQL = CLEAN_CTES + SWS_CTE + """,
span AS (SELECT product_id, min(window_id) AS lo, max(window_id) AS hi FROM sws GROUP BY 1),
dense AS (SELECT product_id, lo, unnest(generate_series(lo, hi)) AS window_id FROM span),
ser AS (
    SELECT d.product_id, d.window_id, d.lo, CAST(coalesce(x.units_sold, 0) AS BIGINT) AS u
    FROM dense d LEFT JOIN sws x USING (product_id, window_id)
)
SELECT s.product_id, s.window_id, s.u AS units_sold,
       coalesce(l1.u, 0) AS lag_1, coalesce(l2.u, 0) AS lag_2, coalesce(l3.u, 0) AS lag_3,
       coalesce(l4.u, 0) AS lag_4,
       (coalesce(l1.u, 0) + coalesce(l2.u, 0) + coalesce(l3.u, 0)) / 3.0 AS rolling_mean_3,
       coalesce(n1.u, 0) AS lead_1
FROM ser s
LEFT JOIN ser l1 ON l1.product_id = s.product_id AND l1.window_id = s.window_id - 1
LEFT JOIN ser l2 ON l2.product_id = s.product_id AND l2.window_id = s.window_id - 2
LEFT JOIN ser l3 ON l3.product_id = s.product_id AND l3.window_id = s.window_id - 3
LEFT JOIN ser l4 ON l4.product_id = s.product_id AND l4.window_id = s.window_id - 4
LEFT JOIN ser n1 ON n1.product_id = s.product_id AND n1.window_id = s.window_id + 1
WHERE s.window_id > s.lo
"""

SKU_WINDOW_HEATMAP_SQL = CLEAN_CTES + SWS_CTE + """,
top AS (SELECT product_id FROM clean_lines GROUP BY 1 ORDER BY count(*) DESC, product_id LIMIT 40)
SELECT t.product_id, """ + ", ".join(
    f"CAST(coalesce(sum(CASE WHEN s.window_id = {w} THEN s.units_sold END), 0) AS DOUBLE) AS window_{w}"
    for w in range(15)
) + """
FROM top t LEFT JOIN sws s USING (product_id) GROUP BY t.product_id
"""
