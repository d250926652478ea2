"""Operations jobs: per-order shape, hourly heatmap, cart positions, picking load.

Each job takes a Spark session and the folder of the raw export and returns
a DataFrame.  The ``*_SQL`` constants state the same results in DuckDB SQL
over the raw tables, for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators import operations as ops
from cartwise.plans.basket import BasketData
from cartwise.plans.clean_sql import CLEAN_CTES, round2


def order_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order with lines: day, hour, items and distinct aisles."""
    b = BasketData.read(spark, data_dir)
    return ops.order_item_counts(b.basket, b.products)


def hourly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, mean basket size and mean aisles per day-of-week and hour."""
    b = BasketData.read(spark, data_dir)
    return ops.hourly_heatmap(ops.order_item_counts(b.basket, b.products))


def product_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: mean cart position and occurrences, for pick-path routing."""
    return ops.product_positions(BasketData.read(spark, data_dir).lines)


def picking_staff_per_hour(spark: SparkSession, data_dir: str, picks_per_staff_hour: int = 60) -> DataFrame:
    """Item picks per day-of-week and hour and the pickers they need."""
    b = BasketData.read(spark, data_dir)
    return ops.picking_staff_per_hour(ops.order_item_counts(b.basket, b.products), picks_per_staff_hour)


def early_cart_products(spark: SparkSession, data_dir: str, min_occurrences: int = 50) -> DataFrame:
    """Often-bought products that go early into the cart, ranked."""
    return ops.early_cart_products(BasketData.read(spark, data_dir).lines, min_occurrences)


def wide_aisle_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders spanning more aisles than 95% of orders."""
    b = BasketData.read(spark, data_dir)
    return ops.wide_aisle_orders(ops.order_stats(b.basket, b.products))


def reorder_rate_by_cart_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of reordered lines at each cart position."""
    return ops.reorder_rate_by_cart_position(BasketData.read(spark, data_dir).lines)


def department_reorder_by_order_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder rate per department as customers' order numbers grow."""
    b = BasketData.read(spark, data_dir)
    return ops.department_reorder_by_order_number(b.basket, b.products, b.departments)


def department_hourly_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each department's lines per day-of-week and hour and their share of its week."""
    b = BasketData.read(spark, data_dir)
    return ops.department_hourly_mix(b.basket, b.products, b.departments)


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per basket size with share and cumulative share."""
    return ops.basket_size_distribution(BasketData.read(spark, data_dir).lines)


ORDER_STATS_CTE = """,
order_stats AS (
    SELECT b.order_id, any_value(b.user_id) AS user_id,
           any_value(b.order_dow) AS order_dow, any_value(b.order_hour_of_day) AS order_hour_of_day,
           count(*) AS items_in_order, count(DISTINCT p.aisle_id) AS distinct_aisles_in_order
    FROM basket b JOIN clean_products p USING (product_id)
    GROUP BY b.order_id
)
"""

ORDER_ITEM_COUNTS_SQL = CLEAN_CTES + ORDER_STATS_CTE + """
SELECT order_id, order_dow, order_hour_of_day, items_in_order, distinct_aisles_in_order FROM order_stats
"""

HOURLY_HEATMAP_SQL = CLEAN_CTES + ORDER_STATS_CTE + f"""
SELECT order_dow, order_hour_of_day, count(*) AS orders_count,
       {round2('sum(items_in_order)', 'count(*)')} AS avg_items_per_order,
       {round2('sum(distinct_aisles_in_order)', 'count(*)')} AS avg_distinct_aisles
FROM order_stats GROUP BY 1, 2 ORDER BY 1, 2
"""

PRODUCT_POSITIONS_SQL = CLEAN_CTES + f"""
SELECT product_id, {round2('sum(add_to_cart_order)', 'count(*)')} AS avg_add_to_cart_pos,
       count(*) AS occurrences
FROM clean_lines GROUP BY product_id
"""

PICKING_STAFF_PER_HOUR_SQL = CLEAN_CTES + ORDER_STATS_CTE + """
SELECT order_dow, order_hour_of_day, count(*) AS orders_count,
       sum(items_in_order) AS item_picks,
       sum(items_in_order) / (SELECT sum(items_in_order) FROM order_stats) AS pick_share,
       CAST(ceil(sum(items_in_order) / 60.0) AS BIGINT) AS staff_needed
FROM order_stats GROUP BY 1, 2
"""

EARLY_CART_PRODUCTS_SQL = CLEAN_CTES + """
SELECT product_id, count(*) AS occurrences,
       avg(add_to_cart_order) AS mean_position,
       count(*) FILTER (WHERE add_to_cart_order <= 3) / count(*) AS early_share,
       CAST(row_number() OVER (ORDER BY avg(add_to_cart_order), product_id) AS INTEGER) AS position_rank
FROM clean_lines GROUP BY product_id HAVING count(*) >= 50
"""

WIDE_AISLE_ORDERS_SQL = CLEAN_CTES + ORDER_STATS_CTE + """
SELECT order_id, user_id, items_in_order, distinct_aisles_in_order, p95
FROM order_stats, (SELECT quantile_cont(distinct_aisles_in_order, 0.95) AS p95 FROM order_stats)
WHERE distinct_aisles_in_order > p95
"""

REORDER_RATE_BY_CART_POSITION_SQL = CLEAN_CTES + """
SELECT add_to_cart_order, count(*) AS lines,
       count(*) FILTER (WHERE reordered) AS reordered_lines,
       count(*) FILTER (WHERE reordered) / count(*) AS reorder_rate
FROM clean_lines GROUP BY add_to_cart_order
"""

DEPARTMENT_HOURLY_MIX_SQL = CLEAN_CTES + """,
cells AS (
    SELECT p.department_id, b.order_dow, b.order_hour_of_day, count(*) AS lines
    FROM basket b JOIN clean_products p USING (product_id)
    GROUP BY 1, 2, 3
)
SELECT c.department_id, d.department, c.order_dow, c.order_hour_of_day, c.lines,
       sum(c.lines) OVER (PARTITION BY c.department_id) AS department_lines,
       c.lines / sum(c.lines) OVER (PARTITION BY c.department_id) AS share_of_department
FROM cells c JOIN departments d ON d.department_id = c.department_id
"""

BASKET_SIZE_DISTRIBUTION_SQL = CLEAN_CTES + """,
sizes AS (SELECT order_id, count(*) AS items_in_order FROM clean_lines GROUP BY order_id),
hist AS (SELECT items_in_order, count(*) AS orders FROM sizes GROUP BY items_in_order)
SELECT items_in_order, orders,
       orders / (SELECT count(*) FROM sizes) AS share_of_orders,
       (SELECT sum(h2.orders) FROM hist h2 WHERE h2.items_in_order <= h.items_in_order)
           / (SELECT count(*) FROM sizes) AS cumulative_share
FROM hist h
"""

DEPARTMENT_REORDER_BY_ORDER_NUMBER_SQL = CLEAN_CTES + """
SELECT department_id, order_number, department, count(*) AS lines_sold,
       count(*) FILTER (WHERE reordered) AS reordered_lines,
       count(*) FILTER (WHERE reordered) / count(*) AS reorder_rate
FROM basket JOIN clean_products USING (product_id) JOIN departments USING (department_id)
GROUP BY department_id, order_number, department
"""
