"""Picking jobs: fast-pick zone scores, globally and per department, and the top list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators import picking as pk
from cartwise.plans.basket import BasketData
from cartwise.plans.clean_sql import CLEAN_CTES, round2


def picker_scores(spark: SparkSession, data_dir: str, limit: int = 20000) -> DataFrame:
    """Fast-pick scores of the most ordered products, min-max normalised."""
    b = BasketData.read(spark, data_dir)
    return pk.picker_scores(b.lines, b.products, limit)


def picker_top(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The products to place in the fast-pick zone."""
    b = BasketData.read(spark, data_dir)
    return pk.picker_top(pk.picker_scores(b.lines, b.products), n)


def picker_scores_by_department(spark: SparkSession, data_dir: str, limit: int = 20000) -> DataFrame:
    """Picker scores normalised within each department."""
    b = BasketData.read(spark, data_dir)
    return pk.picker_scores_by_department(b.lines, b.products, limit)


CAND_CTE = f""",
cand AS (
    SELECT p.product_id, p.product_name, p.aisle_id, p.department_id, count(*) AS occurrences,
           {round2('sum(l.add_to_cart_order)', 'count(*)', 6)} AS avg_add_pos
    FROM clean_lines l JOIN clean_products p USING (product_id)
    GROUP BY 1, 2, 3, 4
    ORDER BY occurrences DESC, product_id LIMIT 20000
),
scored AS (SELECT *, occurrences / (CAST(avg_add_pos AS DOUBLE) + 0.000001) AS score FROM cand)
"""

PICKER_SCORES_SQL = CLEAN_CTES + CAND_CTE + """
SELECT s.*, (s.score - b.lo) / (b.hi - b.lo + 0.000000001) AS score_norm
FROM scored s, (SELECT min(score) AS lo, max(score) AS hi FROM scored) b
"""

PICKER_TOP_SQL = CLEAN_CTES + CAND_CTE + """
SELECT *, CAST(row_number() OVER (ORDER BY score_norm DESC, product_id) AS INTEGER) AS pick_rank
FROM (SELECT s.*, (s.score - b.lo) / (b.hi - b.lo + 0.000000001) AS score_norm
      FROM scored s, (SELECT min(score) AS lo, max(score) AS hi FROM scored) b)
ORDER BY score_norm DESC, product_id LIMIT 50
"""

PICKER_SCORES_BY_DEPARTMENT_SQL = CLEAN_CTES + CAND_CTE + """
SELECT s.*, (s.score - b.lo) / (b.hi - b.lo + 0.000000001) AS score_norm
FROM scored s JOIN (SELECT department_id, min(score) AS lo, max(score) AS hi FROM scored GROUP BY 1) b
USING (department_id)
"""
