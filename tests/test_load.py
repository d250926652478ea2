import os
import re
import shutil
import tempfile

import pytest
from cartwise.plans import reorder


def test_gap_parsing_rounds_half_to_even(spark):
    from pyspark.sql import functions as F

    from cartwise.functions.numeric import gap_is_valid, parse_gap
    texts = ["7.5", "6.5", " 7.0", "7", "", None, "NaN", "n/a", "-", "?", "  ", "0.5", "1.5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: (r.v, r.ok) for r in df.select("t", parse_gap("t").alias("v"), gap_is_valid("t").alias("ok")).collect()}
    assert got["7.5"] == (8, True) and got["6.5"] == (6, True) and got[" 7.0"] == (7, True)
    assert got["0.5"] == (0, True) and got["1.5"] == (2, True)
    assert got[""] == (None, True) and got[None] == (None, True) and got["  "] == (None, True)
    for junk in ["NaN", "n/a", "-", "?"]:
        assert got[junk][1] is False


def test_parametrised_sql_over_cleaned_views(spark, sf001):
    from cartwise.plans import operations
    from cartwise.plans.sql import run_sql

    q = """
        SELECT o.order_dow, count(DISTINCT o.order_id) AS orders_count
        FROM orders o JOIN order_products l ON l.order_id = o.order_id
        WHERE o.order_dow >= :first_day
        GROUP BY o.order_dow
    """
    got = {r.order_dow: r.orders_count for r in run_sql(spark, sf001, q, {"first_day": 3}).collect()}
    heat = operations.hourly_heatmap(spark, sf001).collect()
    want: dict[int, int] = {}
    for r in heat:
        if r.order_dow >= 3:
            want[r.order_dow] = want.get(r.order_dow, 0) + r.orders_count
    assert got == want and got


def test_a_second_export_leaves_the_first_result_readable(spark, odd, sf001):
    first = reorder.reorder_training_rows(spark, odd)
    rows = first.count()
    reorder.reorder_training_rows(spark, sf001)
    assert first.count() == rows
