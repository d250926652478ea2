"""Plan shapes the jobs rely on at scale, checked on the physical plan."""

import re

from cartwise.plans import recommender
from cartwise.plans.basket import BasketData


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_join_orders_in_a_sort_merge_join(spark, sf001):
    plan = physical_plan(BasketData.read(spark, sf001).basket)
    assert "SortMergeJoin" in plan
    assert "BroadcastHashJoin [order_id" not in plan


def test_recommender_pairs_stay_where_they_were_counted(spark, sf001):
    key, before = "spark.sql.autoBroadcastJoinThreshold", spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set(key, "-1")  # as with a large catalogue
    try:
        plan = physical_plan(recommender.rule_based_recommender(spark, sf001))
    finally:
        spark.conf.set(key, before)
    assert re.search(r"hashpartitioning\(prod_a#\d+L?, prod_b#", plan)
    assert not re.search(r"hashpartitioning\(prod_[ab]#\d+L?, \d+", plan)
