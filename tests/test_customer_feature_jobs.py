import itertools
import math
import re

import pytest

from cartwise.operators import forecast as forecast_operators
from cartwise.operators import recommender as recommender_operators
from cartwise.operators.recommender import rule_based_recommender
from cartwise.plans import churn as ch
from cartwise.plans import customers as cu
from cartwise.plans import forecast as fc
from cartwise.plans import picking as pk
from cartwise.plans import recommender as rc
from cartwise.plans import reorder as ro
from cartwise.plans.basket import BasketData
from tests.compare import assert_same_rows

CASES = [
    ("user_timeline", cu.user_timeline, cu.USER_TIMELINE_SQL),
    ("user_order_items", cu.user_order_items, cu.USER_ORDER_ITEMS_SQL),
    ("user_cadence", cu.user_cadence, cu.USER_CADENCE_SQL),
    ("customer_metrics", cu.customer_metrics, cu.CUSTOMER_METRICS_SQL),
    ("top_customers", cu.top_customers, cu.TOP_CUSTOMERS_SQL),
    ("retention_summary", cu.retention_summary, cu.RETENTION_SUMMARY_SQL),
    ("behaviour_segments", cu.behaviour_segments, cu.BEHAVIOUR_SEGMENTS_SQL),
    ("reengagement_gap_curve", cu.reengagement_gap_curve, cu.REENGAGEMENT_GAP_CURVE_SQL),
    ("order_gap_histogram", cu.order_gap_histogram, cu.ORDER_GAP_HISTOGRAM_SQL),
    ("replenishment_due", cu.replenishment_due, cu.REPLENISHMENT_DUE_SQL),
    ("churn_order_items", ch.churn_order_items, ch.CHURN_ORDER_ITEMS_SQL),
    ("churn_labels", ch.churn_labels, ch.CHURN_LABELS_SQL),
    ("ltv_future_items", ch.ltv_future_items, ch.LTV_FUTURE_ITEMS_SQL),
    ("churn_features", ch.churn_features, ch.CHURN_FEATURES_SQL),
    ("sku_window_sales", fc.sku_window_sales, fc.SKU_WINDOW_SALES_SQL),
    ("sku_time_features", fc.sku_time_features, fc.SKU_TIME_FEATURES_SQL),
    ("sku_window_heatmap", fc.sku_window_heatmap, fc.SKU_WINDOW_HEATMAP_SQL),
    ("picker_scores", pk.picker_scores, pk.PICKER_SCORES_SQL),
    ("picker_top", pk.picker_top, pk.PICKER_TOP_SQL),
    ("picker_scores_by_department", pk.picker_scores_by_department, pk.PICKER_SCORES_BY_DEPARTMENT_SQL),
    ("reorder_features", ro.reorder_features, ro.REORDER_FEATURES_SQL),
    ("next_order_label", ro.next_order_label, ro.NEXT_ORDER_LABEL_SQL),
    ("reorder_training_rows", ro.reorder_training_rows, ro.REORDER_TRAINING_ROWS_SQL),
    ("recent_snapshots", rc.recent_snapshots, rc.RECENT_SNAPSHOTS_SQL),
    ("snapshot_candidates", rc.snapshot_candidates, rc.SNAPSHOT_CANDIDATES_SQL),
    ("candidate_labels", rc.candidate_labels, rc.CANDIDATE_LABELS_SQL),
    ("user_feats", rc.user_feats, rc.USER_FEATS_SQL),
    ("product_feats", rc.product_feats, rc.PRODUCT_FEATS_SQL),
    ("recommender_training_sample", rc.recommender_training_sample, rc.RECOMMENDER_TRAINING_SAMPLE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, duck001, name, job, sql):
    assert assert_same_rows(job(spark, sf001), sql, duck001) > 0


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, name, job, sql):
    assert_same_rows(job(spark, odd), sql, duck_odd)


def test_negative_sample_rules(spark, sf001):
    sample = rc.recommender_training_sample(spark, sf001)
    neg = rc.negative_sample(spark, sf001)
    again = rc.negative_sample(spark, sf001)
    a, b = sorted(neg.collect()), sorted(again.collect())
    assert a == b
    assert set(a) <= set(sample.collect())
    pos_in = sample.filter("label_next = 1").count()
    assert neg.filter("label_next = 1").count() == pos_in
    per_snap_in = {(r[0], r[1]): r[2] for r in sample.filter("label_next = 0")
                   .groupBy("user_id", "snapshot_order_number").count().collect()}
    per_snap_out = {(r[0], r[1]): r[2] for r in neg.filter("label_next = 0")
                    .groupBy("user_id", "snapshot_order_number").count().collect()}
    for k, n in per_snap_in.items():
        assert per_snap_out.get(k, 0) == min(3, n)


def test_negatives_are_weighed_inside_the_users_products(spark, sf001):
    b = BasketData.read(spark, sf001)
    snapshots = recommender_operators.recent_snapshots(b.orders)
    few = recommender_operators.few_negatives(snapshots, b.basket, n_neg=2)
    every = recommender_operators.labelled_candidates(snapshots, b.basket)
    kept = recommender_operators.negative_sample(every, n_neg=2)
    assert sorted(few.select(*kept.columns).collect()) == sorted(kept.collect())
    assert few.count() < every.count()


def test_features_read_the_written_sample(spark, sf001):
    features = rc.recommender_features(spark, sf001)
    assert all("sampled_candidates" in path for path in features.inputFiles())


def test_negatives_are_chosen_before_candidates_leave_their_user(spark, sf001, capsys):
    rc.negative_sample(spark, sf001).explain()
    plan = [line for line in capsys.readouterr().out.splitlines() if re.search("[A-Za-z]", line)]
    depth = [re.search("[A-Za-z]", line).start() for line in plan]
    window = next(
        i for i, line in enumerate(plan) if re.search(r"Window \[row_number.*snapshot_order_number", line)
    )
    below = itertools.takewhile(lambda i: depth[i] > depth[window], range(window + 1, len(plan)))
    ranked = "\n".join(plan[i] for i in below)
    assert "snapshot_order_number" in ranked
    assert "global_order_count" not in ranked
    assert not re.search(r"hashpartitioning\(user_id#\d+L?, (product_id|snapshot_order_number)", ranked)


def test_recommender_features_normalised(spark, sf001):
    rows = rc.recommender_features(spark, sf001).collect()
    assert min(r.pop_norm for r in rows) == 0.0
    assert max(r.pop_norm for r in rows) == 1.0
    assert all(r.global_avg_add_pos is not None for r in rows)


def test_split_by_user_reads_the_written_sample(spark, sf001):
    assert all("sampled_candidates" in path for path in rc.split_by_user(spark, sf001).inputFiles())


def test_split_by_user_exact_and_disjoint(spark, sf001):
    split = rc.split_by_user(spark, sf001).collect()
    users = [r.user_id for r in split]
    assert len(users) == len(set(users))
    n_test = sum(1 for r in split if r.split == "test")
    assert n_test == math.ceil(0.2 * len(users))
    assert sorted(split) == sorted(rc.split_by_user(spark, sf001).collect())


def test_forecast_operators_take_all_products_and_windows(spark):
    sales = spark.range(2500).selectExpr("id AS product_id", "id % 20 AS window_id", "1L AS units_sold")
    split = {r.product_id: r.split for r in forecast_operators.split_by_product(sales).collect()}
    assert len(split) == 2500 and list(split.values()).count("train") == 2000
    sampled = forecast_operators.split_by_product(sales, sample_size=2500).collect()
    assert split == {r.product_id: r.split for r in sampled}
    assert "window_19" in forecast_operators.sku_window_heatmap(sales, sales).columns


def test_split_by_product_sizes(spark, sf001):
    split = fc.split_by_product(spark, sf001, sample_size=100).collect()
    assert len(split) == 100
    assert sum(1 for r in split if r.split == "train") == 80
    small = fc.split_by_product(spark, sf001).collect()
    m = fc.sku_time_features(spark, sf001).select("product_id").distinct().count()
    assert len(small) == min(2000, m)
    assert sum(1 for r in small if r.split == "train") == math.floor(0.8 * len(small))


def test_reorder_rows_sample(spark, sf001):
    rows = ro.reorder_rows_sample(spark, sf001, max_rows=5000).collect()
    assert len(rows) == 5000
    assert len({(r.user_id, r.product_id, r.snapshot_order_number) for r in rows}) == 5000
    assert sorted(rows) == sorted(ro.reorder_rows_sample(spark, sf001, max_rows=5000).collect())
    allrows = ro.reorder_rows_sample(spark, sf001, max_rows=10 ** 9).count()
    assert allrows == ro.reorder_features(spark, sf001).count()


def test_rule_based_recommender_top_k(spark, sf001):
    df = rc.rule_based_recommender(spark, sf001)
    per_user = df.groupBy("user_id").agg({"rec_rank": "max"}).collect()
    assert all(r[1] <= 10 for r in per_user)
    assert df.count() > 0


def test_rule_based_recommender_prefers_what_goes_with_the_latest_basket(spark):
    # User 1 bought 10 and 20 equally often; five other users buy 10 together with 30.
    lines = [(1, 1, 1, 10), (1, 1, 1, 20), (2, 1, 2, 30)] + [
        (order, order, 1, product) for order in range(3, 8) for product in (10, 30)
    ]
    basket = spark.createDataFrame(lines, "order_id long, user_id long, order_number int, product_id long").selectExpr(
        "*", "'prior' as eval_set"
    )
    orders = basket.select("order_id", "user_id", "order_number", "eval_set").distinct()
    rows = {r.product_id: r for r in rule_based_recommender(basket, orders).filter("user_id = 1").collect()}
    assert rows[10].affinity == pytest.approx(5 / (6 + 10))
    assert rows[20].affinity == rows[30].affinity == 0
    assert rows[10].rec_rank < rows[20].rec_rank


def test_aisle_smoothed_forecast_between_sku_and_aisle(spark, sf001):
    rows = fc.aisle_smoothed_forecast(spark, sf001).collect()
    assert rows
    for r in rows[:5000]:
        lo, hi = sorted([r.sku_forecast, r.aisle_forecast])
        assert lo - 1e-9 <= r.smoothed_forecast <= hi + 1e-9


def test_smoothed_forecast_counts_the_first_window(spark):
    from cartwise.operators.forecast import aisle_smoothed_forecast
    sales = spark.createDataFrame([(0, 1, 8), (1, 1, 2), (2, 1, 5), (3, 1, 2)], "window_id long, product_id long, units_sold long")
    products = spark.createDataFrame([(1, 7)], "product_id long, aisle_id long")
    rows = {r.window_id: r for r in aisle_smoothed_forecast(sales, products).collect()}
    assert {w: r.sku_forecast for w, r in rows.items()} == {1: 5.0, 2: 5.0, 3: 3.0}
    assert {w: r.actual_next for w, r in rows.items()} == {1: 5, 2: 2, 3: 0}
