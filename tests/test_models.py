import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from cartwise.plans import models as jobs
from cartwise.plans.basket import BasketData


@pytest.fixture(scope="module")
def rec(spark, sf001):
    return jobs.train_recommender(spark, sf001).toPandas()


def _auc(y, s):
    y, s = np.asarray(y), np.asarray(s, dtype=float)
    ranks = pd.Series(s).rank(method="average").to_numpy()
    pos = y == 1
    n1, n0 = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_saved_model_gives_same_scores(spark, sf001, rec):
    again = jobs.score_with_saved_model(spark, sf001).toPandas()
    m = rec.merge(again, on=["user_id", "snapshot_order_number", "product_id"], suffixes=("", "_saved"))
    assert len(m) == len(rec)
    assert np.allclose(m.score, m.score_saved, atol=1e-12)
    top = again.dropna(subset=["rec_rank"])
    assert top.groupby(["user_id", "snapshot_order_number"]).rec_rank.max().max() <= 10


def test_recommendations_rank_all_bought_products_by_the_saved_model(spark, sf001, rec):
    got = jobs.next_order_recommendations(spark, sf001).toPandas()
    b = BasketData.read(spark, sf001)
    latest = b.orders.where("eval_set != 'test'").groupBy("user_id").agg(F.max("order_number").alias("latest"))
    bought = b.basket.where("eval_set != 'test'").select("user_id", "product_id").distinct().join(latest, "user_id")
    sizes = bought.groupBy("user_id").count().toPandas().set_index("user_id")["count"].clip(upper=10)
    per_user = got.groupby("user_id")
    assert per_user.size().sort_index().equals(sizes.sort_index().rename(None))
    assert (per_user.rec_rank.max() == per_user.size()).all() and not got.duplicated(["user_id", "product_id"]).any()
    known = got.merge(bought.toPandas(), on=["user_id", "product_id"])
    assert len(known) == len(got) and (known.latest == known.snapshot_order_number).all()
    ordered = got.sort_values(["user_id", "score", "product_id"], ascending=[True, False, True])
    assert (ordered.groupby("user_id").cumcount() + 1 == ordered.rec_rank).all()
    saved = jobs.score_with_saved_model(spark, sf001).toPandas()
    both = got.merge(saved, on=["user_id", "snapshot_order_number", "product_id"], suffixes=("", "_saved"))
    assert len(both) and np.allclose(both.score, both.score_saved, rtol=0, atol=1e-12)


def test_split_moves_no_rows_and_agrees_with_the_split_of_users(spark):
    rows = spark.createDataFrame([(user, n) for user in [*range(23), None] for n in range(3)], "user_id long, n int")
    split = jobs.rc.with_split(rows, rows)
    assert "Exchange" not in split._jdf.queryExecution().executedPlan().toString()
    by_user = {r.user_id: r.split for r in jobs.rc.split_by_user(rows.where("user_id is not null")).collect()}
    assert sorted(by_user.values()).count("test") == math.ceil(0.2 * 23)
    known = jobs.rc.with_split(rows, rows.where("user_id is not null")).collect()
    assert len(known) == 72
    assert all(r.split == by_user.get(r.user_id, "train") for r in known)


def test_recommender_trains_on_the_written_sample(spark, sf001):
    assert all("sampled_candidates" in path for path in jobs._recommender_data(spark, sf001).inputFiles())


def _inputs_of(monkeypatch, module, name, position):
    """Files that the given argument of a function is read from, noted as the function is called."""
    files, called = [], getattr(module, name)

    def noting(*args, **kwargs):
        files.extend(args[position].inputFiles())
        return called(*args, **kwargs)

    monkeypatch.setattr(module, name, noting)
    return files


def test_churn_users_are_split_from_written_features(spark, sf001, monkeypatch):
    files = _inputs_of(monkeypatch, jobs.rc, "smallest_by_hash", 0)
    jobs._churn_data(spark, sf001)
    assert files and all("/work/churn/" in path for path in files)


def test_forecast_features_read_written_sales(spark, sf001, monkeypatch):
    files = _inputs_of(monkeypatch, jobs.fc, "sku_time_features", 0)
    jobs._forecast_data(spark, sf001)
    assert files and all("/work/window_sales/" in path for path in files)
