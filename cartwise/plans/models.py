"""Model jobs: train, save, score and evaluate the four models of the project.

* recommender: will a candidate product be in the user's next order;
* churn: is the gap after a snapshot at least the churn horizon;
* ltv: items bought in the next 90 days after a snapshot;
* forecast: next-window units per SKU from lag features.

Fitted models and their metrics go to ``<output>/models/<name>``; inputs are
written to a new folder under ``<output>/work/<name>`` before fitting.  Reports
read the scores and models of the latest training run and train only if there
was none; train again after the export has changed.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from cartwise.config import export_name, output_path, run_path
from cartwise.operators import churn as ch
from cartwise.operators import forecast as fc
from cartwise.operators import models as ml
from cartwise.operators import recommender as rc
from cartwise.plans.basket import BasketData
from cartwise.plans.recommender import features_frame, latest_candidates, stored_orders
from cartwise.sources.csv_folder import exists

RECOMMENDER_FEATURES = rc.FEATURES
CHURN_FEATURES = ("observed_orders", "recency", "avg_items_per_order", "recency_x_avg_items")
FORECAST_FEATURES = fc.FEATURE_COLUMNS
Job = Callable[[SparkSession, str], DataFrame]
REC_ID = ["user_id", "snapshot_order_number", "product_id"]


def _model_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    return output_path(spark, "models", export_name(data_dir), name)


def _work(spark: SparkSession, data_dir: str, name: str) -> str:
    """New folder for one run's data or scores, so that earlier results stay readable."""
    return run_path(spark, data_dir, f"work/{name}")


def _keep_scores(spark: SparkSession, data_dir: str, name: str, scored: DataFrame) -> DataFrame:
    """Write the held-out scores of a training run and note their folder beside the model."""
    path = _work(spark, data_dir, f"{name}_scored")
    scored = ml.materialize(scored, path)
    note = spark.range(1).select(F.lit(path).alias("path"))
    note.write.mode("overwrite").parquet(_model_dir(spark, data_dir, name) + "_scores")
    return scored


def _latest_scores(spark: SparkSession, data_dir: str, name: str, train: Job) -> DataFrame:
    """Held-out scores of the latest training run; trains if there are none."""
    note = _model_dir(spark, data_dir, name) + "_scores"
    if exists(spark, f"{note}/_SUCCESS"):
        path = spark.read.parquet(note).first().path
        if exists(spark, f"{path}/_SUCCESS"):
            return spark.read.parquet(path)
    return train(spark, data_dir)


def _saved_model(spark: SparkSession, data_dir: str, name: str, train: Job) -> PipelineModel:
    """The saved model; trains if there is none."""
    path = _model_dir(spark, data_dir, name)
    if not exists(spark, path):
        train(spark, data_dir)
    return ml.load(path)


def _recommender_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with their split, read from the sample that ``features_frame`` writes."""
    feats = features_frame(BasketData.read(spark, data_dir))
    return rc.with_split(feats, feats)


def train_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the next-order classifier on train users; score held-out users' candidates."""
    data = _recommender_data(spark, data_dir)
    model = ml.fit(data.filter("split = 'train'"), RECOMMENDER_FEATURES, "label_next", "classifier", "user_id")
    path = _model_dir(spark, data_dir, "recommender")
    ml.save(model, path)
    ml.materialize(rc.popularity_limits(data), path + "_limits")
    scored = ml.probability(model, data.filter("split = 'test'"), "score").select(*REC_ID, "label_next", "score")
    scored = _keep_scores(spark, data_dir, "recommender", scored)
    ml.write_metrics(spark, path + "_metrics", test_roc_auc=ml.roc_auc(scored, "score", "label_next"))
    return scored


def recommender_topk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at 5, 10, 20 of the recommender's ranked lists."""
    return ml.topk_metrics(_latest_scores(spark, data_dir, "recommender", train_recommender))


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the export's current feature rows with the saved recommender; top 10 per snapshot ranked."""
    model = _saved_model(spark, data_dir, "recommender", train_recommender)
    data = features_frame(BasketData.read(spark, data_dir))
    scored = ml.probability(model, data, "score")
    rank = F.row_number().over(Window.partitionBy("user_id", "snapshot_order_number")
                               .orderBy(F.col("score").desc(), "product_id"))
    ranked = scored.withColumn("_r", rank)
    return ranked.select(*REC_ID, "score", F.when(F.col("_r") <= 10, F.col("_r")).cast("int").alias("rec_rank"))


def next_order_recommendations(spark: SparkSession, data_dir: str, top_k: int = 10) -> DataFrame:
    """Recommend to each customer the products bought before that the saved model expects in the coming order.

    Scores every product of the customer's history as of their latest order,
    writes the ``top_k`` best per customer as a table and returns it.  Popularity is
    scaled by the limits of the rows that the model was trained on.
    """
    model = _saved_model(spark, data_dir, "recommender", train_recommender)
    b = BasketData.read(spark, data_dir)
    path = _model_dir(spark, data_dir, "recommender") + "_limits"
    if exists(spark, f"{path}/_SUCCESS"):
        limits = spark.read.parquet(path)
    else:
        limits = ml.materialize(rc.popularity_limits(features_frame(b)), path)
    best = rc.top_products(ml.probability(model, latest_candidates(b, limits), "score"), top_k)
    return ml.materialize(
        best.select("user_id", "rec_rank", "snapshot_order_number", "product_id", "score"),
        run_path(spark, data_dir, "recommendations"),
    )


def _churn_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with their split; they are written before the split, which reads them several times."""
    b = stored_orders(BasketData.read(spark, data_dir))
    feats = ml.materialize(ch.churn_features(ch.ltv_future_items(b.orders, b.basket)), _work(spark, data_dir, "churn"))
    return rc.with_split(feats, feats)


def train_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn classifier on snapshot features; held-out users scored."""
    data = _churn_data(spark, data_dir)
    model = ml.fit(data.filter("split = 'train'"), CHURN_FEATURES, "churn_label", "classifier", "user_id")
    path = _model_dir(spark, data_dir, "churn")
    ml.save(model, path)
    scored = ml.probability(model, data.filter("split = 'test'"), "churn_probability").select(
        "user_id", "snapshot_order_number", "churn_label", "churn_probability"
    )
    scored = _keep_scores(spark, data_dir, "churn", scored)
    ml.write_metrics(spark, path + "_metrics", test_roc_auc=ml.roc_auc(scored, "churn_probability", "churn_label"))
    return scored


def churn_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration of the churn model in ten right-closed bins."""
    return ml.calibration(_latest_scores(spark, data_dir, "churn", train_churn), "churn_probability", "churn_label")


def train_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regressor of items in the next 90 days; held-out actual and predicted."""
    data = _churn_data(spark, data_dir)
    model = ml.fit(data.filter("split = 'train'"), CHURN_FEATURES, "items_next_n_days", "regressor", "user_id")
    path = _model_dir(spark, data_dir, "ltv")
    ml.save(model, path)
    scored = ml.prediction(model, data.filter("split = 'test'"), "predicted").select(
        "user_id", "snapshot_order_number", F.col("items_next_n_days").cast("bigint").alias("actual"), "predicted"
    )
    scored = _keep_scores(spark, data_dir, "ltv", scored)
    err = ml.regression_error(scored).first()
    ml.write_metrics(spark, path + "_metrics", mse=err.mse, rmse=err.rmse)
    return scored


def _forecast_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag features; the sales per window are written first, as the series and its span both read them."""
    sales = fc.sku_window_sales(BasketData.read(spark, data_dir).basket)
    sales = ml.materialize(sales, _work(spark, data_dir, "window_sales"))
    return ml.materialize(fc.sku_time_features(sales), _work(spark, data_dir, "forecast"))


def train_sku_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-window-ahead SKU demand regressor; held-out products scored."""
    feats = _forecast_data(spark, data_dir)
    data = feats.join(fc.split_by_product(feats, sample_size=2000), "product_id")
    model = ml.fit(data.filter("split = 'train'"), FORECAST_FEATURES, "lead_1", "regressor", "product_id")
    path = _model_dir(spark, data_dir, "forecast")
    ml.save(model, path)
    scored = ml.prediction(model, data.filter("split = 'test'"), "predicted").select(
        "product_id", "window_id", F.col("lead_1").cast("bigint").alias("actual"), "predicted"
    )
    scored = _keep_scores(spark, data_dir, "forecast", scored)
    err = ml.regression_error(scored).first()
    ml.write_metrics(spark, path + "_metrics", mse=err.mse, rmse=err.rmse)
    return scored


def forecast_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, RMSE and sMAPE of the SKU forecast on held-out products."""
    return ml.regression_error(_latest_scores(spark, data_dir, "forecast", train_sku_forecast))


def forecast_backtest(spark: SparkSession, data_dir: str, n_folds: int = 3) -> DataFrame:
    """Rolling-origin backtest over pseudo-week windows.

    Fold f has origin W - n_folds + f - 1 (W the largest window): train on
    rows whose target window (window_id + 1) is before the origin, score the
    rows whose target is the origin window.
    """
    feats = _forecast_data(spark, data_dir)
    w_max = feats.agg(F.max("window_id")).first()[0]
    schema = T.StructType([
        T.StructField("fold", T.IntegerType()), T.StructField("origin_window", T.LongType()),
        T.StructField("rows", T.LongType()), T.StructField("mse", T.DoubleType()),
        T.StructField("rmse", T.DoubleType()), T.StructField("smape", T.DoubleType()),
    ])
    out = spark.createDataFrame([], schema)
    if w_max is None:
        return out
    for fold in range(1, n_folds + 1):
        origin = w_max - n_folds + fold - 1
        train = feats.filter(F.col("window_id") + 1 < origin)
        test = feats.filter(F.col("window_id") == origin - 1)
        if train.isEmpty() or test.isEmpty():
            continue
        model = ml.fit(train, FORECAST_FEATURES, "lead_1", "regressor", "product_id")
        scored = ml.prediction(model, test, "predicted").select(F.col("lead_1").alias("actual"), "predicted")
        err = ml.regression_error(scored).select(
            F.lit(fold).cast("int").alias("fold"), F.lit(origin).cast("long").alias("origin_window"),
            F.col("rows").cast("long"), "mse", "rmse", "smape",
        )
        out = out.unionByName(err)
    return out


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised gain importance per feature of the four models, ranked."""
    rows = []
    for name, feats, train in (
        ("recommender", RECOMMENDER_FEATURES, train_recommender), ("churn", CHURN_FEATURES, train_churn),
        ("ltv", CHURN_FEATURES, train_ltv), ("forecast", FORECAST_FEATURES, train_sku_forecast),
    ):
        model = _saved_model(spark, data_dir, name, train)
        ranked = sorted(ml.importances(model, feats), key=lambda t: (-t[1], t[0]))
        rows += [(name, f, v, i + 1) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "model string, feature string, importance double, rank int")


def baseline_mse(train: DataFrame, test: DataFrame, target: str, actual: str = "actual") -> float:
    """MSE on ``test`` of predicting the train rows' mean target (a quality floor)."""
    mean = train.agg(F.avg(target)).first()[0]
    return float(test.agg(F.avg((F.col(actual) - F.lit(mean)) ** 2)).first()[0] or math.nan)
