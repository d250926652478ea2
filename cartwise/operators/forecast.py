"""SKU demand per pseudo-week and its lag features.

A pseudo-week is a window of ``window_size`` order numbers on each user's own
timeline (orders 1-7 are window 0).  The dense per-product series comes from
``sequence(min, max)`` per product; order numbers are smallints, so a product
has at most 32,767 / window_size + 1 windows and every per-product window
function runs over a bounded group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.sampling import seeded_hash, smallest_by_hash
from cartwise.operators.churn import HISTORY_SETS

LAG_COLUMNS = ("lag_1", "lag_2", "lag_3", "lag_4")
FEATURE_COLUMNS = (*LAG_COLUMNS, "rolling_mean_3")


def window_id(order_number: str = "order_number", window_size: int = 7):
    return F.floor((F.col(order_number).cast("long") - F.lit(1)) / F.lit(window_size)).cast("bigint")


def sku_window_sales(basket: DataFrame, window_size: int = 7) -> DataFrame:
    """Units sold per (window, product) over prior and train orders."""
    lines = basket.filter(F.col("eval_set").isin(*HISTORY_SETS))
    return lines.groupBy(window_id(window_size=window_size).alias("window_id"), "product_id").agg(
        F.count(F.lit(1)).alias("units_sold")
    )


def sku_time_features(sales: DataFrame, max_lag: int = 4) -> DataFrame:
    """Dense series per product with lag_1..lag_k, rolling_mean_3 and lead_1.

    Lags and lead use the dense series; each product's first window is then
    dropped.
    """
    features = dense_features(sales, max_lag)
    return features.filter(F.col("window_id") > F.col("_lo")).drop("_lo")


def dense_features(sales: DataFrame, max_lag: int) -> DataFrame:
    """The features of all windows, with each product's first window as ``_lo``."""
    span = sales.groupBy("product_id").agg(F.min("window_id").alias("_lo"), F.max("window_id").alias("_hi"))
    dense = span.select("product_id", F.explode(F.sequence("_lo", "_hi")).alias("window_id"), "_lo")
    series = dense.join(sales, ["product_id", "window_id"], "left").withColumn(
        "units_sold", F.coalesce(F.col("units_sold"), F.lit(0)).cast("bigint")
    )
    w = Window.partitionBy("product_id").orderBy("window_id")
    lags = [F.lag("units_sold", k, 0).over(w).cast("bigint").alias(f"lag_{k}") for k in range(1, max_lag + 1)]
    out = series.select("product_id", "window_id", "units_sold", "_lo", *lags,
                        F.lead("units_sold", 1, 0).over(w).cast("bigint").alias("lead_1"))
    out = out.withColumn(
        "rolling_mean_3", (F.col("lag_1") + F.col("lag_2") + F.col("lag_3")).cast("double") / F.lit(3.0)
    )
    cols = ["product_id", "window_id", "units_sold", *[f"lag_{k}" for k in range(1, max_lag + 1)],
            "rolling_mean_3", "lead_1", "_lo"]
    return out.select(*cols)


def sku_window_heatmap(lines: DataFrame, sales: DataFrame, top_n: int = 40, windows: int | None = None) -> DataFrame:
    """Units per window (columns window_0..) for the ``top_n`` most bought products; all windows by default."""
    if windows is None:
        last = sales.agg(F.max("window_id")).first()[0]
        windows = 0 if last is None else last + 1
    top = (
        lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.col("_n").desc(), F.col("product_id").asc()).limit(top_n)
        .select("product_id")
    )
    chosen = sales.join(F.broadcast(top), "product_id", "right")
    cells = [
        F.coalesce(F.sum(F.when(F.col("window_id") == w, F.col("units_sold"))), F.lit(0)).cast("double").alias(f"window_{w}")
        for w in range(windows)
    ]
    return chosen.groupBy("product_id").agg(*cells)


def split_by_product(features: DataFrame, sample_size: int | None = None, seed: int = 42,
                     train_fraction: float = 0.8) -> DataFrame:
    """All products, or up to ``sample_size`` random ones: the first floor(0.8 m) train, the rest test."""
    products = features.select("product_id").distinct().withColumn("_h", seeded_hash(seed, "product_id"))
    if sample_size is None:
        first = smallest_by_hash(products, int(products.count() * train_fraction), "_h", ["product_id"])
        joined = products.join(first.select("product_id", F.lit("train").alias("_train")), "product_id", "left")
        return joined.select("product_id", F.coalesce("_train", F.lit("test")).alias("split"))
    chosen = smallest_by_hash(products, sample_size, "_h", ["product_id"])
    m = F.count(F.lit(1)).over(Window.partitionBy())
    rn = F.row_number().over(Window.orderBy("_h", "product_id"))
    ranked = chosen.select("product_id", rn.alias("_rn"), m.alias("_m"))
    train = F.col("_rn") <= F.floor(F.col("_m") * F.lit(train_fraction))
    return ranked.select("product_id", F.when(train, F.lit("train")).otherwise(F.lit("test")).alias("split"))


def aisle_smoothed_forecast(sales: DataFrame, products: DataFrame, prior_weight: float = 3.0) -> DataFrame:
    """Next-window demand per SKU shrunk toward its aisle's mean per window.

    sku_forecast is the SKU's mean over the last three windows that it has
    been on sale, the current one included; the
    aisle forecast is the mean of that over the aisle's SKUs in the same
    window.  With n = windows of history seen so far (at most 3), the
    smoothed forecast is (n * sku + k * aisle) / (n + k) for prior weight k,
    so young series lean on their aisle and mature ones on themselves.  Rows
    start with each product's second window; the first one counts in its means.
    """
    j = dense_features(sales, 3).join(products.select("product_id", "aisle_id"), "product_id")
    first = Window.partitionBy("product_id").orderBy("window_id")
    j = j.withColumns({
        "_recent": F.avg("units_sold").over(first.rowsBetween(-2, 0)),
        "_n": F.least(F.row_number().over(first), F.lit(3)).cast("double"),
    }).filter(F.col("window_id") > F.col("_lo"))
    aisle = j.groupBy("aisle_id", "window_id").agg(
        F.avg("_recent").alias("aisle_forecast"), F.count(F.lit(1)).alias("aisle_skus")
    )
    out = j.join(aisle, ["aisle_id", "window_id"])
    k = F.lit(float(prior_weight))
    smoothed = (F.col("_n") * F.col("_recent") + k * F.col("aisle_forecast")) / (F.col("_n") + k)
    return out.select(
        "product_id", "aisle_id", "window_id", "units_sold",
        F.col("_recent").alias("sku_forecast"),
        "aisle_forecast", "aisle_skus",
        smoothed.alias("smoothed_forecast"),
        F.col("lead_1").alias("actual_next"),
    )
