"""Profiling jobs over the raw export: reproducible row samples and quartiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import profiling as pf
from cartwise.plans.basket import BasketData
from cartwise.sources.raw import read_table

ORDER_NUMERIC_COLUMNS = ("order_number", "order_dow", "order_hour_of_day", "days_since_prior_order")


def sample_rows(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Uniform random sample of raw order rows with the number of rows seen."""
    return pf.sample_rows(read_table(spark, data_dir, "shop_orders"), n, seed)


def column_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the numeric order and cart columns, with exact counts."""
    b = BasketData.read(spark, data_dir)
    orders = b.orders.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in ORDER_NUMERIC_COLUMNS
    ])).alias("s")).select(F.lit("orders").alias("table_name"), "s.column", "s.value")
    lines = b.lines.select(
        F.lit("order_products").alias("table_name"), F.lit("add_to_cart_order").alias("column"),
        F.col("add_to_cart_order").cast("double").alias("value"),
    )
    return pf.column_quantiles_approx(orders.unionByName(lines))
