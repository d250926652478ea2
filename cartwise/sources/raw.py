"""Raw basket export: six Parquet tables in one folder.

``departments``, ``aisles``, ``products``, ``shop_orders``,
``order_products_prior`` and ``order_products_train``, each stored as
``<folder>/<name>.parquet``.  Nothing is cleaned here; see
``cartwise.operators.cleaning``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "departments",
    "aisles",
    "products",
    "shop_orders",
    "order_products_prior",
    "order_products_train",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class RawTables:
    """The six raw tables of one export, read lazily from Parquet."""

    departments: DataFrame
    aisles: DataFrame
    products: DataFrame
    shop_orders: DataFrame
    order_products_prior: DataFrame
    order_products_train: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "RawTables":
        return cls(**{name: read_table(spark, folder, name) for name in RAW_TABLES})

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in RAW_TABLES}
