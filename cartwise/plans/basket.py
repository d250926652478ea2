"""The cleaned basket tables of one export, built lazily and shared by all jobs.

``BasketData.read(spark, folder)`` reads the six raw tables and exposes the
typed, key-checked frames every analytic job starts from:

* ``orders``: accepted orders, one per order_id (all eval sets);
* ``products``: products with known aisle and department;
* ``basket``: valid order lines, one per (order, product), carrying the
  order's user, eval set, number, day, hour and gap;
* ``lines``: the typed order_products table (four columns of ``basket``).

Nothing runs until an action; each property is one logical plan that Catalyst
prunes to the columns a job uses.  ``LoadedBasket`` has the same properties, read
from the tables of an earlier load, so jobs on it clean and join nothing.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators import cleaning
from cartwise.sources.raw import RawTables


class BasketData:
    def __init__(self, raw: RawTables):
        self.raw = raw

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "BasketData":
        return cls(RawTables.read(spark, folder))

    def with_orders(self, orders: DataFrame) -> "BasketData":
        """The same export with ``orders`` as its cleaned orders."""
        other = BasketData(self.raw)
        other.orders = orders
        return other

    @property
    def spark(self) -> SparkSession:
        return self.raw.shop_orders.sparkSession

    @property
    def departments(self) -> DataFrame:
        return cleaning.conform(self.raw.departments, "departments")

    @property
    def aisles(self) -> DataFrame:
        return cleaning.conform(self.raw.aisles, "aisles")

    @cached_property
    def orders(self) -> DataFrame:
        return cleaning.clean_orders(self.raw.shop_orders)

    @cached_property
    def products(self) -> DataFrame:
        return cleaning.clean_products(self.raw.products, self.raw.aisles, self.raw.departments)

    @cached_property
    def raw_lines(self) -> DataFrame:
        return cleaning.tagged_lines(self.raw.order_products_prior, self.raw.order_products_train)

    @cached_property
    def basket(self) -> DataFrame:
        return cleaning.basket_lines(self.raw_lines, self.orders, self.products)

    @property
    def lines(self) -> DataFrame:
        return cleaning.order_lines(self.basket)


class LoadedBasket:
    """The tables that a load wrote under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.departments, self.aisles, self.products, self.orders, self.lines, self.basket = [
            spark.read.parquet(f"{folder.rstrip('/')}/{name}")
            for name in ("departments", "aisles", "products", "orders", "order_products", "basket")
        ]
