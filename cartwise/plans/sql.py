"""Ad-hoc SQL over the cleaned star schema.

Analysts who write SQL rather than DataFrame code register the five loaded
tables (``departments``, ``aisles``, ``products``, ``orders``,
``order_products``) as temporary views and run parametrised Spark SQL over
them.  The views are the same lazy, cleaned lineage the jobs use, so Catalyst
still prunes columns and pushes filters into the Parquet scans; parameters are
bound as literals by Spark (named ``:name`` markers), never pasted into the
text.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cartwise.plans.basket import BasketData
from cartwise.plans.load import loaded_frames


def register_star_views(spark: SparkSession, data_dir: str, prefix: str = "") -> list[str]:
    """Register the five cleaned tables as temp views ``<prefix><table>``; return the names."""
    names = []
    for table, df in loaded_frames(BasketData.read(spark, data_dir)).items():
        name = f"{prefix}{table}"
        df.createOrReplaceTempView(name)
        names.append(name)
    return names


def run_sql(spark: SparkSession, data_dir: str, query: str,
            args: Mapping[str, Any] | None = None, prefix: str = "") -> DataFrame:
    """Run ``query`` with named parameters over the cleaned tables of ``data_dir``."""
    register_star_views(spark, data_dir, prefix)
    return spark.sql(query, args=dict(args) if args else None)
