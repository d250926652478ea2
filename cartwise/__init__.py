"""cartwise: market-basket analytics on Spark.

Batch analytics over a grocery-basket star schema (orders, order lines,
products, aisles, departments): typed loading with rejects, customer value
and retention, product-pair affinity, assortment Pareto tables, operations
heatmaps, leakage-free reorder / churn / demand features, Spark ML training
and evaluation, and CSV profiling.  Every operator is a DataFrame-to-DataFrame
function built on Spark joins, aggregates and windows.
"""

__version__ = "0.1.0"
