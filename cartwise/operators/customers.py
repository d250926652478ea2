"""Customer value: timelines, cadence, value tiles, segments and retention.

There are no calendar dates: a user's time axis is the running sum of the
gaps between their orders.  Per-user windows are bounded: order_number is a
smallint, so one user's timeline has at most 32,767 positions.  The value tile
is computed over all users without a single-partition window (see
:func:`cartwise.functions.ordering.ordered_positions`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.numeric import mean_round_half_away, safe_div
from cartwise.functions.ordering import ordered_positions, tile_of


def running_days(user_col: str = "user_id", order_col: str = "order_number"):
    """Window of a user's orders up to and including this order number (peers included)."""
    return Window.partitionBy(user_col).orderBy(order_col).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def user_timeline(orders: DataFrame) -> DataFrame:
    """All orders with days_since_first_order = running sum of gaps (null as 0)."""
    dsf = F.sum(F.coalesce(F.col("days_since_prior_order"), F.lit(0))).over(running_days())
    return orders.select(*orders.columns, dsf.cast("bigint").alias("days_since_first_order"))


def order_line_counts(basket: DataFrame) -> DataFrame:
    """Per order with lines: items and reordered items (no shuffle: basket is keyed by order)."""
    return basket.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items_in_order"),
        F.count_if(F.col("reordered")).alias("reordered_in_order"),
    )


def user_order_items(timeline: DataFrame, basket: DataFrame) -> DataFrame:
    """Per order with lines: timeline position, basket size and reordered lines."""
    j = timeline.join(order_line_counts(basket), "order_id")
    return j.select(
        "user_id", "order_id", "order_number", "days_since_first_order", "days_since_prior_order",
        "items_in_order", "reordered_in_order",
    )


def user_cadence(orders: DataFrame) -> DataFrame:
    """Median gap per user over orders with a gap (interpolated)."""
    return (
        orders.filter(F.col("days_since_prior_order").isNotNull())
        .groupBy("user_id")
        .agg(F.median("days_since_prior_order").cast("double").alias("median_days_between_orders"))
    )


def customer_metrics(uoi: DataFrame, cadence: DataFrame, n_tiles: int = 20,
                     risk_factor: float = 2.0) -> DataFrame:
    """Per user with lines: orders, items, reorder rate, span, cadence, tile, segment, retention."""
    last = F.max(F.struct("order_number", "order_id", "days_since_prior_order"))
    per_user = uoi.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("items_in_order").alias("total_items"),
        F.sum("reordered_in_order").alias("_reordered"),
        F.max("days_since_first_order").alias("days_from_first_to_last"),
        last.alias("_last"),
    )
    ranked = ordered_positions(per_user, [], "total_items", "user_id", prefix="_t")
    tile = tile_of(F.col("_t_pos"), F.col("_t_n"), n_tiles)
    j = ranked.join(cadence, "user_id", "left")
    median = F.col("median_days_between_orders")
    last_gap = F.col("_last.days_since_prior_order")
    retention = (
        F.when(median.isNull(), F.lit("insufficient_history"))
        .when(last_gap > F.lit(risk_factor) * median, F.lit("at_risk"))
        .otherwise(F.lit("active"))
    )
    return j.select(
        "user_id",
        "total_orders",
        mean_round_half_away("total_items", "total_orders").alias("avg_items_per_order"),
        F.col("total_items").cast("bigint").alias("total_items"),
        safe_div("_reordered", "total_items").alias("overall_reorder_rate"),
        F.col("days_from_first_to_last").cast("bigint").alias("days_from_first_to_last"),
        median.alias("median_days_between_orders"),
        last_gap.alias("days_since_last_order"),
        tile.alias("decile_by_items"),
        F.when(tile == 1, F.lit("high_value")).otherwise(F.lit("normal")).alias("value_segment"),
        retention.alias("retention_flag"),
    )


def top_customers(metrics: DataFrame, limit: int = 100) -> DataFrame:
    return metrics.orderBy(F.col("total_items").desc(), F.col("user_id").asc()).limit(limit)


def retention_summary(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("value_segment", "retention_flag").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("total_items").cast("bigint").alias("total_items"),
        F.avg("total_orders").alias("avg_total_orders"),
    )


def behaviour_segments(metrics: DataFrame) -> DataFrame:
    """Frequent / infrequent by median orders, big / small by median basket."""
    med = metrics.agg(F.struct(
        F.median("total_orders").alias("orders"),
        F.median(F.col("avg_items_per_order").cast("double")).alias("basket"),
        F.sum("total_items").alias("items"),
    )).scalar()
    j = metrics.select(
        "*",
        med.getField("orders").alias("_m_orders"),
        med.getField("basket").alias("_m_basket"),
        med.getField("items").alias("_all_items"),
    )
    freq = F.when(F.col("total_orders") >= F.col("_m_orders"), F.lit("frequent")).otherwise(F.lit("infrequent"))
    size = F.when(F.col("avg_items_per_order").cast("double") >= F.col("_m_basket"), F.lit("big")).otherwise(F.lit("small"))
    g = j.groupBy(freq.alias("frequency"), size.alias("basket")).agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("total_items").cast("bigint").alias("total_items"),
        F.avg("overall_reorder_rate").alias("avg_reorder_rate"),
        F.first("_all_items").alias("_all"),
    )
    return g.select("frequency", "basket", "users", "total_items", "avg_reorder_rate",
                    safe_div("total_items", "_all").alias("share_of_items"))


def reengagement_gap_curve(orders: DataFrame) -> DataFrame:
    """Orders whose gap is at least / exactly d, for d = 0 .. largest gap.

    Gaps are smallints, so the threshold table has at most 32,768 rows and
    its suffix sum is a bounded single window.
    """
    gaps = orders.filter(F.col("days_since_prior_order").isNotNull()).select(
        F.col("days_since_prior_order").cast("int").alias("g")
    )
    hist = gaps.groupBy("g").agg(F.count(F.lit(1)).alias("orders_exactly"))
    bounds = hist.agg(F.max("g").alias("_max"), F.sum("orders_exactly").alias("_all"))
    thresholds = bounds.select(
        F.explode(F.sequence(F.lit(0), F.col("_max"))).alias("threshold_days"), "_all"
    ).filter(F.col("threshold_days").isNotNull())
    dense = thresholds.join(
        F.broadcast(hist.withColumnRenamed("g", "threshold_days")), "threshold_days", "left"
    ).withColumn("orders_exactly", F.coalesce(F.col("orders_exactly"), F.lit(0)).cast("bigint"))
    suffix = Window.orderBy(F.col("threshold_days").desc()).rowsBetween(Window.unboundedPreceding, 0)
    at_least = F.sum("orders_exactly").over(suffix)
    return dense.select(
        F.col("threshold_days").cast("int").alias("threshold_days"),
        at_least.cast("bigint").alias("orders_at_least"),
        safe_div(at_least, "_all").alias("share_at_least"),
        "orders_exactly",
    )


def order_gap_histogram(orders: DataFrame) -> DataFrame:
    """Orders per gap in days since the user's previous order, and their share.

    The shape of the whole customer base's cadence: peaks at 7 and 30 days
    show weekly and monthly shoppers.  First orders (no previous order) form
    the row with a null gap.  Gaps are smallints, so the result is small; the
    count is a hash aggregate with a map-side partial step.
    """
    g = orders.groupBy("days_since_prior_order").agg(F.count(F.lit(1)).alias("orders"))
    total = F.sum("orders").over(Window.partitionBy())
    return g.select("days_since_prior_order", "orders", safe_div("orders", total).alias("share_of_orders"))


def replenishment_due(orders: DataFrame, basket: DataFrame) -> DataFrame:
    """Per (user, product) bought in two or more orders: usual interval and whether it is due again.

    The interval is the median of the days between neighbouring purchases; the
    product is due when at least that many days lie between its latest purchase
    and the user's latest order, with or without lines.
    """
    day = F.col("days_since_first_order")
    days = user_timeline(orders).select(
        "order_id", day.alias("_day"), F.max(day).over(Window.partitionBy("user_id")).alias("_newest")
    )
    bought = basket.select("order_id", "user_id", "product_id").join(days, "order_id")
    previous = F.lag("_day").over(Window.partitionBy("user_id", "product_id").orderBy("_day"))
    usual = bought.withColumn("_gap", F.col("_day") - previous).groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("times_bought"),
        F.median("_gap").alias("median_interval_days"),
        (F.max("_newest") - F.max("_day")).alias("days_since_last"),
    )
    return usual.filter(F.col("times_bought") > 1).withColumn(
        "is_due", F.col("days_since_last") >= F.col("median_interval_days")
    )
