"""Recommender training table: snapshots, candidates, labels, features, sampling.

A snapshot is one of a user's latest prior/train orders.  Its candidates are
the products the user bought up to that order.  One reduction per (user,
product) gives the first purchase and the set of order numbers bought; a
join to the user's snapshots on user_id with ``first_order <= snapshot``
emits exactly the result rows, and the next-order label is a lookup in that
set, so no second join over the candidates is needed.
Negatives are sampled per snapshot by a seeded hash.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.numeric import mean_round_half_away
from cartwise.functions.sampling import seeded_hash, smallest_by_hash
from cartwise.operators.affinity import item_order_counts, item_pairs
from cartwise.operators.churn import HISTORY_SETS

FEATURES = ("total_orders", "global_order_count", "global_avg_add_pos", "pop_norm", "user_orders_x_pop")


def recent_snapshots(orders: DataFrame, n_snapshots: int = 10) -> DataFrame:
    pt = orders.filter(F.col("eval_set").isin(*HISTORY_SETS)).select("user_id", "order_number").distinct()
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.col("order_number").desc()))
    return pt.withColumn("_r", rank).filter(F.col("_r") <= n_snapshots).select(
        "user_id", F.col("order_number").alias("snapshot_order_number")
    )


def user_products(basket: DataFrame) -> DataFrame:
    """Per (user, product) with lines: first prior/train order number and all order numbers bought.

    The set holds at most one entry per order of the user (order numbers are
    smallints), so it is bounded.  The lines move once, to their user, as one
    list of products per order, and the result stays there for joins on user_id.
    """
    past = F.when(F.col("eval_set").isin(*HISTORY_SETS), F.col("order_number"))
    carts = basket.groupBy("order_id", "user_id", "order_number", past.alias("_past")).agg(
        F.collect_list("product_id").alias("_cart")
    )
    moved = carts.select("user_id", "order_number", "_past", "_cart").repartition("user_id")
    lines = moved.select("user_id", "order_number", "_past", F.explode("_cart").alias("product_id"))
    return lines.groupBy("user_id", "product_id").agg(
        F.min("_past").alias("_first"), F.collect_set("order_number").alias("_bought"),
    )


def labelled_candidates(snapshots: DataFrame, basket: DataFrame) -> DataFrame:
    """Candidates with label_next, from one reduction per (user, product) and one join on user.

    label_next = 1 when the product is in the user's order numbered
    snapshot + 1 (any eval set with lines).
    """
    up = user_products(basket).filter(F.col("_first").isNotNull())
    j = snapshots.join(up, "user_id").filter(F.col("_first") <= F.col("snapshot_order_number"))
    nxt = (F.col("snapshot_order_number") + F.lit(1)).cast("smallint")
    return j.select(
        "user_id", "snapshot_order_number", "product_id",
        F.array_contains("_bought", nxt).cast("int").alias("label_next"),
    )


def few_negatives(snapshots: DataFrame, basket: DataFrame, n_neg: int = 3, seed: int = 42) -> DataFrame:
    """:func:`labelled_candidates` without the negatives that :func:`negative_sample` would drop.

    A snapshot has many times more candidates than rows to keep.  They are
    weighed inside the user's list of products, one snapshot after the other,
    so they are never sorted or stored as rows.
    """
    up = user_products(basket).filter(F.col("_first").isNotNull())
    lists = up.groupBy("user_id").agg(F.collect_list(F.struct("product_id", "_first", "_bought")).alias("_products"))
    snapshot = F.col("snapshot_order_number")
    nxt = (snapshot + F.lit(1)).cast("smallint")

    def candidates(label: int):
        return F.filter("_products", lambda p: (p["_first"] <= snapshot)
                        & (F.array_contains(p["_bought"], nxt) == F.lit(label == 1)))

    drawn = F.sort_array(F.transform(candidates(0), lambda p: F.struct(
        seeded_hash(seed, "user_id", "snapshot_order_number", p["product_id"]).alias("_h"), p["product_id"].alias("product_id")
    )))

    def labelled(products, label: int):
        return F.transform(products, lambda p: F.struct(
            p["product_id"].alias("product_id"), F.lit(label).alias("label_next")
        ))

    rows = F.concat(labelled(candidates(1), 1), labelled(F.slice(drawn, 1, n_neg), 0))
    return snapshots.join(lists, "user_id").select("user_id", "snapshot_order_number", F.inline(rows))


def snapshot_candidates(snapshots: DataFrame, basket: DataFrame) -> DataFrame:
    return labelled_candidates(snapshots, basket).drop("label_next")


def user_feats(orders: DataFrame) -> DataFrame:
    return orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.avg("order_number").alias("avg_order_number"),
    )


def product_feats(lines: DataFrame, products: DataFrame) -> DataFrame:
    per = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("add_to_cart_order").alias("_s"))
    j = products.select("product_id").join(per, "product_id", "left")
    return j.select(
        "product_id",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("global_order_count"),
        mean_round_half_away("_s", "_n", precision=5).alias("global_avg_add_pos"),
    )


def training_sample(labels: DataFrame, ufeats: DataFrame, pfeats: DataFrame) -> DataFrame:
    j = labels.join(ufeats.select("user_id", "total_orders"), "user_id", "left").join(pfeats, "product_id", "left")
    return j.select("user_id", "product_id", "snapshot_order_number", "label_next", "total_orders",
                    "global_order_count", "global_avg_add_pos")


def negative_sample(sample: DataFrame, n_neg: int = 3, seed: int = 42) -> DataFrame:
    """All positives plus up to ``n_neg`` seeded-random negatives per (user, snapshot).

    Features are best joined to the result: there are many times more
    candidates than rows kept, and they need not leave their user's partition.
    """
    positive = F.col("label_next") == 1
    rank = F.row_number().over(
        Window.partitionBy("user_id", "snapshot_order_number", positive).orderBy("_h", "product_id")
    )
    drawn = sample.withColumn("_h", seeded_hash(seed, "user_id", "snapshot_order_number", "product_id"))
    return drawn.withColumn("_r", rank).filter(positive | (~positive & (F.col("_r") <= n_neg))).select(*sample.columns)


def popularity_limits(rows: DataFrame) -> DataFrame:
    """One row with lo and hi: the least and most popular product's order count in ``rows``."""
    return rows.agg(F.min("global_order_count").alias("lo"), F.max("global_order_count").alias("hi"))


def recommender_features(sampled: DataFrame, limits: DataFrame | None = None) -> DataFrame:
    """Feature rows; pass the :func:`popularity_limits` of the training rows to score others like them."""
    bounds = (popularity_limits(sampled) if limits is None else limits).select(F.struct("lo", "hi")).scalar()
    j = sampled.select("*", bounds.getField("lo").alias("_lo"), bounds.getField("hi").alias("_hi"))
    span = F.when(F.col("_hi") == F.col("_lo"), F.lit(1.0)).otherwise((F.col("_hi") - F.col("_lo")).cast("double"))
    pop = (F.col("global_order_count") - F.col("_lo")).cast("double") / span
    out = j.select(
        "user_id", "product_id", "snapshot_order_number", "label_next", "total_orders", "global_order_count",
        F.col("global_avg_add_pos").cast("double").alias("global_avg_add_pos"),
        pop.alias("pop_norm"),
        (F.col("total_orders").cast("double") * pop).alias("user_orders_x_pop"),
    )
    return out.fillna(0)


def top_products(scored: DataFrame, top_k: int) -> DataFrame:
    """The ``top_k`` rows of each user by score, then product, with their rank from 1 in ``rec_rank``."""
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.col("score").desc(), "product_id"))
    return scored.withColumn("rec_rank", rank).filter(F.col("rec_rank") <= top_k)


def with_split(frame: DataFrame, users: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """``frame`` with column split: ``test`` for ceil(test_size x users) of ``users``, the rest ``train``.

    The test users are those with the smallest seeded hashes.  The last of them
    is looked up once and every row compared with it, so no row moves.
    """
    hashed = users.select("user_id").distinct().withColumn("_h", seeded_hash(seed, "user_id"))
    k = math.ceil(test_size * hashed.count() - 1e-9)
    last = smallest_by_hash(hashed, k, "_h", ["user_id"]).agg(F.max(F.struct("_h", "user_id")).alias("last")).first().last
    if last is None:
        return frame.withColumn("split", F.lit("train"))
    drawn = seeded_hash(seed, "user_id")
    test = (drawn < F.lit(last[0])) | ((drawn == F.lit(last[0])) & (F.col("user_id") <= F.lit(last[1])))
    return frame.withColumn("split", F.when(F.col("user_id").isNotNull() & test, "test").otherwise("train"))


def split_by_user(frame: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """ceil(test_size x users) users chosen by seeded hash are ``test``, the rest ``train``."""
    users = frame.select("user_id").distinct()
    return with_split(users, users, test_size, seed)


def latest_basket_affinity(bought: DataFrame, pairs: DataFrame, item_orders: DataFrame, prior_orders: int = 10) -> DataFrame:
    """Affinity of each user's products to the other items of the user's latest basket.

    ``bought`` has user_id, product_id and last_order, ``pairs`` the orders
    shared by each product pair, ``item_orders`` the orders of each product.  The
    affinity is the greatest share, over those items, of the item's orders that
    also hold the product; ``prior_orders`` orders without it are added, so that
    a pair seen once or twice counts little.  Products without such a pair have
    no row.

    The items bring their own number of orders along, so the pairs, which are
    the largest table here, are joined where they were counted and never move.
    """
    newest = F.max("last_order").over(Window.partitionBy("user_id"))
    latest = bought.withColumn("_newest", newest).filter(F.col("last_order") == F.col("_newest"))
    items = latest.select("user_id", "product_id").join(item_orders, "product_id").select(
        "user_id", F.col("product_id").alias("_item"), F.col("orders_with_item").alias("_orders")
    )
    met = items.join(bought.select("user_id", "product_id"), "user_id").filter(F.col("_item") != F.col("product_id"))
    met = met.select(
        "user_id", "_orders", F.least("_item", "product_id").alias("prod_a"), F.greatest("_item", "product_id").alias("prod_b"),
        (F.col("_item") < F.col("product_id")).alias("_item_first"),
    )
    product = F.when(F.col("_item_first"), F.col("prod_b")).otherwise(F.col("prod_a"))
    return met.join(pairs.hint("merge"), ["prod_a", "prod_b"]).groupBy("user_id", product.alias("product_id")).agg(
        F.max(F.col("co_orders") / (F.col("_orders") + F.lit(prior_orders))).alias("affinity")
    )


def rule_based_recommender(basket: DataFrame, orders: DataFrame, top_k: int = 10,
                           recency_weight: float = 0.5, affinity_weight: float = 0.5) -> DataFrame:
    """Top products per user from frequency, recency and basket affinity, before any model.

    For each (user, product) bought in prior/train orders:
    frequency = orders with the product / user's orders; recency =
    1 / (1 + orders since the last purchase); affinity = how often the
    product goes with what is in the user's latest basket (``latest_basket_affinity``).
    score = frequency + recency_weight * recency + affinity_weight * affinity.
    """
    hist = basket.filter(F.col("eval_set").isin(*HISTORY_SETS))
    per_up = hist.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("times_bought"), F.max("order_number").alias("last_order")
    )
    per_user = orders.filter(F.col("eval_set").isin(*HISTORY_SETS)).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("user_orders"), F.max("order_number").alias("latest_order")
    )
    pairs = item_pairs(hist.select("order_id", "product_id"), "product_id", "prod_a", "prod_b")
    affinity = latest_basket_affinity(per_up, pairs, item_order_counts(hist, "product_id"))
    j = per_up.join(per_user, "user_id").join(affinity, ["user_id", "product_id"], "left").fillna(0.0, "affinity")
    freq = F.col("times_bought").cast("double") / F.col("user_orders")
    rec = F.lit(1.0) / (F.lit(1.0) + (F.col("latest_order") - F.col("last_order")).cast("double"))
    score = freq + F.lit(recency_weight) * rec + F.lit(affinity_weight) * F.col("affinity")
    scored = j.select("user_id", "product_id", freq.alias("frequency"), rec.alias("recency"), "affinity",
                      score.alias("score"))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.col("score").desc(), "product_id"))
    return scored.withColumn("rec_rank", rank.cast("int")).filter(F.col("rec_rank") <= top_k)
