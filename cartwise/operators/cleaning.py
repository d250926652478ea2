"""Typing, key enforcement and rejects for the raw basket export.

Raw orders carry the gap to the previous order as text (``"7.0"``, ``" 7"``,
``"n/a"``) and a free-text eval set; line tables carry re-sent copies, second
rows for the same (order, product) and dangling references.  The functions
here turn them into the typed ``orders``, ``products`` and ``order_products``
tables and list every row they reject, with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.numeric import gap_is_valid, parse_gap

# Domain of orders.eval_set in the source schema.
EVAL_SETS = ("prior", "train", "test")

ORDER_COLUMNS = (
    "order_id", "user_id", "eval_set", "order_number",
    "order_dow", "order_hour_of_day", "days_since_prior_order",
)
LINE_COLUMNS = ("order_id", "product_id", "add_to_cart_order", "reordered")

# Stored schema of the five loaded tables: (column, type, nullable).
STORED_SCHEMAS: dict[str, tuple[tuple[str, str, bool], ...]] = {
    "departments": (("department_id", "bigint", False), ("department", "string", False)),
    "aisles": (("aisle_id", "bigint", False), ("aisle", "string", False)),
    "products": (
        ("product_id", "bigint", False), ("product_name", "string", False),
        ("aisle_id", "bigint", False), ("department_id", "bigint", False),
    ),
    "orders": (
        ("order_id", "bigint", False), ("user_id", "bigint", False),
        ("eval_set", "string", False), ("order_number", "smallint", False),
        ("order_dow", "smallint", False), ("order_hour_of_day", "smallint", False),
        ("days_since_prior_order", "smallint", True),
    ),
    "order_products": (
        ("order_id", "bigint", False), ("product_id", "bigint", False),
        ("add_to_cart_order", "smallint", False), ("reordered", "boolean", False),
    ),
}


def eval_set_is_valid(col: str = "eval_set"):
    return F.coalesce(F.col(col).isin(*EVAL_SETS), F.lit(False))


def _typed_orders(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("eval_set").cast("string").alias("eval_set"),
        F.col("order_number").cast("smallint").alias("order_number"),
        F.col("order_dow").cast("smallint").alias("order_dow"),
        F.col("order_hour_of_day").cast("smallint").alias("order_hour_of_day"),
        parse_gap("days_since_prior_order").alias("days_since_prior_order"),
    )


def clean_orders(shop_orders: DataFrame) -> DataFrame:
    """Accepted orders, one row per order_id, gap parsed (half to even).

    Re-sent copies of an order are equal rows; they collapse to one with a
    hash aggregate whose partial step runs before the shuffle.
    """
    ok = shop_orders.filter(eval_set_is_valid() & gap_is_valid("days_since_prior_order"))
    return _typed_orders(ok).distinct()


def order_reject_log(shop_orders: DataFrame) -> DataFrame:
    """Every rejected raw order row (copies included) with its reason."""
    bad_set = ~eval_set_is_valid()
    bad_gap = ~gap_is_valid("days_since_prior_order")
    return shop_orders.filter(bad_set | bad_gap).select(
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("user_id").cast("bigint").alias("user_id"),
        F.when(bad_set, F.lit("bad_eval_set")).otherwise(F.lit("bad_gap")).alias("reason"),
        F.col("eval_set").alias("raw_eval_set"),
        F.col("days_since_prior_order").alias("raw_days_since_prior_order"),
    )


def clean_products(products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """Products with a known, non-null department and a known aisle.

    aisles and departments are fixed-size dimensions (134 and 21 rows), so
    they are broadcast.
    """
    return (
        products.filter(F.col("department_id").isNotNull())
        .join(F.broadcast(departments.select("department_id")), "department_id", "left_semi")
        .join(F.broadcast(aisles.select("aisle_id")), "aisle_id", "left_semi")
        .select(
            F.col("product_id").cast("bigint").alias("product_id"),
            F.col("product_name"),
            F.col("aisle_id").cast("bigint").alias("aisle_id"),
            F.col("department_id").cast("bigint").alias("department_id"),
        )
    )


def product_rejects(products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """Products that fail :func:`clean_products`, with the reason."""
    d = F.broadcast(departments.select("department_id").withColumn("_dep_ok", F.lit(True)))
    a = F.broadcast(aisles.select("aisle_id").withColumn("_aisle_ok", F.lit(True)))
    j = products.join(d, "department_id", "left").join(a, "aisle_id", "left")
    reason = (
        F.when(F.col("department_id").isNull(), F.lit("null_department"))
        .when(F.col("_dep_ok").isNull(), F.lit("unknown_department"))
        .when(F.col("_aisle_ok").isNull(), F.lit("unknown_aisle"))
    )
    return j.select(
        F.col("product_id").cast("bigint").alias("product_id"),
        F.col("product_name"),
        F.col("aisle_id").cast("bigint").alias("aisle_id"),
        F.col("department_id").cast("bigint").alias("department_id"),
        reason.alias("reason"),
    ).filter(F.col("reason").isNotNull())


def tagged_lines(prior: DataFrame, train: DataFrame) -> DataFrame:
    """Both raw line tables appended, with ``source`` = prior or train."""
    cols = [F.col(c) for c in LINE_COLUMNS]
    return prior.select(F.lit("prior").alias("source"), *cols).unionByName(
        train.select(F.lit("train").alias("source"), *cols)
    )


def typed_line_columns():
    return [
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("product_id").cast("bigint").alias("product_id"),
        F.col("add_to_cart_order").cast("smallint").alias("add_to_cart_order"),
        (F.col("reordered") == F.lit(1)).alias("reordered"),
    ]


def line_rank():
    """Order of the rows of one (order, product): smaller cart position first,
    then reordered false before true, packed in one long so the reduction is a
    plain hash aggregate."""
    return F.col("add_to_cart_order").cast("long") * F.lit(2) + F.col("reordered").cast("long")


def line_from_rank(rank: Column | str):
    """add_to_cart_order and reordered back from :func:`line_rank`."""
    r = F.col(rank) if isinstance(rank, str) else rank
    return [
        F.floor(r / F.lit(2)).cast("smallint").alias("add_to_cart_order"),
        (F.pmod(r, F.lit(2)) == F.lit(1)).alias("reordered"),
    ]


def unknown_products(typed: DataFrame, products: DataFrame) -> DataFrame:
    """The product ids that lines use and the catalogue lacks, to be broadcast.

    They are few, so the lines stay where they are however large the catalogue is.
    """
    ids = typed.select("product_id").distinct()
    return F.broadcast(ids.join(products.select("product_id"), "product_id", "left_anti"))


def known_product_lines(typed: DataFrame, products: DataFrame) -> DataFrame:
    """Rows of ``typed`` whose product is in ``products``."""
    unknown = unknown_products(typed, products)
    return typed.filter(F.col("product_id").isNotNull()).join(unknown, "product_id", "left_anti")


def basket_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Valid lines, one per (order, product), with the order's attributes.

    ``lines`` are raw tagged lines, ``orders`` is :func:`clean_orders`,
    ``products`` is :func:`clean_products`.  Of the rows of one (order,
    product) the smallest cart position is kept (ties: reordered false first).

    Plan: the lines move once, gathered into one set per order.  The set has a
    map-side partial step, so re-sent copies collapse before the shuffle even
    if one group of copies is a large share of the rows.  Orders and sets meet
    in a sort-merge join with one row per order; a size estimate taken from
    compressed files could otherwise lead to a broadcast of either side.  The
    output is hash-partitioned on order_id, which the per-order aggregates and
    the basket self join downstream reuse.
    """
    valid = known_product_lines(lines.select(*typed_line_columns()), products)
    # Ranks are negated and sorted downwards, so that a line without a position comes last.
    line = F.struct("product_id", (-line_rank()).alias("_k"))
    carts = valid.groupBy("order_id").agg(F.sort_array(F.collect_set(line), asc=False).alias("_cart"))
    first = F.filter("_cart", lambda x, i: ~x["product_id"].eqNullSafe(F.get("_cart", i - F.lit(1))["product_id"]))
    attributes = [c for c in ORDER_COLUMNS if c != "order_id"]
    kept = orders.hint("merge").join(carts, "order_id").select("order_id", *attributes, F.inline(first))
    return kept.select("order_id", "product_id", *attributes, *line_from_rank(-F.col("_k")))


def order_lines(basket: DataFrame) -> DataFrame:
    """The typed order_products table from :func:`basket_lines`."""
    return basket.select(*LINE_COLUMNS)


def line_reject_log(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Raw line rows not kept, except exact copies of a kept row, with reasons.

    The lines move once, to their order, where the kept row of each product is found.
    """
    typed = lines.select("source", *typed_line_columns())
    unknown = unknown_products(typed, products).withColumn("_unknown", F.lit(True))
    flagged = typed.join(unknown, "product_id", "left").join(
        orders.select("order_id", F.lit(True).alias("_order_ok")).hint("merge"), "order_id", "left"
    )
    kept = F.min(line_rank()).over(Window.partitionBy("order_id", "product_id"))
    reason = (
        F.when(F.col("_order_ok").isNull(), F.lit("unknown_order"))
        .when(F.col("_unknown") | F.col("product_id").isNull(), F.lit("unknown_product"))
        .when(line_rank() != F.col("_k"), F.lit("duplicate_key"))
    )
    return flagged.withColumn("_k", kept).select(
        "source", "order_id", "product_id", "add_to_cart_order", reason.alias("reason")
    ).filter(F.col("reason").isNotNull())


def schema_validation_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Violations of the source schema's keys, not-null rules, references and enum.

    ``raw`` maps the six raw table names to DataFrames.  One row per check.
    """
    lines = raw["order_products_prior"].select("order_id", "product_id").unionByName(
        raw["order_products_train"].select("order_id", "product_id")
    )
    parts: list[DataFrame] = []

    def pk(table: str, df: DataFrame, cols: list[str]) -> DataFrame:
        keyed = df.select(*cols)
        distinct_keys = keyed.distinct().agg(F.count(F.lit(1)).alias("d"))
        rows = keyed.agg(F.count(F.lit(1)).alias("n"))
        return rows.select(
            F.lit(table).alias("table_name"), F.lit("primary_key").alias("check"),
            F.lit(",".join(cols)).alias("columns"), (F.col("n") - distinct_keys.scalar()).alias("violations"),
        )

    parts.append(pk("departments", raw["departments"], ["department_id"]))
    parts.append(pk("aisles", raw["aisles"], ["aisle_id"]))
    parts.append(pk("products", raw["products"], ["product_id"]))
    parts.append(pk("shop_orders", raw["shop_orders"], ["order_id"]))
    parts.append(pk("order_products", lines, ["order_id", "product_id"]))

    for table, df in raw.items():
        cols = [c for c in df.columns if not (table == "shop_orders" and c == "days_since_prior_order")]
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(
            F.explode(F.array(*[
                F.struct(F.lit(c).alias("columns"), F.col(c).alias("violations")) for c in cols
            ])).alias("s")
        )
        parts.append(stacked.select(
            F.lit(table).alias("table_name"), F.lit("not_null").alias("check"),
            F.col("s.columns").alias("columns"), F.col("s.violations").alias("violations"),
        ))

    def fk(table: str, child: DataFrame, col: str, parent: DataFrame, pcol: str) -> DataFrame:
        keys = parent.select(F.col(pcol).alias(col)).distinct()
        orphans = child.select(col).filter(F.col(col).isNotNull()).join(keys, col, "left_anti")
        return orphans.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(table).alias("table_name"), F.lit("foreign_key").alias("check"),
            F.lit(col).alias("columns"), "violations",
        )

    products = raw["products"]
    parts.append(fk("products", products, "aisle_id", F.broadcast(raw["aisles"]), "aisle_id"))
    parts.append(fk("products", products, "department_id", F.broadcast(raw["departments"]), "department_id"))
    parts.append(fk("order_products", lines, "order_id", raw["shop_orders"], "order_id"))
    parts.append(fk("order_products", lines, "product_id", products, "product_id"))

    domain = raw["shop_orders"].agg(F.count_if(~eval_set_is_valid()).alias("violations"))
    parts.append(domain.select(
        F.lit("shop_orders").alias("table_name"), F.lit("domain").alias("check"),
        F.lit("eval_set").alias("columns"), "violations",
    ))

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "check", "columns", F.col("violations").cast("bigint"))


def order_sequence_check(orders: DataFrame) -> DataFrame:
    """Users whose order numbers are not exactly 1..n without repeats."""
    per_user = orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.max("order_number").cast("int").alias("max_order_number"),
        F.min("order_number").alias("_min"),
        F.countDistinct("order_number").alias("_distinct"),
    )
    bad = per_user.filter(
        (F.col("_distinct") != F.col("orders"))
        | (F.col("max_order_number") != F.col("orders"))
        | (F.col("_min") != F.lit(1))
    )
    return bad.select(
        "user_id", "orders", "max_order_number",
        (F.col("orders") - F.col("_distinct")).alias("repeated_numbers"),
        (F.col("max_order_number") - F.col("_distinct")).cast("bigint").alias("missing_numbers"),
    )


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast ``df`` to the stored schema of ``table``."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t, _ in STORED_SCHEMAS[table]])


def column_catalog(tables: dict[str, DataFrame]) -> DataFrame:
    """Columns of the stored tables: type, nullability and position.

    ``tables`` maps table names to the stored tables.  Types are those in the
    files.  ``not_null`` is true where the schema forbids nulls and the stored
    column holds none, so a table written past the checks does not pass as clean.
    """
    catalog = None
    for table, df in tables.items():
        required = {c for c, _, nullable in STORED_SCHEMAS[table] if not nullable}
        nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        columns = nulls.select(F.inline(F.array(*[
            F.struct(
                F.lit(table).alias("table_name"), F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                (F.lit(field.name in required) & (F.col(field.name) == 0)).alias("not_null"),
                F.lit(position).alias("position"),
            )
            for position, field in enumerate(df.schema.fields, start=1)
        ])))
        catalog = columns if catalog is None else catalog.unionByName(columns)
    return catalog
