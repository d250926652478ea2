"""Exact positions and running totals over large groups, without one-task windows.

A plain ``row_number().over(Window.orderBy(...))`` or a window partitioned by a
hot key sends the whole group to one task.  The helpers here split the work so
that every window runs over a bounded group:

``ordered_positions`` orders rows by a non-negative integer value (descending)
and a unique id (ascending) within optional partition columns.  It builds

1. a histogram per (partition, value).  For non-negative integer values whose
   sum is S, distinct positive values v_1 < ... < v_k satisfy
   k(k+1)/2 <= S, so the histogram has at most sqrt(2S) + 1 rows per partition;
2. block counts per (partition, value, id >> block_bits); the window that
   orders blocks runs per (partition, value) over id-range blocks;
3. a row number inside each block, at most 2^block_bits rows per window.

Position, rank and running sum of the value follow by adding the three levels.

``sorted_row_number`` numbers rows in any total order (for example by a
double) through a global range sort: rows are range-partitioned and sorted,
numbered inside each partition, and shifted by the counts of the partitions
before them.  The sorted frame is checkpointed so both passes see the same
partitions.

``exact_quantiles`` uses that numbering for interpolated quantiles per group:
a group's k-th smallest value is the row numbered first(group) + k, so only
the order statistics around each quantile are fetched, and no group's values
meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.config import checkpoint_dir


def ordered_positions(
    df: DataFrame,
    part_cols: Sequence[str],
    value_col: str,
    id_col: str,
    *,
    block_bits: int = 12,
    prefix: str = "_o",
) -> DataFrame:
    """Add exact order statistics for the order (value desc, id asc) per partition.

    Adds ``{prefix}_pos`` (1-based row number), ``{prefix}_rank`` (1 + rows with a
    larger value), ``{prefix}_cum`` (running sum of value up to and including
    the row), ``{prefix}_n`` (rows in the partition) and ``{prefix}_total``
    (sum of value in the partition).  ``id_col`` must be unique per partition
    and ``value_col`` a non-null, non-negative integer.
    """
    part = list(part_cols)
    vn, blk, bn = f"{prefix}_vn", f"{prefix}_blk", f"{prefix}_bn"

    hist = df.groupBy(*part, value_col).agg(F.count(F.lit(1)).alias(vn))
    by_value = (Window.partitionBy(*part) if part else Window.partitionBy()).orderBy(
        F.col(value_col).desc()
    )
    before = by_value.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*part) if part else Window.partitionBy()
    hist = hist.select(
        *part,
        value_col,
        F.coalesce(F.sum(vn).over(before), F.lit(0)).alias(f"{prefix}_vbefore"),
        F.coalesce(F.sum(F.col(vn) * F.col(value_col)).over(before), F.lit(0)).alias(
            f"{prefix}_vsum_before"
        ),
        F.sum(vn).over(whole).alias(f"{prefix}_n"),
        F.sum(F.col(vn) * F.col(value_col)).over(whole).alias(f"{prefix}_total"),
    )

    keyed = df.withColumn(blk, F.shiftright(F.col(id_col).cast("long"), block_bits))
    blocks = keyed.groupBy(*part, value_col, blk).agg(F.count(F.lit(1)).alias(bn))
    by_block = Window.partitionBy(*part, value_col).orderBy(blk).rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.select(
        *part, value_col, blk, F.coalesce(F.sum(bn).over(by_block), F.lit(0)).alias(f"{prefix}_bbefore")
    )

    in_block = Window.partitionBy(*part, value_col, blk).orderBy(F.col(id_col))
    rows = keyed.withColumn(f"{prefix}_rn", F.row_number().over(in_block))
    out = rows.join(hist, [*part, value_col]).join(blocks, [*part, value_col, blk])
    within_value = F.col(f"{prefix}_bbefore") + F.col(f"{prefix}_rn")
    return out.select(
        *df.columns,
        (F.col(f"{prefix}_vbefore") + within_value).alias(f"{prefix}_pos"),
        (F.col(f"{prefix}_vbefore") + F.lit(1)).alias(f"{prefix}_rank"),
        (F.col(f"{prefix}_vsum_before") + F.col(value_col) * within_value).alias(f"{prefix}_cum"),
        F.col(f"{prefix}_n"),
        F.col(f"{prefix}_total"),
    )


def tile_of(pos: Column, n: Column, tiles: int) -> Column:
    """Tile number (1..tiles) of 1-based position ``pos`` among ``n`` rows.

    Tiles are consecutive, sizes differ by at most one and larger tiles come
    first, as SQL NTILE does.
    """
    pos, n = pos.cast("long"), n.cast("long")
    q = F.floor(n / F.lit(tiles)).cast("long")
    r = n - q * F.lit(tiles)
    big = r * (q + F.lit(1))
    first = F.floor((pos - F.lit(1)) / (q + F.lit(1))).cast("long") + F.lit(1)
    rest = r + F.floor((pos - F.lit(1) - big) / q).cast("long") + F.lit(1)
    return F.when(pos <= big, first).otherwise(rest).cast("int")


def sorted_row_number(df: DataFrame, order_by: Sequence[Column], name: str) -> DataFrame:
    """Add a 1-based global row number ``name`` for a total order.

    ``order_by`` must end in a unique key so that the order is total.  The
    range-sorted frame is checkpointed to ``spark.checkpoint.dir``; offsets are
    one row per partition and are broadcast.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    sorted_df = df.orderBy(*order_by).withColumn("_mid", F.monotonically_increasing_id())
    # A checkpoint keeps its input's attribute ids; fresh aliases let callers
    # join the result back to frames that share lineage with ``df``.
    sorted_df = sorted_df.select(*[F.col(c).alias(c) for c in sorted_df.columns])
    sorted_df = sorted_df.checkpoint(eager=True)
    pid = F.shiftright(F.col("_mid"), 33)
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    counts = sorted_df.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_pn"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_pn").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    out = sorted_df.withColumn("_pid", pid).join(F.broadcast(offsets), "_pid")
    return out.select(*df.columns, (F.col("_off") + local + F.lit(1)).alias(name))


def exact_quantiles(values: DataFrame, keys: list[str], value: str, qs: Sequence[float]) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` per ``keys`` group, exactly.

    Rows are numbered by a global range sort on (keys, value); a group's
    k-th smallest value is the row numbered first(group) + k.  Only the two
    order statistics around each quantile are joined back.
    """
    numbered = sorted_row_number(values.select(*keys, value), [F.col(k) for k in keys] + [F.col(value)], "_rn")
    groups = numbered.groupBy(*keys).agg(F.min("_rn").alias("_first"), F.count(F.lit(1)).alias("_n"))
    wanted = groups.select(
        *keys, "_first", "_n",
        F.explode(F.array(*[F.lit(q) for q in qs])).alias("q"),
    ).withColumn("_pos", F.col("q") * (F.col("_n") - F.lit(1)))
    lo_k = F.floor("_pos").cast("long")
    wanted = wanted.select(
        *keys, "q", "_pos", lo_k.alias("_lo"),
        (F.col("_first") + lo_k).alias("_lo_rn"),
        (F.col("_first") + F.ceil("_pos").cast("long")).alias("_hi_rn"),
    )
    lo = numbered.select(F.col("_rn").alias("_lo_rn"), F.col(value).alias("_lo_v"))
    hi = numbered.select(F.col("_rn").alias("_hi_rn"), F.col(value).alias("_hi_v"))
    j = wanted.join(lo, "_lo_rn").join(hi, "_hi_rn")
    interp = F.col("_lo_v") + (F.col("_pos") - F.col("_lo")) * (F.col("_hi_v") - F.col("_lo_v"))
    return j.select(*keys, "q", interp.alias("quantile"))
