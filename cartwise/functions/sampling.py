"""Reproducible random sampling by seeded hashes.

Every row gets ``xxhash64(seed, key...)``: the same seed and keys give the
same number on every run and every cluster size, and the numbers behave as a
uniform random permutation, so a row's chance of selection does not depend
on where its key sorts.

``smallest_by_hash`` keeps exactly the k rows with the smallest hash without
a global sort: a histogram over the top 16 hash bits (at most 65,536 rows, so
it is broadcast) tells which buckets are wholly inside, and only the one
boundary bucket (about n / 65,536 rows) is ranked row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKET_BITS = 16


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """Deterministic 64-bit hash of the seed and the given columns."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def smallest_by_hash(df: DataFrame, k: int, hash_col: str, tie_cols: Sequence[str]) -> DataFrame:
    """Rows of ``df`` with the k smallest (hash_col, tie_cols); all rows if fewer.

    ``df`` must be deterministic (it is read twice).  Returns the input columns.
    """
    b = F.shiftright(F.col(hash_col), 64 - HASH_BUCKET_BITS).alias("_hb")
    keyed = df.withColumn("_hb", b)
    counts = keyed.groupBy("_hb").agg(F.count(F.lit(1)).alias("_hn"))
    before = F.coalesce(
        F.sum("_hn").over(Window.orderBy("_hb").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    counts = counts.select("_hb", "_hn", before.alias("_hbefore"))
    counts = counts.filter(F.col("_hbefore") < F.lit(k))
    joined = keyed.join(F.broadcast(counts), "_hb")
    whole = joined.filter(F.col("_hbefore") + F.col("_hn") <= F.lit(k))
    edge = joined.filter(F.col("_hbefore") + F.col("_hn") > F.lit(k))
    rank = F.row_number().over(
        Window.partitionBy("_hb").orderBy(F.col(hash_col), *[F.col(c) for c in tie_cols])
    )
    edge = edge.withColumn("_hr", rank).filter(F.col("_hr") <= F.lit(k) - F.col("_hbefore"))
    return whole.select(*df.columns).unionByName(edge.select(*df.columns))
