"""Joining small results back to large tables without guessing their size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.config import checkpoint_dir

BROADCAST_ROWS = 100_000


def stored(df: DataFrame) -> DataFrame:
    """Checkpoint on shared storage, with column ids of its own for joins to its source."""
    checkpoint_dir(df.sparkSession)
    return df.select([F.col(f"`{c}`").alias(c) for c in df.columns]).checkpoint()


def sized(df: DataFrame, max_rows: int = BROADCAST_ROWS, items: str | None = None) -> DataFrame:
    """Stored copy of ``df``, marked for broadcast only if it has at most ``max_rows`` rows.

    Rows with an array column ``items`` count once more for each of its elements.
    """
    df = stored(df)
    rows = F.count("*") if items is None else F.sum(1 + F.size(items))
    return F.broadcast(df) if (df.agg(rows).first()[0] or 0) <= max_rows else df


def observed(judged: DataFrame, name: str) -> DataFrame:
    """Report how many rows were judged and kept, as observed metrics ``name``.

    A later filter on ``kept`` stays above this point, so costly expressions
    are not evaluated a second time inside the filter.
    """
    return judged.observe(name, F.count("*").alias("documents"), F.count_if("kept").alias("kept"))
