"""Exact numeric expressions.

Averages reported with two decimals are rounded half away from zero from the
exact ratio of two integers, never from a double, so 1.005 is 1.01 whatever
the summation order.  Divisions that may hit zero give null instead of an
error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as written in the export: optional sign, digits with an
# optional fraction, or a bare fraction (".5").  No exponent, no NaN/inf.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# A finite number as a profiler reads it: optional blanks, sign, fraction and
# exponent.
NUMERIC_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def int_div(a: Column | str, b: Column | str) -> Column:
    """floor(a / b) for a >= 0 and b > 0, exact for any long."""
    a, b = _c(a).cast("long"), _c(b).cast("long")
    exact = (a - a % b).cast("decimal(38,0)") / b.cast("decimal(38,0)")
    return exact.cast("long")


def safe_div(num: Column | str, den: Column | str) -> Column:
    """num / den as double, null when den is 0 or null."""
    return _c(num).cast("double") / F.nullif(_c(den).cast("double"), F.lit(0.0))


def mean_round_half_away(total: Column | str, count: Column | str,
                         precision: int = 10, scale: int = 2) -> Column:
    """total / count rounded half away from zero to ``scale`` decimals.

    round(t / c) = sign(t) * floor((2 * 10^scale * |t| + c) / (2 * c)), in
    integers.  Null when count is 0 or null.
    """
    t = _c(total).cast("long")
    c = F.nullif(_c(count).cast("long"), F.lit(0))
    unit = 10 ** scale
    mag = int_div(F.lit(2 * unit) * F.abs(t) + c, F.lit(2) * c)
    signed = F.when(t < 0, -mag).otherwise(mag)
    return (signed.cast("decimal(38,0)") / F.lit(unit)).cast(f"decimal({precision},{scale})")


def parse_gap(text: Column | str) -> Column:
    """Gap text of the export to a smallint, rounded half to even.

    Null for null or blank-only text, and for text that is not a decimal
    number (callers reject those rows with :func:`gap_is_valid`).
    """
    t = F.trim(_c(text))
    num = F.when(t.rlike(DECIMAL_TEXT), t.try_cast("decimal(38,10)"))
    return F.bround(num, 0).try_cast("smallint")


def gap_is_valid(text: Column | str) -> Column:
    """True for null, blank-only, or decimal text whose rounded value fits a smallint."""
    t = F.trim(_c(text))
    return (
        _c(text).isNull()
        | (t == F.lit(""))
        | (t.rlike(DECIMAL_TEXT) & parse_gap(text).isNotNull())
    )


def ceil_div(num: Column | str, den: int) -> Column:
    """ceil(num / den) for a non-negative long and a positive integer constant."""
    return int_div(_c(num).cast("long") + F.lit(den - 1), F.lit(den))
