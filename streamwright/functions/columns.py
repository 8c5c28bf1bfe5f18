"""Small helpers shared by the column-expression modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    """True for a number that is neither NaN nor +/-Infinity (null stays null)."""
    x = as_col(c)
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
