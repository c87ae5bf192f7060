"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_long(col: Column) -> Column:
    """Truncate toward zero into a 64-bit integer; null stays null."""
    return col.cast("long")


def float_to_int(col: Column) -> Column:
    """Null and NaN become 0, other values are truncated toward zero."""
    return F.coalesce(F.nanvl(col, F.lit(0.0)), F.lit(0.0)).cast("long")
