"""Ordering, previews and unions of batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_by_date(df: DataFrame, date_col: str = "Date") -> DataFrame:
    """Rows in ascending date order, undated rows last (a global sort: use for outputs, not between steps)."""
    return df.orderBy(F.col(date_col).asc_nulls_last())


def preview(df: DataFrame, n: int = 5, order: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows, in ``order`` when given (a top-n, planned as one bounded sort per task)."""
    ordered = df.orderBy(*[F.col(c).asc_nulls_last() for c in order]) if order else df
    return ordered.limit(n)


def union_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name; columns a batch lacks are null."""
    if not batches:
        raise ValueError("no batches to union")
    out = batches[0]
    for batch in batches[1:]:
        out = out.unionByName(batch, allowMissingColumns=True)
    return out
