"""A stored history whose months are replaced one by one.

Rows lie under ``rows/run=R/stored_month=YYYY-MM``. A snapshot is a short list, under
``snapshots/snapshot=N``, that names for every month the run whose files hold
it. A run writes the months it changes and then the next list, so its work is
proportional to these months, it becomes visible as a whole, and what fails
before that leaves only files that no list names. Nothing stored is ever changed
or removed: readers of an earlier snapshot go on undisturbed. Of two runs that
start from the same snapshot only the first can publish; the other one fails.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffline import schemas
from tariffline.sources.tables import exists

_FIELDS = ", ".join(f"{c} {schemas.HISTORY_TYPES.get(c, 'string')}" for c in schemas.HISTORY_FIELDS)


def month_of(date: dt.date) -> str:
    """The month's name in a snapshot."""
    return f"{date:%Y-%m}"


class StoredHistory:
    """The latest snapshot under ``path``; a folder without one counts as an empty history."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.number, self.runs = 0, {}
        if exists(spark, f"{self.path}/snapshots"):
            listed = spark.read.schema("month string, run string, snapshot int").parquet(f"{self.path}/snapshots")
            latest = listed.select(F.max("snapshot")).scalar()
            for row in listed.where(F.col("snapshot") == latest).collect():  # one row a month
                self.number = row.snapshot
                if row.month:
                    self.runs[row.month] = row.run

    def read(self, months: Iterable[str] | None = None) -> DataFrame:
        """The rows of the given months, or of all; no other file is listed or read."""
        chosen = sorted(self.runs if months is None else self.runs.keys() & set(months))
        if not chosen:
            return self.spark.createDataFrame([], _FIELDS)
        folders = [f"{self.path}/rows/run={self.runs[m]}/stored_month={m}" for m in chosen]
        return (self.spark.read.schema(f"{_FIELDS}, run string, stored_month string").option("basePath", f"{self.path}/rows")
                .parquet(*folders).select(*schemas.HISTORY_FIELDS))

    def latest_date(self, until: dt.date | None = None) -> dt.date | None:
        """The latest date, or the latest one up to ``until``; reads the last such month only."""
        for month in sorted(self.runs, reverse=True):
            if until is None or month <= month_of(until):
                rows = self.read([month])
                found = (rows if until is None else rows.where(F.col("Date") <= until)).agg(F.max("Date")).first()[0]
                if found:
                    return found
        return None

    def replace(self, months: Iterable[str], rows: DataFrame, by_month: bool = False) -> StoredHistory:
        """The next snapshot: ``rows``, all of them dated, instead of everything in ``months``.

        With ``by_month`` they come from files of one or a few months each and are written without an exchange.
        """
        run = uuid.uuid4().hex[:12]
        folder = f"{self.path}/rows/run={run}"
        typed = rows.select(*(F.col(c).cast(schemas.HISTORY_TYPES.get(c, "string")).alias(c) for c in schemas.HISTORY_FIELDS))
        dated = typed.withColumn("stored_month", F.date_format("Date", "yyyy-MM"))
        (dated if by_month else dated.hint("rebalance", "stored_month")).write.partitionBy("stored_month").parquet(folder)
        written = self.spark.read.schema("stored_month string").parquet(folder).distinct().collect()  # one a month
        kept = {m: r for m, r in self.runs.items() if m not in set(months)}
        if clash := kept.keys() & {r.stored_month for r in written}:
            raise ValueError(f"rows of months that stay as they are: {sorted(clash)}")
        # the row without a month keeps the list of an empty history readable
        listed = [(None, run), *kept.items(), *((r.stored_month, run) for r in written)]
        target = f"{self.path}/snapshots/snapshot={self.number + 1}"
        try:
            self.spark.createDataFrame(listed, "month string, run string").coalesce(1).write.parquet(target)
        except AnalysisException as taken:
            raise RuntimeError(f"{target} exists: another run published since this one began, or stopped while doing so") from taken
        return StoredHistory(self.spark, self.path)
