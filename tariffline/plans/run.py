"""The runs that keep a stored history up to date, and the notebook's full rebuild.

Every run takes some of the ingested shipments as its batch, enriches them on their own, checks them for
drift and replaces the months of the history that they touch. Under its folder it writes:

- ``taken``: the batch as ingested, and the rows without a readable date, by ``part``;
- ``batch``: the enriched batch, each row once;
- ``outliers``: competitors and models that drifted; they never stop a run, but a date without an exchange
  rate does;
- ``report``: the period report of every month that changed;
- ``counts``: how many rows were read, taken, skipped and added.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tariffline import schemas
from tariffline.functions.text import is_car_maker
from tariffline.operators.drift import drift_between
from tariffline.operators.filters import exclude_car_makers
from tariffline.operators.incremental import add_year_month, distinct_rows, without_known
from tariffline.plans.enrich import NOTEBOOK, EnrichOptions, enrich_shipments
from tariffline.sources.fx import read_fx_rates
from tariffline.sources.history import read_history_valid
from tariffline.sources.reports import report_projection, write_counts, write_outliers, write_period_report
from tariffline.sources.snapshots import StoredHistory, month_of
from tariffline.sources.workbooks import ingest_workbooks

#: Drift is measured against so many months before the batch.
BASELINE_MONTHS = 3
STRICT = EnrichOptions(on_missing_rate="raise")


@dataclass
class RunResult:
    """The snapshot a run published, its counts by measure and the folder of its other outputs."""

    history: StoredHistory
    counts: dict[str, int]
    folder: str


def store_history(spark: SparkSession, path: str, history: DataFrame) -> StoredHistory:
    """Publish an exported history, each validly dated row once, as a new snapshot under ``path``."""
    stored = StoredHistory(spark, path)
    return stored.replace(stored.runs, distinct_rows(read_history_valid(history).select(*schemas.HISTORY_FIELDS)))


def add_new_rows(stored: StoredHistory, shipments: DataFrame, tables: dict[str, DataFrame], folder: str,
                 options: EnrichOptions = STRICT) -> RunResult:
    """The scheduled run: add the shipments dated after the history's latest date, or all to an empty history.

    ``shipments`` are typed, as the ingest returns them; ``tables`` holds ``model_catalog`` and ``fx_rates``.
    """
    latest = stored.latest_date()
    batch, counts = _take(shipments, F.lit(True) if latest is None else F.col("Date") > latest, folder)
    return _publish(stored, batch, tables, folder, counts, options)


def replay_last_month(stored: StoredHistory, shipments: DataFrame, tables: dict[str, DataFrame], folder: str,
                      options: EnrichOptions = STRICT) -> RunResult:
    """Enrich the last month of ``shipments`` again, in place of everything the history holds after its start.

    The month begins after the latest shipment date minus one month. A second replay changes nothing.
    """
    cut = exclude_car_makers(shipments).agg(F.add_months(F.max("Date"), -1)).first()[0]
    batch, counts = _take(shipments, F.lit(False) if cut is None else F.col("Date") > cut, folder)
    return _publish(stored, batch, tables, folder, counts, options, cut=cut)


def add_missing_rows(stored: StoredHistory, shipments: DataFrame, tables: dict[str, DataFrame], folder: str,
                     late_only: bool = False, options: EnrichOptions = STRICT) -> RunResult:
    """Add the shipments of any date that the history lacks, or only those the scheduled run came too late for.

    A row that the history holds is known and stays as stored, so a second run adds nothing.
    """
    latest = stored.latest_date() if late_only else None
    wanted = F.col("Date") <= latest if latest else F.lit(not late_only)
    batch, counts = _take(shipments, wanted, folder)
    return _publish(stored, batch, tables, folder, counts, options, skip_known=True)


def _take(shipments: DataFrame, wanted: Column, folder: str) -> tuple[DataFrame, dict[str, int]]:
    """Write the wanted rows and those without a date, in one pass that also counts all others."""
    unreadable = F.col("unreadable_date") if "unreadable_date" in shipments.columns else F.lit(False)
    part = (F.when(is_car_maker(F.col("Foreign_Exporter")), "car_maker").when(unreadable, "unreadable_date")
            .when(F.col("Date").isNull(), "undated").when(wanted, "batch").otherwise("skipped"))
    counted = Observation("taken")
    parts = shipments.withColumn("part", part).observe(
        counted, F.count(F.lit(1)).alias("raw_rows"),
        *(F.count_if(F.col("part") == p).alias(f"{p}_rows") for p in ("car_maker", "unreadable_date", "undated", "skipped", "batch")))
    parts.where(F.col("part").isin("batch", "undated", "unreadable_date")).write.partitionBy("part").parquet(f"{folder}/taken")
    taken = shipments.sparkSession.read.schema(parts.schema).parquet(f"{folder}/taken")
    return taken.where(F.col("part") == "batch").drop("part"), dict(counted.get)


def _publish(stored: StoredHistory, rows: DataFrame, tables: dict[str, DataFrame], folder: str, counts: dict[str, int],
             options: EnrichOptions, cut=None, skip_known: bool = False) -> RunResult:
    """Enrich ``rows``, check them for drift and replace the months they touch; after ``cut`` nothing old stays.

    The stored rows and the added ones are distinct and differ by date or by ``without_known``, so they are put
    together as they are. Missing rows can touch every month; their batch is gathered by month once, and the
    history and its report are then written from files that are by month already.
    """
    spark = stored.spark
    enriched = enrich_shipments(rows, tables["model_catalog"], read_fx_rates(tables["fx_rates"]), options)
    distinct = distinct_rows(add_year_month(enriched).select(*schemas.HISTORY_FIELDS))
    distinct.hint("rebalance", "Year", "Month").write.parquet(f"{folder}/batch")
    batch = spark.read.parquet(f"{folder}/batch")
    touched = {r[0] for r in batch.select(F.date_format("Date", "yyyy-MM")).distinct().collect()}  # one a month
    last = stored.latest_date(cut)
    recent, old = stored.read(_months_since(stored, last) if last else ()), None
    if cut is not None:
        touched |= {m for m in stored.runs if m >= month_of(cut)}
        recent, old = recent.where(F.col("Date") <= cut), stored.read(touched).where(F.col("Date") <= cut)
    old = stored.read(touched) if old is None else old
    write_outliers(drift_between(batch, recent, BASELINE_MONTHS), f"{folder}/outliers")
    added = without_known(batch, old) if skip_known else batch
    history = stored.replace(touched, old.unionByName(added), by_month=skip_known)
    write_period_report(report_projection(history.read(touched)), f"{folder}/report", by_month=skip_known)
    added_rows = history.read(touched).count() - old.count()
    if skip_known:
        counts = counts | {"known_rows": batch.count() - added_rows}
    counts = counts | {"added_rows": added_rows}
    write_counts(spark, f"{folder}/counts", counts)
    return RunResult(history, counts, folder)


def _months_since(stored: StoredHistory, last) -> list[str]:
    """The stored months that can hold a date within the baseline months before ``last``."""
    year, month = divmod(last.year * 12 + last.month - 1 - BASELINE_MONTHS, 12)
    return [m for m in stored.runs if m >= f"{year:04d}-{month + 1:02d}"]


def notebook_full_rebuild(tables: dict[str, DataFrame]) -> DataFrame:
    """Rebuild the whole enriched table from every year-folder workbook, notebook style.

    Uses the token matcher with the dictionary, the type overrides, both
    weight units exempt from the price floor and floats made integers. The
    origin country is always ``''`` and rows are not deduplicated.
    """
    raw = exclude_car_makers(ingest_workbooks(tables["workbook_files"], tables["shipments"]))
    raw = raw.withColumn("Origin_Country", F.lit(""))
    enriched = enrich_shipments(raw, tables["model_catalog"], read_fx_rates(tables["fx_rates"]),
                                NOTEBOOK, words=tables["dictionary_words"])
    return enriched.withColumns({"Year": F.year("Date").cast("int"), "Month": F.month("Date").cast("int")})
