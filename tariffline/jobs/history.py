"""Jobs over the published history: reading, merging, snapshots, reports and the scheduled run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tariffline import schemas
from tariffline.jobs.inputs import ISO_DATE_SQL, table, tables
from tariffline.operators import incremental, profiling
from tariffline.plans import run
from tariffline.plans.enrich import enrich_shipments as enrich
from tariffline.plans.enrich import relabel
from tariffline.plans.load import ingest_files
from tariffline.sources import history as hist
from tariffline.sources.fx import read_fx_rates
from tariffline.sources.reports import report_projection, write_counts, write_period_report
from tariffline.sources.snapshots import StoredHistory
from tariffline.sources.tables import stored
from tariffline.sources.workbooks import ingest_workbooks, standardize_shipments
from tariffline.session import new_run_dir

_HISTORY_COLS = ", ".join(schemas.HISTORY_FIELDS)


def monthly_model_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """EUR value, quantity and lines per month, competitor, model and type of the history."""
    h = hist.read_history_valid(table(spark, base_dir, "history"))
    return (h.groupBy(F.year("Date").cast("int").alias("Year"), F.month("Date").cast("int").alias("Month"),
                      "Competitor", "models", "comp_types")
            .agg(F.sum("Total_Euro_Amount").cast("long").alias("eur_total"),
                 F.sum("Quantity").alias("quantity"), F.count(F.lit(1)).alias("lines")))


MONTHLY_MODEL_SUMMARY_SQL = f"""
SELECT year(d)::INT AS Year, month(d)::INT AS Month, Competitor, models, comp_types,
  sum(Total_Euro_Amount)::BIGINT AS eur_total, sum(Quantity)::DOUBLE AS quantity, count(*)::BIGINT AS lines
FROM (SELECT *, {ISO_DATE_SQL} AS d FROM history) WHERE d IS NOT NULL GROUP BY ALL"""


def competitor_market_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each competitor's share of the year's EUR import value."""
    return profiling.competitor_year_share(hist.read_history_valid(table(spark, base_dir, "history")))


COMPETITOR_MARKET_SHARE_SQL = f"""
WITH y AS (SELECT year(d)::INT AS Year, Competitor, sum(Total_Euro_Amount)::BIGINT AS eur_total
           FROM (SELECT *, {ISO_DATE_SQL} AS d FROM history) WHERE d IS NOT NULL GROUP BY ALL)
SELECT Year, Competitor, eur_total,
  CASE WHEN sum(eur_total) OVER (PARTITION BY Year) <> 0
       THEN eur_total / sum(eur_total) OVER (PARTITION BY Year) END AS share
FROM y"""


def competitor_type_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each competitor's EUR value per compressor type and year, compared with the year before.

    The latest year is compared with the same part of the year before.
    """
    h = hist.read_history_valid(table(spark, base_dir, "history"))
    return profiling.year_over_year(h)


COMPETITOR_TYPE_TREND_SQL = f"""
WITH h AS (SELECT {ISO_DATE_SQL} AS d, Competitor, comp_types, Total_Euro_Amount AS eur FROM history),
l AS (SELECT max(d) AS last, year(min(d)) AS first_year FROM h),
u AS (SELECT year(d) AS Year, Competitor, comp_types, eur AS now, 0 AS before FROM h WHERE d IS NOT NULL
      UNION ALL
      SELECT year(d) + 1, Competitor, comp_types, 0, eur FROM h, l
      WHERE year(d) + 1 < year(last)
         OR (year(d) + 1 = year(last) AND month(d) * 100 + day(d) <= month(last) * 100 + day(last)))
SELECT Year::INT AS Year, Competitor, comp_types, sum(now)::BIGINT AS eur_total, sum(before)::BIGINT AS eur_previous,
  (sum(now) - sum(before))::BIGINT AS change_eur,
  CASE WHEN sum(before) <> 0 THEN (sum(now) - sum(before)) / sum(before)::DOUBLE END AS growth
FROM u, l WHERE Year > first_year GROUP BY ALL"""


def notebook_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The analysts' report of eleven columns for every dated history row, also written by period."""
    h = hist.read_history_valid(table(spark, base_dir, "history"))
    report = report_projection(incremental.add_year_month(h).withColumn("Quantity", F.col("Quantity").cast("long")),
                               schemas.NOTEBOOK_REPORT_FIELDS)
    folder = new_run_dir(spark, "notebook_report")
    report = stored(report, f"{folder}/rows")
    write_period_report(report, f"{folder}/report")
    return report


NOTEBOOK_REPORT_SQL = f"""
SELECT year(d)::INT AS Year, month(d)::INT AS Month, Competitor, comp_types, comp_family, models, Indian_Importer,
  Detailed_Description, Total_Euro_Amount, Total_Rupees_Amount, trunc(Quantity)::BIGINT AS Quantity
FROM (SELECT *, {ISO_DATE_SQL} AS d FROM history) WHERE d IS NOT NULL"""


def read_history_valid(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows whose date parses, typed, with the number of dropped rows written beside them."""
    folder, dropped = new_run_dir(spark, "read_history_valid"), Observation("history_read")
    h = hist.read_history_valid(table(spark, base_dir, "history"), dropped)
    rows = stored(h.select("Date", "Competitor", "models", "Quantity", "Total_Dollar_Amount"), f"{folder}/rows")
    write_counts(spark, f"{folder}/counts", dropped.get)
    return rows


READ_HISTORY_VALID_SQL = f"""
SELECT d AS Date, Competitor, models, Quantity, Total_Dollar_Amount
FROM (SELECT *, {ISO_DATE_SQL} AS d FROM history) WHERE d IS NOT NULL"""


def merge_history_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history as a set: whole-row duplicates kept once, nulls equal to nulls."""
    return incremental.merge_history(table(spark, base_dir, "history").select(*schemas.HISTORY_FIELDS))


MERGE_HISTORY_DEDUP_SQL = f"SELECT DISTINCT {_HISTORY_COLS} FROM history"


def history_snapshot_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """A new typed snapshot of the history, partitioned by year and month, read back."""
    snapshot = hist.history_snapshot(table(spark, base_dir, "history"))
    return hist.write_history_snapshot(snapshot, new_run_dir(spark, "history_snapshot"))


HISTORY_SNAPSHOT_WRITE_SQL = f"""
SELECT DISTINCT {_HISTORY_COLS.replace('Date,', 'd AS Date,', 1)}
FROM (SELECT *, {ISO_DATE_SQL} AS d FROM history) WHERE d IS NOT NULL"""


def period_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report columns of every validly dated history row, written as one output per period."""
    folder = new_run_dir(spark, "period_report")
    report = stored(report_projection(hist.read_history_valid(table(spark, base_dir, "history"))), f"{folder}/rows")
    write_period_report(report, f"{folder}/report")
    return report


PERIOD_REPORT_SQL = f"""
SELECT {', '.join(schemas.REPORT_FIELDS)} FROM history WHERE ({ISO_DATE_SQL}) IS NOT NULL"""


def latest_report_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year and month of the latest validly dated history row."""
    return incremental.latest_period(hist.read_history_valid(table(spark, base_dir, "history")))


LATEST_REPORT_PERIOD_SQL = f"""
SELECT year(max(d))::INT AS Year, month(max(d))::INT AS Month FROM (SELECT {ISO_DATE_SQL} AS d FROM history)"""


def trailing_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows within three months before the latest history date."""
    h = hist.read_history_valid(table(spark, base_dir, "history"))
    return incremental.trailing_months(h, 3).select("Date", "Competitor", "models", "Quantity",
                                                    "Total_Dollar_Amount")


TRAILING_MONTHS_SQL = f"""
WITH h AS (SELECT {ISO_DATE_SQL} AS Date, Competitor, models, Quantity, Total_Dollar_Amount FROM history),
m AS (SELECT (max(Date) - INTERVAL 3 MONTH)::DATE AS cut FROM h)
SELECT h.* FROM h, m WHERE h.Date > m.cut"""


def enrich_shipments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole enrichment over the shipments table, in rule order."""
    t = tables(spark, base_dir, "shipments", "model_catalog", "fx_rates")
    return enrich(standardize_shipments(t["shipments"]), t["model_catalog"], read_fx_rates(t["fx_rates"]))


def _first_snapshot(spark: SparkSession, base_dir: str, folder: str) -> StoredHistory:
    """The table ``history`` as the first snapshot of a stored history."""
    return run.store_history(spark, f"{folder}/history", table(spark, base_dir, "history"))


def _ingested(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_workbooks(**tables(spark, base_dir, "workbook_files", "shipments"), flag_unreadable=True)


def publish_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add all shipments newer than the history, whatever folder they came from, and publish it."""
    folder = new_run_dir(spark, "publish_history")
    rows, lookups = standardize_shipments(table(spark, base_dir, "shipments")), tables(spark, base_dir, "model_catalog", "fx_rates")
    return run.add_new_rows(_first_snapshot(spark, base_dir, folder), rows, lookups, f"{folder}/run").history.read()


def incremental_history_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scheduled run end to end; returns the published history."""
    folder = new_run_dir(spark, "incremental_history_run")
    rows, lookups = _ingested(spark, base_dir), tables(spark, base_dir, "model_catalog", "fx_rates")
    return run.add_new_rows(_first_snapshot(spark, base_dir, folder), rows, lookups, f"{folder}/run").history.read()


def first_history_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scheduled run's first start without a stored history; returns the history it publishes."""
    folder = new_run_dir(spark, "first_history_run")
    rows, lookups = _ingested(spark, base_dir), tables(spark, base_dir, "model_catalog", "fx_rates")
    return run.add_new_rows(StoredHistory(spark, f"{folder}/history"), rows, lookups, f"{folder}/run").history.read()


def replay_history_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scheduled run, then a replay that enriches the last month afresh; returns the history after both."""
    folder = new_run_dir(spark, "replay_history_run")
    rows, lookups = _ingested(spark, base_dir), tables(spark, base_dir, "model_catalog", "fx_rates")
    first = run.add_new_rows(_first_snapshot(spark, base_dir, folder), rows, lookups, f"{folder}/run").history
    return run.replay_last_month(first, rows, lookups, f"{folder}/replay").history.read()


def backfill_late_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history with the shipments that landed after later-dated ones were published."""
    folder = new_run_dir(spark, "backfill_late_rows")
    rows, lookups = _ingested(spark, base_dir), tables(spark, base_dir, "model_catalog", "fx_rates")
    return run.add_missing_rows(_first_snapshot(spark, base_dir, folder), rows, lookups, f"{folder}/run", late_only=True).history.read()


def import_workbook_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history with the lines of a folder of spreadsheet files, taken from their bytes, of any month."""
    folder = new_run_dir(spark, "import_workbook_files")
    rows = ingest_files(table(spark, base_dir, "workbook_contents").select("file_path", "modified_at", "content"), f"{folder}/files").rows
    lookups = tables(spark, base_dir, "model_catalog", "fx_rates")
    return run.add_missing_rows(_first_snapshot(spark, base_dir, folder), rows, lookups, f"{folder}/run").history.read()


def relabel_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored history with the current catalog's labels, and a count of changed rows per competitor beside it."""
    folder = new_run_dir(spark, "relabel_history")
    history = table(spark, base_dir, "history").select(*schemas.HISTORY_FIELDS)
    relabel(history, table(spark, base_dir, "model_catalog")).write.parquet(f"{folder}/history")
    written = spark.read.parquet(f"{folder}/history")
    (written.groupBy("Competitor").agg(F.count_if("relabelled").alias("relabelled_rows"))
     .write.parquet(f"{folder}/relabelled"))
    return written.drop("relabelled")


def notebook_full_rebuild(spark: SparkSession, base_dir: str) -> DataFrame:
    """The notebook variant: the whole enriched table rebuilt from all year-folder workbooks."""
    t = tables(spark, base_dir, "workbook_files", "shipments", "model_catalog", "fx_rates", "dictionary_words")
    return run.notebook_full_rebuild(t)
