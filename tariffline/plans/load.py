"""The incremental load: new workbook rows that the history does not hold yet."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tariffline import rules
from tariffline.functions.dates import is_unreadable_date, parse_iso_date
from tariffline.functions.text import is_car_maker
from tariffline.operators.filters import exclude_car_makers
from tariffline.operators.incremental import latest_date, split_increment
from tariffline.sources.history import read_history_valid
from tariffline.sources.excel import decode_workbooks
from tariffline.sources.reports import write_counts
from tariffline.sources.tables import stored
from tariffline.sources.workbooks import in_year_folder, ingest_workbooks, standardize_shipments


@dataclass
class LoadedBatch:
    """The new rows, the typed history and the observation the load records."""

    new_rows: DataFrame
    history: DataFrame
    counts: Observation


def load_new_batch(workbook_files: DataFrame, shipments: DataFrame, history: DataFrame) -> LoadedBatch:
    """Ingest year-folder workbooks, drop car makers and keep rows newer than the history.

    ``counts`` records, once the new rows are computed, how many raw rows
    there were, how many were car makers and how many were skipped because
    they are dated on or before the history's latest date (or undated).
    """
    typed_history = read_history_valid(history)
    raw = ingest_workbooks(workbook_files, shipments)
    mark = latest_date(typed_history)
    car = is_car_maker(F.col("Foreign_Exporter"))
    flagged = raw.withColumns({"_car": car, "_late": F.coalesce(~car & (F.col("Date") <= mark), F.lit(False))})
    counts = Observation("load")
    observed = flagged.observe(
        counts,
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("_car")).alias("car_maker_rows"),
        F.count_if(F.col("_late")).alias("skipped_rows"),
        F.count_if(~F.col("_car") & F.col("Date").isNull()).alias("undated_rows"),
    ).drop("_car", "_late")
    new_rows = split_increment(exclude_car_makers(observed), typed_history)
    return LoadedBatch(new_rows, typed_history, counts)


def stage_counts(workbook_files: DataFrame, shipments: DataFrame, history: DataFrame) -> DataFrame:
    """One row of the counts the incremental load reports at each stage.

    The history is read once, by one scalar subquery returning its row count,
    valid-date count and latest valid date; the shipments are read once by
    one aggregation.
    """
    valid_date = parse_iso_date(F.col("Date"))
    hist = history.select(F.struct(F.count(F.lit(1)).alias("rows"), F.count(valid_date).alias("valid"),
                                   F.max(valid_date).alias("mark")).alias("h")).scalar()
    mark = hist["mark"]
    raw = ingest_workbooks(workbook_files, shipments)
    car = is_car_maker(F.col("Foreign_Exporter"))
    d = F.col("Date")
    new = ~car & F.coalesce(mark.isNull() & d.isNotNull() | (d > mark), F.lit(False))
    counts = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(car).alias("car_maker_rows"),
        F.count_if(new).alias("new_rows"),
        F.count_if(~car & (d <= mark)).alias("skipped_rows"),
        F.count_if(~car & d.isNull()).alias("undated_rows"),
        F.count_if(new & (F.col("Quantity") <= 0)).alias("nonpositive_new_rows"),
    )
    return counts.select(
        hist["rows"].alias("history_rows"), hist["valid"].alias("valid_history_rows"),
        *[F.col(c).cast("long").alias(c) for c in
          ("raw_rows", "car_maker_rows", "new_rows", "skipped_rows", "undated_rows", "nonpositive_new_rows")])


@dataclass
class IngestedFiles:
    """Typed lines of landed files, the files that gave none because they are no workbook, and counts of both."""

    rows: DataFrame
    rejected: DataFrame
    counts: DataFrame


def ingest_files(files: DataFrame, folder: str, header_row: int | None = 8) -> IngestedFiles:
    """Decode (path, landing time, bytes) rows once into the new folder ``folder`` and type their lines.

    The lines follow the rules of the table-based ingest, except that every file is taken wherever it
    lies. ``rejected`` has (source_file, loaded_at, problem); ``counts`` tells missing dates from unreadable ones.
    """
    spark = files.sparkSession
    decoded = stored(decode_workbooks(files, header_row), f"{folder}/decoded")
    lines = decoded.where("problem is null")
    flag = is_unreadable_date("Date").alias("unreadable_date")
    rows = stored(standardize_shipments(lines, keep=("loaded_at", flag)), f"{folder}/shipments")
    rejected = stored(decoded.where("problem is not null").select("source_file", "loaded_at", "problem").coalesce(1), f"{folder}/rejected")
    seen = rows.agg(F.count("*").alias("lines"), F.count_if("unreadable_date").alias("unreadable_date_lines"),
                    F.count_if(F.col("Date").isNull() & ~F.col("unreadable_date")).alias("undated_lines")).first().asDict()
    return IngestedFiles(rows, rejected, write_counts(spark, f"{folder}/counts", {**seen, "rejected_files": rejected.count()}))


def ingest_landing_folder(spark: SparkSession, base: str, folder: str, years: Sequence[str] = rules.YEAR_FOLDERS,
                          header_row: int | None = 8) -> IngestedFiles:
    """``ingest_files`` of everything lying directly in ``base/<year>/``; ``loaded_at`` is the file time."""
    files = spark.read.format("binaryFile").load(f"{base.rstrip('/')}/{{{','.join(years)}}}/*")
    named = files.select(F.regexp_extract("path", r"([^/]+/[^/]+)$", 1).alias("file_path"), "modificationTime", "content")
    return ingest_files(named.where(in_year_folder(F.col("file_path"), years)), folder, header_row)
