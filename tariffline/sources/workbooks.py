"""Landed workbooks: which files the load reads and how their columns line up.

Workbooks land as ``FOLDER/NAME``; only files lying directly inside a year
folder are read. Each workbook's header row decides which allow-listed columns
it carries; an absent origin-country column is filled with ``''``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tariffline import rules, schemas
from tariffline.functions.dates import is_unreadable_date, parse_shipment_date
from tariffline.functions.text import trim_white


def folder_of(path: F.Column) -> F.Column:
    """The text before the last ``/`` of a path (``''`` when there is none)."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def in_year_folder(path: F.Column, years: Sequence[str] = rules.YEAR_FOLDERS) -> F.Column:
    """True for files lying directly inside one of the year folders."""
    return folder_of(path).isin(list(years))


def scan_year_folders(workbook_files: DataFrame,
                      years: Sequence[str] = rules.YEAR_FOLDERS) -> DataFrame:
    """The workbooks the load reads, with the year of their folder."""
    return (workbook_files
            .where(in_year_folder(F.col("file_path"), years))
            .select("file_path", folder_of(F.col("file_path")).cast("int").alias("year")))


def list_landing_folder(spark: SparkSession, base: str,
                        years: Sequence[str] = rules.YEAR_FOLDERS) -> DataFrame:
    """List the files directly inside ``base/<year>/`` without reading their content.

    Absent year folders are skipped. The result has the same ``file_path`` form
    (``FOLDER/NAME``) as the workbook table, plus size and modification time.
    Only file metadata is selected, so the binary file source never opens the
    files.
    """
    pattern = f"{base.rstrip('/')}/{{{','.join(years)}}}/*"
    try:
        files = spark.read.format("binaryFile").load(pattern).select("path", "length", "modificationTime")
    except AnalysisException:
        return spark.createDataFrame([], "file_path string, length bigint, modified_at timestamp")
    listed = files.select(
        F.regexp_extract("path", r"([^/]+/[^/]+)$", 1).alias("file_path"),
        "length", F.col("modificationTime").alias("modified_at"))
    return listed.where(in_year_folder(F.col("file_path"), years))


def trimmed_headers(headers: F.Column) -> F.Column:
    """Each header cell stripped of surrounding white space."""
    return F.transform(headers, trim_white)


def missing_columns(workbook_files: DataFrame,
                    allowed: Sequence[str] = rules.ALLOWED_HEADERS,
                    years: Sequence[str] = rules.YEAR_FOLDERS) -> DataFrame:
    """One row per listed workbook and allow-listed header the workbook lacks.

    ``fill`` is the value the absent column gets: ``''`` for the origin
    country, null for the others.
    """
    wanted = F.array(*[F.lit(h) for h in allowed])
    return (workbook_files
            .where(in_year_folder(F.col("file_path"), years))
            .select("file_path",
                    F.explode(F.array_except(wanted, trimmed_headers(F.col("headers"))))
                    .alias("missing_header"))
            .withColumn("fill", F.when(F.col("missing_header") == rules.ORIGIN_COUNTRY_HEADER,
                                       F.lit("")).otherwise(F.lit(None).cast("string"))))


def translate_headers(workbook_files: DataFrame,
                      translations: dict[str, str] = rules.HEADER_TRANSLATIONS) -> DataFrame:
    """Each workbook's headers in sheet order with the column name they are renamed to.

    Headers are trimmed first; a header without a dictionary entry keeps its
    own text, as a rename ignores entries a file lacks. ``allowed`` tells
    whether the load keeps the column.
    """
    table = F.create_map(*[F.lit(x) for pair in translations.items() for x in pair])
    allowed = F.array(*[F.lit(h) for h in rules.ALLOWED_HEADERS])
    cells = workbook_files.select("file_path", F.posexplode("headers").alias("position", "header"))
    clean = trim_white(F.col("header"))
    return cells.select(
        "file_path", (F.col("position") + 1).alias("position"), "header",
        F.coalesce(F.try_element_at(table, clean), clean).alias("column_name"),
        F.try_element_at(table, clean).isNotNull().alias("translated"),
        F.array_contains(allowed, clean).alias("allowed"))


def rename_columns(df: DataFrame, translations: dict[str, str] = rules.HEADER_TRANSLATIONS) -> DataFrame:
    """Rename source-header columns to their English names; absent entries are ignored."""
    present = {src: dst for src, dst in translations.items() if src in df.columns}
    return df.withColumnsRenamed(present)


def workbook_flags(workbook_files: DataFrame,
                   years: Sequence[str] = rules.YEAR_FOLDERS) -> DataFrame:
    """Per listed workbook: whether its trimmed headers include the origin country."""
    return (workbook_files
            .where(in_year_folder(F.col("file_path"), years))
            .select(F.col("file_path").alias("source_file"),
                    F.array_contains(trimmed_headers(F.col("headers")),
                                     rules.ORIGIN_COUNTRY_HEADER).alias("_has_origin")))


def align_shipments(shipments: DataFrame, flags: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed shipments of the listed workbooks.

    Only rows of files lying directly in a year folder are kept. Dates are
    parsed, a null description becomes ``''`` and the origin country is ``''``
    for workbooks whose header row lacks that column.
    """
    rows = (shipments.where(in_year_folder(F.col("source_file")))
            .join(flags, "source_file", "left"))
    cols = []
    for name in schemas.INGESTED_FIELDS:
        if name == "Date":
            cols.append(parse_shipment_date("Date").alias("Date"))
        elif name == "Detailed_Description":
            cols.append(F.coalesce(F.col(name), F.lit("")).alias(name))
        elif name == "Origin_Country":
            cols.append(F.when(F.coalesce(F.col("_has_origin"), F.lit(True)), F.col(name)).otherwise(F.lit("")).alias(name))
        else:
            cols.append(F.col(name))
    return rows.select(*cols, *keep)


def ingest_workbooks(workbook_files: DataFrame, shipments: DataFrame, years: Sequence[str] = rules.YEAR_FOLDERS,
                     flag_unreadable: bool = False) -> DataFrame:
    """The typed shipments table of every workbook lying directly in a year folder.

    With ``flag_unreadable`` the column ``unreadable_date`` tells dates that name no calendar day from missing ones.
    """
    flag = [is_unreadable_date(shipments["Date"]).alias("unreadable_date")] if flag_unreadable else []
    return align_shipments(shipments, workbook_flags(workbook_files, years), keep=flag)


def standardize_shipments(shipments: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Type a shipments table as it is, without the folder rule: parsed dates, ``''`` descriptions."""
    return shipments.select(
        *[parse_shipment_date("Date").alias("Date") if c == "Date"
          else F.coalesce(F.col(c), F.lit("")).alias(c) if c == "Detailed_Description"
          else F.col(c) for c in schemas.INGESTED_FIELDS], *keep)
