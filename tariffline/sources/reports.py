"""Report and outlier outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffline import rules, schemas


def report_projection(df: DataFrame, columns: Sequence[str] = schemas.REPORT_FIELDS) -> DataFrame:
    """The report columns, in report order."""
    return df.select(*columns)


def write_period_report(report: DataFrame, path: str,
                        sheet_rows: int = rules.SHEET_ROW_LIMIT, by_month: bool = False) -> None:
    """Write the report as one CSV output per Year and Month.

    Each period folder holds files of at most ``sheet_rows - 1`` data rows, so
    every file fits one spreadsheet sheet with its header. The Year and Month
    columns stay in the files; the folder names repeat them for pruning. With
    ``by_month`` the rows come from files of one or a few months each and are
    written without an exchange, a period perhaps in more files.
    """
    periods = report.withColumns({"report_year": F.col("Year"), "report_month": F.col("Month")})
    ((periods if by_month else periods.hint("rebalance", "report_year", "report_month"))
     .write.mode("errorifexists").partitionBy("report_year", "report_month")
     .option("maxRecordsPerFile", sheet_rows - 1).option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def write_outliers(flagged: DataFrame, path: str) -> None:
    """Write the flagged drift groups as one CSV file in the new folder ``path``.

    One file is enough: there is at most one flagged row per competitor and model.
    """
    flagged.coalesce(1).write.option("header", True).csv(path)


def write_counts(spark: SparkSession, path: str, counts: dict[str, int]) -> DataFrame:
    """Write the numbers a run reports as one (measure, rows) row each; return them read back."""
    spark.createDataFrame(list(counts.items()), "measure string, rows long").coalesce(1).write.parquet(path)
    return spark.read.parquet(path)
