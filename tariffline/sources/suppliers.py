"""The supplier sheet: one column per supplier listing its exporter aliases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def supplier_alias_list(sheet: DataFrame, header_row: int = 3) -> DataFrame:
    """One row per supplier and alias cell below the header row, blanks skipped.

    ``sheet`` holds ``sheet_row`` and one string column per sheet column. The
    header row names each column's supplier; ``position`` counts cells below it.
    """
    cells = [c for c in sheet.columns if c != "sheet_row"]
    long = sheet.unpivot("sheet_row", cells, "sheet_column", "cell")
    labels = (long.where(F.col("sheet_row") == header_row)
              .where(F.col("cell").isNotNull())
              .select("sheet_column", F.col("cell").alias("supplier")))
    body = long.where((F.col("sheet_row") > header_row) & F.col("cell").isNotNull())
    return (body.join(labels, "sheet_column", "inner")
            .select("supplier",
                    (F.col("sheet_row") - header_row).cast("int").alias("position"),
                    F.col("cell").alias("alias")))
