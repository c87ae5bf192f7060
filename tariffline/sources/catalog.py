"""The model catalog: match patterns and spare-part rules per company."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_model_catalog(catalog: DataFrame) -> DataFrame:
    """The catalog in the form the rules use.

    Blank details become ``''``, a blank parts pattern ``''`` and a blank
    minimum price 0, so an unset rule is neutral. Text is not trimmed or
    case-changed: catalog families are matched exactly as written.
    """
    return catalog.select(
        F.col("catalog_order").cast("int").alias("catalog_order"),
        "company", "model_family",
        F.coalesce(F.col("model_details"), F.lit("")).alias("model_details"),
        "compressor_type", "compressor_family",
        F.coalesce(F.col("parts_characters"), F.lit("")).alias("parts_pattern"),
        F.coalesce(F.col("min_unit_price").cast("double"), F.lit(0.0)).alias("min_price"),
    )
