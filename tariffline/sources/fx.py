"""Published USD-per-EUR exchange rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffline.functions.dates import parse_iso_date


def read_fx_rates(rates: DataFrame, date_col: str = "rate_date", rate_col: str = "rate") -> DataFrame:
    """Working-day rates with ISO dates parsed; a missing rate stays null."""
    return rates.select(parse_iso_date(F.col(date_col)).alias("rate_date"),
                        F.col(f"`{rate_col}`").cast("double").alias("rate"))


def read_fx_csv(spark, path: str, date_col: str = "DATE", rate_col: str | None = None) -> DataFrame:
    """Read the rate series from the central bank's CSV download (date column, rate column)."""
    raw = spark.read.option("header", True).csv(path)
    rate_col = rate_col or [c for c in raw.columns if c != date_col][0]
    return read_fx_rates(raw.withColumn("_rate", F.col(f"`{rate_col}`").try_cast("double")),
                         date_col=date_col, rate_col="_rate")
