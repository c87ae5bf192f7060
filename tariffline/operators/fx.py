"""Currency conversion against a gap-free daily rate series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def fill_daily_rates(rates: DataFrame) -> DataFrame:
    """One rate per calendar day from the first to the last published date.

    A day takes the latest non-null rate on or before it; days before the first
    non-null rate take the earliest one. The series has one row per day, so the
    ordered window runs over a calendar-sized table, never over shipments.
    """
    span = rates.agg(F.min("rate_date").alias("lo"), F.max("rate_date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("rate_date"))
    published = rates.where(F.col("rate_date").isNotNull()).groupBy("rate_date").agg(
        F.first("rate", ignorenulls=True).alias("rate"))
    joined = days.join(published, "rate_date", "left")
    back = Window.orderBy("rate_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = Window.orderBy("rate_date").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return joined.select(
        "rate_date",
        F.coalesce(F.last("rate", ignorenulls=True).over(back),
                   F.first("rate", ignorenulls=True).over(ahead)).alias("rate"))


def convert_currency(df: DataFrame, daily_rates: DataFrame, on_missing: str = "null",
                     date_col: str = "Date") -> DataFrame:
    """Add ``rate``, ``Total_Euro_Amount`` and ``Euros_Unit_Price``.

    USD values are divided by the day's rate and truncated toward zero. A date
    that is null or outside the series gets null EUR values; with
    ``on_missing='raise'`` such a row fails the job, and with ``'carry'`` a
    date past either end takes the nearest end's rate (null dates stay null). The daily series has one row per calendar day of
    the published span (about 366 rows a year), so it is broadcast and the
    shipments are never shuffled.
    """
    rates = daily_rates.select(F.col("rate_date").alias("_rate_date"), "rate")
    key = F.col(date_col)
    if on_missing == "carry":
        lo = daily_rates.select(F.min("rate_date")).scalar()
        hi = daily_rates.select(F.max("rate_date")).scalar()
        # greatest and least skip nulls, so an undated row is kept undated explicitly
        key = F.when(key.isNotNull(), F.least(F.greatest(key, lo), hi))
    out = (df.withColumn("_rate_key", key)
           .join(F.broadcast(rates), F.col("_rate_key") == F.col("_rate_date"), "left")
           .drop("_rate_key", "_rate_date"))
    rate = F.col("rate")
    if on_missing == "raise":
        rate = F.when(rate.isNull(), F.raise_error(F.concat(
            F.lit("no exchange rate for the shipment date "), F.coalesce(F.col(date_col).cast("string"), F.lit("(none)"))))
                      ).otherwise(rate)
    elif on_missing not in ("null", "carry"):
        raise ValueError("on_missing must be 'null', 'raise' or 'carry'")
    # try_divide: a zero rate is invalid data and gives null instead of failing the job
    return (out.withColumn("rate", rate)
            .withColumn("Total_Euro_Amount", F.try_divide(F.col("Total_Dollar_Amount"), F.col("rate")).cast("long"))
            .withColumn("Euros_Unit_Price", F.try_divide(F.col("USD_Unit_Price"), F.col("rate")).cast("long")))


def missing_fx_rows(df: DataFrame, rates: DataFrame, date_col: str = "Date") -> DataFrame:
    """Rows whose date is null or outside the span of the published rate series."""
    span = rates.agg(F.min("rate_date").alias("lo"), F.max("rate_date").alias("hi"))
    lo = span.select("lo").scalar()
    hi = span.select("hi").scalar()
    d = F.col(date_col)
    return df.where(d.isNull() | (d < lo) | (d > hi))
