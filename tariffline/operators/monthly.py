"""Monthly EUR, quantity and line totals per competitor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffline.functions.text import competitor
from tariffline.operators import filters, fx


def prepare_monthly_rows(ships: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Rows the monthly totals count: car makers, non-positive quantities and undated rows removed."""
    kept = filters.drop_nonpositive_quantity(filters.exclude_car_makers(ships)).where(F.col("Date").isNotNull())
    kept = kept.withColumn("Competitor", competitor(F.col("Foreign_Exporter")))
    return fx.convert_currency(kept, daily_rates)


def monthly_totals(converted: DataFrame) -> DataFrame:
    """EUR value, quantity and line count per year, month and competitor of converted rows."""
    return (converted.groupBy(F.year("Date").cast("int").alias("Year"), F.month("Date").cast("int").alias("Month"),
                              "Competitor")
            .agg(F.sum("Total_Euro_Amount").cast("long").alias("eur_total"),
                 F.sum("Quantity").cast("long").alias("quantity"),
                 F.count(F.lit(1)).alias("lines")))
