"""Jobs for the daily rate series, EUR conversion and the monthly competitor totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffline.jobs.inputs import CAR_MAKER_SQL, COMPETITOR_SQL, DAILY_RATES_SQL, SHIP_DATE_SQL, table
from tariffline.operators import fx
from tariffline.operators.monthly import monthly_totals, prepare_monthly_rows
from tariffline.sources.fx import read_fx_rates
from tariffline.sources.workbooks import standardize_shipments


def fill_daily_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The gap-free daily USD-per-EUR series built from the published working-day rates."""
    return fx.fill_daily_rates(read_fx_rates(table(spark, base_dir, "fx_rates")))


FILL_DAILY_RATES_SQL = f"WITH {DAILY_RATES_SQL} SELECT rate_date, rate FROM daily_rates"


def _converted(spark, base_dir):
    ships = standardize_shipments(table(spark, base_dir, "shipments"))
    daily = fx.fill_daily_rates(read_fx_rates(table(spark, base_dir, "fx_rates")))
    return fx.convert_currency(ships, daily)


def convert_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each shipment's USD total and unit price in EUR at the day's gap-filled rate."""
    return _converted(spark, base_dir).select(
        "source_file", "Date", "Total_Dollar_Amount", "USD_Unit_Price", "rate",
        "Total_Euro_Amount", "Euros_Unit_Price")


CONVERT_CURRENCY_SQL = f"""
WITH {DAILY_RATES_SQL},
s AS (SELECT source_file, {SHIP_DATE_SQL} AS Date, Total_Dollar_Amount, USD_Unit_Price FROM shipments)
SELECT s.source_file, s.Date, s.Total_Dollar_Amount, s.USD_Unit_Price, r.rate,
  trunc(s.Total_Dollar_Amount / r.rate)::BIGINT AS Total_Euro_Amount,
  trunc(s.USD_Unit_Price / r.rate)::BIGINT AS Euros_Unit_Price
FROM s LEFT JOIN daily_rates r ON s.Date = r.rate_date"""


def missing_fx_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shipments that get no EUR value: the date is missing or outside the rate series."""
    raw = table(spark, base_dir, "shipments")
    typed = raw.withColumn("_date", F.try_to_date(F.col("Date"), "yyyy/M/d"))
    rates = read_fx_rates(table(spark, base_dir, "fx_rates"))
    return fx.missing_fx_rows(typed, rates, "_date").select("source_file", "Date", "Total_Dollar_Amount")


MISSING_FX_ROWS_SQL = f"""
WITH r AS (SELECT min(strptime(rate_date, '%Y-%m-%d')::DATE) AS lo,
                  max(strptime(rate_date, '%Y-%m-%d')::DATE) AS hi FROM fx_rates)
SELECT source_file, Date, Total_Dollar_Amount FROM shipments, r
WHERE {SHIP_DATE_SQL} IS NULL OR {SHIP_DATE_SQL} < r.lo OR {SHIP_DATE_SQL} > r.hi"""


def monthly_competitor_eur(spark: SparkSession, base_dir: str) -> DataFrame:
    """EUR value, quantity and line count per competitor and calendar month."""
    ships = standardize_shipments(table(spark, base_dir, "shipments"))
    daily = fx.fill_daily_rates(read_fx_rates(table(spark, base_dir, "fx_rates")))
    return monthly_totals(prepare_monthly_rows(ships, daily))


MONTHLY_COMPETITOR_EUR_SQL = f"""
WITH {DAILY_RATES_SQL},
s AS (SELECT {SHIP_DATE_SQL} AS Date, Quantity, Total_Dollar_Amount, {COMPETITOR_SQL} AS Competitor
      FROM shipments WHERE NOT {CAR_MAKER_SQL} AND (Quantity IS NULL OR Quantity > 0))
SELECT year(s.Date)::INT AS Year, month(s.Date)::INT AS Month, Competitor,
  sum(trunc(s.Total_Dollar_Amount / r.rate)::BIGINT)::BIGINT AS eur_total,
  sum(Quantity)::BIGINT AS quantity, count(*)::BIGINT AS lines
FROM s LEFT JOIN daily_rates r ON s.Date = r.rate_date
WHERE s.Date IS NOT NULL
GROUP BY ALL"""
