"""Table access shared by the jobs, and SQL fragments shared by the statements of their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tariffline.sources.tables import read_table


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of the data folder."""
    return read_table(spark, base_dir, name)


def tables(spark: SparkSession, base_dir: str, *names: str) -> dict[str, DataFrame]:
    """Several tables of the data folder by name."""
    return {n: read_table(spark, base_dir, n) for n in names}


# SQL fragments of the result statements (DuckDB dialect).
SHIP_DATE_SQL = "try_strptime(Date, '%Y/%m/%d')::DATE"
ISO_DATE_SQL = ("CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                "THEN try_strptime(Date, '%Y-%m-%d')::DATE END")
CAR_MAKER_SQL = ("coalesce(regexp_matches(upper(Foreign_Exporter), "
                 "'MERCEDES|DAIMLER|VOLVO|TOYOTA|FORD|HYUNDAI|JAGUAR'), false)")
YEAR_FOLDER_SQL = ("regexp_extract({col}, '^(.*)/[^/]*$', 1) IN "
                   "('2021', '2022', '2023', '2024', '2025', '2026')")
COMPETITOR_SQL = """CASE
  WHEN contains(upper(coalesce(Foreign_Exporter, '')), 'FRASCOLD') THEN 'Frascold'
  WHEN contains(upper(coalesce(Foreign_Exporter, '')), 'MAYEKAWA') THEN 'MYCOM'
  WHEN regexp_matches(upper(coalesce(Foreign_Exporter, '')), 'FUJIAN|SRM|SNOWMAN') THEN 'Snowman'
  WHEN regexp_matches(upper(coalesce(Foreign_Exporter, '')), 'HANBELL|COMER') THEN 'Hanbell'
  WHEN regexp_matches(upper(coalesce(Foreign_Exporter, '')), 'FU SHENG|FUSHENG') THEN 'Fu Sheng'
  WHEN contains(upper(coalesce(Foreign_Exporter, '')), 'DAIKIN') THEN 'Daikin'
  WHEN regexp_matches(upper(coalesce(Foreign_Exporter, '')), 'J&E|J & E') THEN 'J&E Hall'
  WHEN regexp_matches(upper(coalesce(Foreign_Exporter, '')), 'GEAREFRIG|GEA REFRIG') THEN 'GEA'
  WHEN contains(upper(coalesce(Foreign_Exporter, '')), 'DORIN') THEN 'Dorin'
  WHEN contains(upper(coalesce(Foreign_Exporter, '')), 'BOCK') THEN 'Bock'
  WHEN contains(upper(coalesce(Foreign_Exporter, '')), 'DANFOSS') THEN 'Danfoss'
  WHEN regexp_matches(upper(coalesce(Foreign_Exporter, '')), 'EMERSON|COPELAND') THEN 'Copeland/Emerson'
  WHEN contains(upper(coalesce(Foreign_Exporter, '')), 'BITZER') THEN 'BITZER'
  WHEN contains(upper(coalesce(Foreign_Exporter, '')), 'SIAM') THEN 'Siam'
  WHEN contains(upper(coalesce(Foreign_Exporter, '')), 'INVOTECH') THEN 'Invotech'
  ELSE 'Other' END"""
# Gap-filled daily rates: every day of the span, the latest non-null rate on or
# before it, else the earliest non-null rate after it.
DAILY_RATES_SQL = """
daily_rates AS (
  WITH r AS (SELECT strptime(rate_date, '%Y-%m-%d')::DATE AS d, rate FROM fx_rates),
  days AS (SELECT unnest(generate_series((SELECT min(d) FROM r), (SELECT max(d) FROM r),
                                         INTERVAL 1 DAY))::DATE AS rate_date)
  SELECT days.rate_date,
         coalesce((SELECT rate FROM r WHERE r.d <= days.rate_date AND rate IS NOT NULL
                   ORDER BY r.d DESC LIMIT 1),
                  (SELECT rate FROM r WHERE rate IS NOT NULL ORDER BY r.d LIMIT 1)) AS rate
  FROM days
)"""
