"""Jobs of the drift check over the history's recent months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tariffline.jobs.inputs import ISO_DATE_SQL, table
from tariffline.operators import drift, incremental
from tariffline.sources.history import read_history_valid
from tariffline.sources.reports import write_outliers
from tariffline.sources.tables import stored
from tariffline.session import new_run_dir


def _history(spark, base_dir):
    return read_history_valid(table(spark, base_dir, "history"))


def daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily quantity and USD sums per competitor and model."""
    return drift.daily_totals(_history(spark, base_dir))


_VALID = f"(SELECT * REPLACE ({ISO_DATE_SQL} AS Date) FROM history WHERE ({ISO_DATE_SQL}) IS NOT NULL)"

DAILY_TOTALS_SQL = f"""
SELECT Competitor, models, Date, sum(Quantity)::DOUBLE AS quantity_sum, sum(Total_Dollar_Amount)::BIGINT AS usd_sum
FROM {_VALID} WHERE Competitor IS NOT NULL AND models IS NOT NULL GROUP BY ALL"""


def period_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and sample deviation of daily totals over the history's last three months."""
    return drift.period_stats(drift.daily_totals(incremental.trailing_months(_history(spark, base_dir), 3)))


PERIOD_STATS_SQL = f"""
WITH h AS {_VALID},
w AS (SELECT h.* FROM h, (SELECT (max(Date) - INTERVAL 3 MONTH)::DATE AS cut FROM h) m WHERE h.Date > m.cut),
d AS (SELECT Competitor, models, Date, sum(Quantity) AS q, sum(Total_Dollar_Amount) AS u FROM w GROUP BY ALL)
SELECT Competitor, models, avg(q) AS quantity_mean, stddev_samp(q) AS quantity_std,
  avg(u) AS usd_mean, stddev_samp(u) AS usd_std FROM d GROUP BY ALL"""


def compare_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baseline statistics beside the last month's means of daily totals."""
    return drift.compare_recent(_history(spark, base_dir))


COMPARE_PERIODS_SQL = f"""
WITH h AS {_VALID},
c AS (SELECT (max(Date) - INTERVAL 1 MONTH)::DATE AS cut FROM h),
cur AS (SELECT h.* FROM h, c WHERE h.Date > c.cut),
oth AS (SELECT h.* FROM h, c WHERE h.Date <= c.cut),
base AS (SELECT oth.* FROM oth, (SELECT (max(Date) - INTERVAL 3 MONTH)::DATE AS cut FROM oth) b WHERE oth.Date > b.cut),
bd AS (SELECT Competitor, models, Date, sum(Quantity) AS q, sum(Total_Dollar_Amount) AS u FROM base GROUP BY ALL),
cd AS (SELECT Competitor, models, Date, sum(Quantity) AS q, sum(Total_Dollar_Amount) AS u FROM cur GROUP BY ALL),
o AS (SELECT Competitor, models, avg(q) AS Quantity_mean_old, stddev_samp(q) AS Quantity_std_old,
        avg(u) AS Total_Dollar_Amount_mean_old, stddev_samp(u) AS Total_Dollar_Amount_std_old FROM bd GROUP BY ALL),
n AS (SELECT Competitor, models, avg(q) AS Quantity_mean_new, avg(u) AS Total_Dollar_Amount_mean_new
      FROM cd GROUP BY ALL)
SELECT o.Competitor, o.models, Quantity_mean_old, Quantity_std_old, Total_Dollar_Amount_mean_old,
  Total_Dollar_Amount_std_old, Quantity_mean_new, Total_Dollar_Amount_mean_new
FROM o JOIN n ON o.Competitor = n.Competitor AND o.models = n.models"""


def detect_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups whose last-month means left the baseline band, also written as the run's outlier file."""
    folder = new_run_dir(spark, "detect_drift")
    flagged = stored(drift.detect_drift(drift.compare_recent(_history(spark, base_dir))), f"{folder}/flagged")
    write_outliers(flagged, f"{folder}/outliers")
    return flagged


DETECT_DRIFT_SQL = f"""
SELECT * FROM ({COMPARE_PERIODS_SQL})
WHERE coalesce(Quantity_mean_new > Quantity_mean_old + Quantity_std_old
            OR Quantity_mean_new < Quantity_mean_old - Quantity_std_old, false)
   OR coalesce(Total_Dollar_Amount_mean_new > Total_Dollar_Amount_mean_old + Total_Dollar_Amount_std_old
            OR Total_Dollar_Amount_mean_new < Total_Dollar_Amount_mean_old - Total_Dollar_Amount_std_old, false)"""
