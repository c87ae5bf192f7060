"""Drift check: compare recent daily totals per competitor and model with a baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffline.functions.dates import months_before
from tariffline.operators.incremental import latest_date, trailing_months

KEYS = ("Competitor", "models")


def daily_totals(df: DataFrame) -> DataFrame:
    """Quantity and USD sums per competitor, model and day (days with rows only)."""
    keys = [*KEYS, "Date"]
    return (df.dropna(subset=keys).groupBy(*keys)
            .agg(F.sum("Quantity").alias("quantity_sum"), F.sum("Total_Dollar_Amount").alias("usd_sum")))


def period_stats(daily: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of daily sums per competitor and model."""
    return daily.groupBy(*KEYS).agg(
        F.avg("quantity_sum").alias("quantity_mean"), F.stddev_samp("quantity_sum").alias("quantity_std"),
        F.avg("usd_sum").alias("usd_mean"), F.stddev_samp("usd_sum").alias("usd_std"))


def split_periods(history: DataFrame, current_months: int = 1, baseline_months: int = 3
                  ) -> tuple[DataFrame, DataFrame]:
    """(baseline, current) windows of one typed history.

    Current: rows after ``M - current_months`` (``M`` the latest date).
    Baseline: the other rows after ``B - baseline_months``, ``B`` their latest date.
    """
    cut = months_before(latest_date(history), current_months)
    current = history.where(F.col("Date") > cut)
    others = history.where(F.col("Date") <= cut)
    baseline = others.where(F.col("Date") > months_before(latest_date(others), baseline_months))
    return baseline, current


def _side_statistics(labelled: DataFrame) -> DataFrame:
    """Baseline statistics and current means from rows labelled by ``_current``.

    Daily sums are taken per group, day and side; one grouped aggregation
    then gives both sides, keeping groups seen on both.
    """
    daily = (labelled.dropna(subset=[*KEYS, "Date"]).groupBy(*KEYS, "Date", "_current")
             .agg(F.sum("Quantity").alias("q"), F.sum("Total_Dollar_Amount").alias("u")))
    old_q, old_u = (F.when(~F.col("_current"), F.col(c)) for c in ("q", "u"))
    new_q, new_u = (F.when(F.col("_current"), F.col(c)) for c in ("q", "u"))
    stats = daily.groupBy(*KEYS).agg(
        F.avg(old_q).alias("Quantity_mean_old"), F.stddev_samp(old_q).alias("Quantity_std_old"),
        F.avg(old_u).alias("Total_Dollar_Amount_mean_old"), F.stddev_samp(old_u).alias("Total_Dollar_Amount_std_old"),
        F.avg(new_q).alias("Quantity_mean_new"), F.avg(new_u).alias("Total_Dollar_Amount_mean_new"),
        F.count_if(~F.col("_current")).alias("_old_days"), F.count_if(F.col("_current")).alias("_new_days"))
    return stats.where((F.col("_old_days") > 0) & (F.col("_new_days") > 0)).drop("_old_days", "_new_days")


_MEASURES = (*KEYS, "Date", "Quantity", "Total_Dollar_Amount")


def compare_periods(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Baseline statistics beside current means, for groups present on both sides.

    The two inputs are stacked with a side label, so both sides are
    aggregated together: two shuffles and no join.
    """
    labelled = (baseline.select(*_MEASURES, F.lit(False).alias("_current"))
                .unionByName(current.select(*_MEASURES, F.lit(True).alias("_current"))))
    return _side_statistics(labelled)


def compare_recent(history: DataFrame, current_months: int = 1, baseline_months: int = 3) -> DataFrame:
    """``compare_periods`` of the two windows of ``split_periods``, in one pass over the history.

    Rows after the baseline start are read once and labelled current when
    they fall in the last ``current_months`` months.
    """
    cut = months_before(latest_date(history), current_months)
    older = history.where(F.col("Date") <= cut)
    start = months_before(latest_date(older), baseline_months)
    rows = history.where(F.col("Date") > start).select(*_MEASURES, (F.col("Date") > cut).alias("_current"))
    return _side_statistics(rows)


def _outside(new, mean, std):
    return F.coalesce((new > mean + std) | (new < mean - std), F.lit(False))


def detect_drift(compared: DataFrame, k: float = 1.0) -> DataFrame:
    """Groups whose current mean lies strictly outside mean ± k·std for quantity or USD.

    A null deviation (one baseline day) never flags; a zero deviation flags any change.
    """
    q = _outside(F.col("Quantity_mean_new"), F.col("Quantity_mean_old"), k * F.col("Quantity_std_old"))
    u = _outside(F.col("Total_Dollar_Amount_mean_new"), F.col("Total_Dollar_Amount_mean_old"),
                 k * F.col("Total_Dollar_Amount_std_old"))
    return compared.where(q | u)


def drift_between(new_batch: DataFrame, history: DataFrame, months: int = 3, k: float = 1.0) -> DataFrame:
    """The run-time check: the whole new batch against the history's last ``months`` months.

    An empty history is replaced by the new batch itself; the choice is a
    scalar condition inside the plan, so nothing runs before the check does.
    """
    history_empty = history.select(F.count(F.lit(1))).scalar() == 0
    basis = (history.select(*_MEASURES)
             .unionByName(new_batch.select(*_MEASURES).where(history_empty)))
    baseline = trailing_months(basis, months)
    return detect_drift(compare_periods(baseline, new_batch), k)
