"""Repair of weight-measured quantities by group medians."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffline import rules

GROUP = ("Competitor", "comp_types")


def _null_safe_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> list:
    return [left[k].eqNullSafe(right[f"_k{i}"]) for i, k in enumerate(keys)]


def _renamed_keys(df: DataFrame, keys: Sequence[str], keep: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], *keep)


def exact_group_medians(df: DataFrame, group: Sequence[str] = GROUP, value: str = "Quantity",
                        buckets: int = 256) -> DataFrame:
    """Exact median of ``value`` per group, repeats counted; nulls are ignored.

    No task ever holds a whole group: rows are reduced to (group, value,
    count) map-side; approximate quantiles of each group's rows (bounded
    memory per group) cut its values into ``buckets`` ranges; bucket counts
    give the one or two ranges holding the middle ranks, and only the values
    of those ranges are ranked exactly. An even count averages the two
    middle values.
    """
    g = list(group)
    vals = df.where(F.col(value).isNotNull()).select(*g, F.col(value).cast("double").alias("_v"))
    counts = vals.groupBy(*g, "_v").agg(F.count(F.lit(1)).alias("_c"))
    cuts = [i / buckets for i in range(1, buckets)]
    # one row per group: its bucket bounds and row count
    bounds = vals.groupBy(*g).agg(F.percentile_approx("_v", cuts, 10_000).alias("_bounds"),
                                  F.count(F.lit(1)).alias("_n"))
    bounds = F.broadcast(_renamed_keys(bounds, g, ["_bounds", "_n"]))
    bucket = F.size(F.filter("_bounds", lambda x: x < F.col("_v")))
    keyed = (counts.join(bounds, _null_safe_keys(counts, bounds, g), "inner")
             .select(*g, "_v", "_c", "_n", bucket.alias("_b")))
    per_bucket = keyed.groupBy(*g, "_b").agg(F.sum("_c").alias("_bc"), F.first("_n").alias("_n"))
    before = F.coalesce(F.sum("_bc").over(Window.partitionBy(*g).orderBy("_b").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    lo_rank, hi_rank = F.floor((F.col("_n") + 1) / 2), F.ceil((F.col("_n") + 1) / 2)
    holds = lambda r: (F.col("_before") < r) & (F.col("_before") + F.col("_bc") >= r)
    targets = (per_bucket.withColumn("_before", before).where(holds(lo_rank) | holds(hi_rank))
               .select(*g, "_b", "_before", "_n"))
    targets = F.broadcast(_renamed_keys(targets, g + ["_b"], ["_before", "_n"]))
    inside = keyed.drop("_n").join(targets, _null_safe_keys(keyed, targets, g + ["_b"]), "inner")
    inside = inside.select(*g, "_b", "_v", "_c", "_before", "_n")
    running = F.sum("_c").over(Window.partitionBy(*g, "_b").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    ranked = inside.withColumn("_upto", F.col("_before") + running)
    covers = lambda r: (F.col("_upto") - F.col("_c") < r) & (F.col("_upto") >= r)
    picked = ranked.select(*g, F.when(covers(lo_rank), F.col("_v")).alias("_lo"),
                           F.when(covers(hi_rank), F.col("_v")).alias("_hi"))
    return picked.groupBy(*g).agg(((F.max("_lo") + F.max("_hi")) / 2).alias("_median"))


def approx_group_medians(df: DataFrame, group: Sequence[str] = GROUP, value: str = "Quantity",
                         accuracy: int = 10_000) -> DataFrame:
    """Approximate median per group with bounded memory per group.

    ``percentile_approx`` returns an actual value whose rank is within
    ``n / accuracy`` of the median rank; the default keeps that under 0.01 n.
    """
    return (df.where(F.col(value).isNotNull()).groupBy(*group)
            .agg(F.percentile_approx(F.col(value).cast("double"), 0.5, accuracy).alias("_median")))


def impute_weight_quantities(df: DataFrame, units: Sequence[str] = rules.WEIGHT_UNITS,
                             approximate: bool = False, accuracy: int = 10_000,
                             group: Sequence[str] = GROUP) -> DataFrame:
    """Weight rows take the median quantity of weight rows of their competitor and type.

    Quantity becomes double, since a median of an even count can end in .5.
    Other rows and columns are unchanged. The medians have one row per
    (competitor, type): competitors come from a fixed rule list and types from
    the catalog, so the table is small by construction and joins back to the
    rows by broadcast without being counted first. The median branch
    re-reads the input restricted to weight rows instead of materialising
    the whole batch.
    """
    is_weight = F.coalesce(F.col("Quantity_Units").isin(list(units)), F.lit(False))
    # The plain IN reaches the Parquet scan, so the median branch reads weight rows only.
    weights = df.where(F.col("Quantity_Units").isin(list(units)))
    medians = (approx_group_medians(weights, group, accuracy=accuracy) if approximate
               else exact_group_medians(weights, group))
    keys = [F.col(k).alias(f"_k{i}") for i, k in enumerate(group)]
    med = F.broadcast(medians.select(*keys, "_median"))
    cond = [df[k].eqNullSafe(med[f"_k{i}"]) for i, k in enumerate(group)]
    joined = df.join(med, cond, "left")
    out = joined.withColumn("Quantity", F.when(is_weight, F.col("_median"))
                            .otherwise(F.col("Quantity").cast("double")))
    return out.drop("_median", *[f"_k{i}" for i in range(len(group))])
