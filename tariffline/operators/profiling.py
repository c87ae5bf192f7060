"""Quality and market reports over shipments and the enriched history."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tariffline import rules
from tariffline.functions.text import contains_any


def _share(n: Column, total: Column) -> Column:
    return F.when(total != 0, n / total)


def value_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Counts and shares of each non-null value of each column, in one scan and one shuffle.

    Each row contributes one (column, value) pair per column; the counts are
    combined map-side, and the per-column totals are taken over the small
    aggregated result.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))
    counted = (df.select(pairs.alias("p")).select("p.*").where(F.col("value").isNotNull())
               .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    total = F.sum("n").over(Window.partitionBy("column_name"))
    return counted.withColumn("share", F.col("n") / total)


def shares_of(df: DataFrame, column: str) -> DataFrame:
    """Count and share of each value of one column (null as a value), shares adding to 1."""
    counted = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    total = df.select(F.count(F.lit(1))).scalar()
    return counted.withColumn("share", F.col("n") / total)


def distinct_values(sources: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Distinct values per named source: ``(source, frame, column)`` triples."""
    out = None
    for name, frame, col in sources:
        part = frame.select(F.lit(name).alias("source"), F.col(col).cast("string").alias("value")).distinct()
        out = part if out is None else out.unionByName(part)
    return out


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: its DDL type name and the number of non-null values (NaN counts as null)."""
    aggs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.nanvl(c, F.lit(None).cast(f.dataType))
        aggs.append(F.count(c).alias(f.name))
    counts = df.agg(*aggs)
    types = F.create_map(*[x for f in df.schema.fields for x in (F.lit(f.name), F.lit(f.dataType.simpleString()))])
    long = counts.unpivot([], df.columns, "column_name", "non_null")
    return long.select("column_name", types[F.col("column_name")].alias("data_type"),
                       F.col("non_null").cast("long").alias("non_null"))


def slice_counts(df: DataFrame, slices: Sequence[tuple[str, Column]]) -> DataFrame:
    """Rows matching each named predicate, counted in one pass."""
    counts = df.agg(*[F.count_if(F.coalesce(pred, F.lit(False))).alias(name) for name, pred in slices])
    return counts.unpivot([], [name for name, _ in slices], "slice", "n")


def quantity_stats_by_unit(df: DataFrame, unit: str = "SET") -> DataFrame:
    """Count, mean and sample deviation of quantity for one unit and for all other lines."""
    group = F.when(F.col("Quantity_Units").eqNullSafe(unit), F.lit(unit)).otherwise(F.lit("other"))
    return df.groupBy(group.alias("unit_group")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("Quantity").alias("mean"), F.stddev_samp("Quantity").alias("std"))


def quantity_density(df: DataFrame, below: float = 5000, grid: int = 200, col: str = "Quantity") -> DataFrame:
    """Gaussian kernel density of ``col`` under ``below`` on an evenly spaced grid.

    Bandwidth follows Scott's rule ``h = s * n^(-1/5)`` and the grid reaches
    three bandwidths past the data. Values are first counted per distinct
    value; each distinct value then adds its weighted kernel to the grid
    points, summed with a partial aggregation (the grid size is fixed, so the
    work is linear in the number of distinct values).
    """
    sample = df.where(F.col(col) < below).select(F.col(col).cast("double").alias("q"))
    stats = sample.agg(F.count("q").alias("n"), F.stddev_samp("q").alias("s"),
                       F.min("q").alias("lo"), F.max("q").alias("hi")).first()
    n, s, lo, hi = stats["n"], stats["s"], stats["lo"], stats["hi"]
    spark = df.sparkSession
    if not n or s is None or s == 0:
        return spark.createDataFrame([], "point int, x double, density double")
    h = s * n ** (-1 / 5)
    start, stop = lo - 3 * h, hi + 3 * h
    step = (stop - start) / (grid - 1)
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    counts = sample.groupBy("q").agg(F.count(F.lit(1)).alias("c"))
    points = F.sequence(F.lit(0), F.lit(grid - 1))
    contrib = counts.select(F.posexplode(F.transform(
        points, lambda i: F.col("c") * F.exp(-F.pow(F.lit(start) + i * F.lit(step) - F.col("q"), 2)
                                             / F.lit(2 * h * h)))).alias("point", "k"))
    dens = contrib.groupBy("point").agg(F.sum("k").alias("k"))
    return dens.select(F.col("point").cast("int").alias("point"),
                       (F.lit(start) + F.col("point") * F.lit(step)).alias("x"),
                       (F.col("k") * F.lit(norm)).alias("density"))


def major_exporter_share(df: DataFrame, names: Sequence[str] = rules.MAJOR_EXPORTER_NAMES,
                         hs_codes: Sequence[int] = rules.MAJOR_EXPORTER_HS_CODES) -> DataFrame:
    """Share of lines whose exporter names a major manufacturer, overall and per tariff code."""
    exporter = F.upper(F.col("Foreign_Exporter"))
    matched = F.coalesce(contains_any(exporter, [n.upper() for n in names]), F.lit(False))
    hs = F.col("HS_Code")
    scopes = F.array_compact(F.array(F.lit("all"), F.when(hs.isin(list(hs_codes)), hs.cast("string"))))
    counted = (df.select(F.explode(scopes).alias("scope"), matched.alias("matched"))
               .groupBy("scope", "matched").agg(F.count(F.lit(1)).alias("n")))
    return counted.select("scope", "matched",
                          (F.col("n") / F.sum("n").over(Window.partitionBy("scope"))).alias("share"))


def unidentified_by_hs_code(df: DataFrame, codes: Sequence[int] = rules.MAIN_HS_CODES) -> DataFrame:
    """Per tariff code, the lines attributed to no competitor (0 when none)."""
    other = F.col("Competitor") == rules.OTHER_COMPETITOR
    counts = df.agg(*[F.count_if(other & (F.col("HS_Code") == c)).alias(str(c)) for c in codes])
    return (counts.unpivot([], [str(c) for c in codes], "code", "n")
            .select(F.col("code").cast("long").alias("HS_Code"), F.col("n").cast("long").alias("n")))


def unknown_model_rate(df: DataFrame) -> DataFrame:
    """Percent of each known competitor's lines without a recognised model."""
    known = df.where(F.col("Competitor") != rules.OTHER_COMPETITOR)
    return known.groupBy("Competitor").agg(
        (100.0 * F.count_if(F.col("models") == rules.UNKNOWN_MODEL) / F.count(F.lit(1))).alias("percent"))


def unknown_type_rate(df: DataFrame) -> DataFrame:
    """Fraction of each known competitor's lines without a type; null when there are none."""
    known = df.where(F.col("Competitor") != rules.OTHER_COMPETITOR)
    rate = F.nullif(F.count_if(F.col("comp_types") == rules.UNKNOWN_TYPE), F.lit(0)) / F.count(F.lit(1))
    return known.groupBy("Competitor").agg(rate.alias("rate")).orderBy(F.col("rate").desc_nulls_last())


def product_line_counts(df: DataFrame, company: str = "Danfoss",
                        codes: Sequence[str] = rules.DANFOSS_CENTRIFUGAL_CODES) -> DataFrame:
    """Counts and shares of identical whole rows among one company's product-line rows.

    Rows with a missing value are skipped. The share's denominator is a scalar
    subquery over the kept rows.
    """
    cols = df.columns
    kept = (df.where((F.col("Competitor") == company) & contains_any(F.col("models"), codes))
            .dropna(how="any"))
    total = kept.select(F.count(F.lit(1))).scalar()
    counted = kept.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return counted.withColumn("share", F.col("n") / total)


def competitor_year_share(df: DataFrame) -> DataFrame:
    """Each competitor's EUR total per year of the date, and its share of the year's total."""
    yearly = (df.groupBy(F.year("Date").cast("int").alias("Year"), "Competitor")
              .agg(F.sum("Total_Euro_Amount").cast("long").alias("eur_total")))
    total = F.sum("eur_total").over(Window.partitionBy("Year"))
    return yearly.withColumn("share", _share(F.col("eur_total"), total))


def beside_previous_year(history: DataFrame, *columns: Column | str) -> DataFrame:
    """(columns, Year, now, before): each row's EUR value in its own year and as the previous value of the next.

    For the latest year only days up to the latest date's month and day count as
    previous. The first year has nothing to compare with and is left out.
    """
    bounds = history.select(F.struct(F.min("Date").alias("first"), F.max("Date").alias("last")).alias("b")).scalar()
    year, last = F.year("Date"), bounds["last"]
    day = lambda d: F.month(d) * 100 + F.day(d)
    compared = (year + 1 < F.year(last)) | ((year + 1 == F.year(last)) & (day(F.col("Date")) <= day(last)))
    entry = lambda y, now, before: F.struct(y.cast("int").alias("Year"), now.alias("now"), before.alias("before"))
    eur, none = F.col("Total_Euro_Amount"), F.lit(0).cast("long")
    entries = F.array(entry(year, eur, none), F.when(compared, entry(year + 1, none, eur)))
    return (history.select(*columns, F.explode(entries).alias("_e")).select("*", "_e.*").drop("_e")
            .where(F.col("Year") > F.year(bounds["first"])))


def year_over_year(history: DataFrame) -> DataFrame:
    """EUR value per year, competitor and type beside that of the year before."""
    total, previous = F.col("eur_total"), F.col("eur_previous")
    return (beside_previous_year(history, "Competitor", "comp_types").groupBy("Year", "Competitor", "comp_types")
            .agg(F.sum("now").alias("eur_total"), F.sum("before").alias("eur_previous"))
            .withColumn("change_eur", total - previous)
            .withColumn("growth", F.when(previous != 0, F.col("change_eur") / previous)))
