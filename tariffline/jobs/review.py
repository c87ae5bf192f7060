"""Review jobs beside the standard reports: quarantined parts, batch drift, type mix, importers and price bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tariffline import schemas
from tariffline.jobs.inputs import ISO_DATE_SQL, table, tables
from tariffline.operators import drift, parts
from tariffline.plans.enrich import enrich_shipments
from tariffline.plans.load import load_new_batch
from tariffline.sources.fx import read_fx_rates
from tariffline.sources.history import read_history_valid


def parts_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows the spare-part rules remove, with the first catalog rule that removes each.

    Lets analysts check whether a catalog pattern or price threshold removes
    real compressors.
    """
    h = table(spark, base_dir, "history")
    q = parts.quarantine_parts(h, table(spark, base_dir, "model_catalog"))
    return q.select("Competitor", "Detailed_Description", "Euros_Unit_Price", "rule_order", "parts_pattern",
                    "min_price")


PARTS_QUARANTINE_SQL = """
WITH rules AS (
  SELECT company, catalog_order, coalesce(parts_characters, '') AS p, coalesce(min_unit_price, 0) AS m
  FROM model_catalog WHERE coalesce(parts_characters, '') <> '' OR coalesce(min_unit_price, 0) <> 0),
hits AS (
  SELECT h.Competitor, h.Detailed_Description, h.Euros_Unit_Price, r.catalog_order AS rule_order,
         r.p AS parts_pattern, r.m::DOUBLE AS min_price,
         row_number() OVER (PARTITION BY h.rowid ORDER BY r.catalog_order) AS k
  FROM (SELECT *, row_number() OVER () AS rowid FROM history) h JOIN rules r ON r.company = h.Competitor
  WHERE coalesce(
      (r.p <> '' AND r.m <> 0 AND regexp_matches(coalesce(h.Detailed_Description, ''), r.p)
         AND h.Euros_Unit_Price < r.m)
      OR (r.p = '' AND r.m <> 0 AND h.Euros_Unit_Price <= r.m)
      OR (r.p <> '' AND r.m = 0 AND regexp_matches(coalesce(h.Detailed_Description, ''), r.p)), false))
SELECT Competitor, Detailed_Description, Euros_Unit_Price, rule_order, parts_pattern, min_price FROM hits WHERE k = 1"""


def batch_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scheduled run's drift check: the whole enriched new batch against the history's last three months.

    Rows newer than the history are loaded and enriched; groups present on
    both sides whose mean daily quantity or USD value lies outside the
    baseline mean plus or minus one standard deviation are returned.
    """
    t = tables(spark, base_dir, "workbook_files", "shipments", "history", "model_catalog", "fx_rates")
    loaded = load_new_batch(t["workbook_files"], t["shipments"], t["history"])
    batch = enrich_shipments(loaded.new_rows, t["model_catalog"], read_fx_rates(t["fx_rates"]))
    return drift.drift_between(batch, loaded.history).select(*schemas.DRIFT_FIELDS)


def monthly_type_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """EUR value, lines and share of the month's EUR value per compressor type, over all competitors."""
    h = read_history_valid(table(spark, base_dir, "history"))
    monthly = (h.groupBy(F.year("Date").cast("int").alias("Year"), F.month("Date").cast("int").alias("Month"),
                         "comp_types")
               .agg(F.sum("Total_Euro_Amount").cast("long").alias("eur_total"), F.count(F.lit(1)).alias("lines")))
    total = F.sum("eur_total").over(Window.partitionBy("Year", "Month"))
    return monthly.withColumn("share", F.when(total != 0, F.col("eur_total") / total))


MONTHLY_TYPE_MIX_SQL = f"""
WITH m AS (SELECT year(d)::INT AS Year, month(d)::INT AS Month, comp_types,
                  sum(Total_Euro_Amount)::BIGINT AS eur_total, count(*)::BIGINT AS lines
           FROM (SELECT *, {ISO_DATE_SQL} AS d FROM history) WHERE d IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN sum(eur_total) OVER (PARTITION BY Year, Month) <> 0
               THEN eur_total / sum(eur_total) OVER (PARTITION BY Year, Month) END AS share FROM m"""


def importer_concentration(spark: SparkSession, base_dir: str, top: int = 5) -> DataFrame:
    """Per year and competitor, its ``top`` importers by EUR value and their shares of its total.

    Shows which accounts carry a supplier's volume. Values are summed per
    (year, competitor, importer) first, so the ranking window runs over one
    row per importer, not over shipments; ties keep every importer at the
    cut-off rank.
    """
    h = read_history_valid(table(spark, base_dir, "history"))
    per_importer = (h.groupBy(F.year("Date").cast("int").alias("Year"), "Competitor", "Indian_Importer")
                    .agg(F.sum("Total_Euro_Amount").cast("long").alias("eur_total")))
    by_year = Window.partitionBy("Year", "Competitor")
    ranked = per_importer.select(
        "*", F.rank().over(by_year.orderBy(F.col("eur_total").desc_nulls_last())).alias("rank"),
        F.sum("eur_total").over(by_year).alias("_all"))
    return (ranked.where(F.col("rank") <= top)
            .select("Year", "Competitor", "rank", "Indian_Importer", "eur_total",
                    F.when(F.col("_all") != 0, F.col("eur_total") / F.col("_all")).alias("share")))


IMPORTER_CONCENTRATION_SQL = f"""
WITH p AS (SELECT year(d)::INT AS Year, Competitor, Indian_Importer, sum(Total_Euro_Amount)::BIGINT AS eur_total
           FROM (SELECT *, {ISO_DATE_SQL} AS d FROM history) WHERE d IS NOT NULL GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY Year, Competitor ORDER BY eur_total DESC NULLS LAST) AS rank,
             sum(eur_total) OVER (PARTITION BY Year, Competitor) AS total FROM p)
SELECT Year, Competitor, rank::INT AS rank, Indian_Importer, eur_total,
  CASE WHEN total <> 0 THEN eur_total / total END AS share FROM r WHERE rank <= 5"""


# Upper edges of the EUR unit-price bands: the price floor, then wider steps.
PRICE_BAND_EDGES = (0, 90, 500, 5000)


def unit_price_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per competitor, model and EUR unit-price band, with each band's share of the pair's lines.

    Bands are ``<=0``, ``0-90``, ``90-500``, ``500-5000`` and ``>5000`` (upper
    edges included) and ``unknown`` for a missing price, so the price floor
    and the catalog's price thresholds can be checked against the data.
    """
    h = table(spark, base_dir, "history")
    price = F.col("Euros_Unit_Price")
    band = F.when(price.isNull(), F.lit("unknown")).when(price <= PRICE_BAND_EDGES[0], F.lit("<=0"))
    for lo, hi in zip(PRICE_BAND_EDGES, PRICE_BAND_EDGES[1:]):
        band = band.when(price <= hi, F.lit(f"{lo}-{hi}"))
    band = band.otherwise(F.lit(f">{PRICE_BAND_EDGES[-1]}"))
    counted = h.groupBy("Competitor", "models", band.alias("band")).agg(F.count(F.lit(1)).alias("lines"))
    total = F.sum("lines").over(Window.partitionBy("Competitor", "models"))
    return counted.withColumn("share", F.col("lines") / total)


UNIT_PRICE_BANDS_SQL = """
WITH b AS (SELECT Competitor, models, CASE WHEN Euros_Unit_Price IS NULL THEN 'unknown'
    WHEN Euros_Unit_Price <= 0 THEN '<=0' WHEN Euros_Unit_Price <= 90 THEN '0-90'
    WHEN Euros_Unit_Price <= 500 THEN '90-500' WHEN Euros_Unit_Price <= 5000 THEN '500-5000' ELSE '>5000' END AS band
  FROM history)
SELECT Competitor, models, band, count(*)::BIGINT AS lines,
  count(*) / sum(count(*)) OVER (PARTITION BY Competitor, models) AS share
FROM b GROUP BY Competitor, models, band"""
