"""Jobs for the row rules of the load and the enrichment, one rule at a time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffline import rules
from tariffline.functions.dates import parse_shipment_date
from tariffline.functions.text import competitor, join_spaces, keyword_type, rewrite_codes, upper_or_empty
from tariffline.functions.types import overridden_type
from tariffline.jobs.inputs import CAR_MAKER_SQL, COMPETITOR_SQL, SHIP_DATE_SQL, table
from tariffline.operators import filters, parts
from tariffline.operators.incremental import add_year_month as add_year_month_op
from tariffline.plans.enrich import floats_to_ints as floats_to_ints_op
from tariffline.session import new_run_dir


def classify_competitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attribute each shipment to a competitor by the first rule whose alias is in the exporter name."""
    s = table(spark, base_dir, "shipments")
    return s.select("source_file", "Foreign_Exporter", competitor(F.col("Foreign_Exporter")).alias("Competitor"))


CLASSIFY_COMPETITOR_SQL = f"""
SELECT source_file, Foreign_Exporter, {COMPETITOR_SQL} AS Competitor FROM shipments"""


def classify_keyword_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """The compressor type named by keyword in the description (RECIP, SCROLL, SCREW, ROTARY)."""
    s = table(spark, base_dir, "shipments")
    return s.select("source_file", "Detailed_Description",
                    keyword_type(F.col("Detailed_Description")).alias("keyword_type"))


CLASSIFY_KEYWORD_TYPE_SQL = """
SELECT source_file, Detailed_Description,
  CASE WHEN contains(upper(coalesce(Detailed_Description, '')), 'RECIP') THEN 'Recip'
       WHEN contains(upper(coalesce(Detailed_Description, '')), 'SCROLL') THEN 'Scroll'
       WHEN contains(upper(coalesce(Detailed_Description, '')), 'SCREW') THEN 'Screw'
       WHEN contains(upper(coalesce(Detailed_Description, '')), 'ROTARY') THEN 'Rotary'
       ELSE '' END AS keyword_type
FROM shipments"""


def _with_competitor(spark, base_dir):
    s = table(spark, base_dir, "shipments")
    return s.withColumn("Competitor", competitor(F.col("Foreign_Exporter")))


def rewrite_bock_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bock shipments with part numbers in the description rewritten to model family codes."""
    s = _with_competitor(spark, base_dir).where(F.col("Competitor") == rules.BOCK)
    return s.select("source_file", "Detailed_Description",
                    rewrite_codes(upper_or_empty(F.col("Detailed_Description"))).alias("rewritten"))


REWRITE_BOCK_CODES_SQL = f"""
SELECT source_file, Detailed_Description,
  replace(replace(replace(replace(replace(replace(replace(replace(
    upper(coalesce(Detailed_Description, '')),
    '14057', ' FEX '), '14056', ' FKX '), '20250', ' FKX '), '20071', ' FKX '),
    '11712', ' F16 '), '11702', ' F16 '), '11700', ' F16 '), '144', ' HG ') AS rewritten
FROM shipments WHERE ({COMPETITOR_SQL}) = 'Bock'"""


def join_bitzer_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """BITZER descriptions upper-cased with spaces turned into underscores."""
    s = _with_competitor(spark, base_dir).where(F.col("Competitor") == rules.BITZER)
    return s.select("source_file", "Detailed_Description",
                    join_spaces(upper_or_empty(F.col("Detailed_Description"))).alias("joined"))


JOIN_BITZER_TOKENS_SQL = f"""
SELECT source_file, Detailed_Description,
  replace(upper(coalesce(Detailed_Description, '')), ' ', '_') AS joined
FROM shipments WHERE ({COMPETITOR_SQL}) = 'BITZER'"""


def keep_catalog_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shipments whose competitor is a catalog company; Other and catalog-less competitors go."""
    s = _with_competitor(spark, base_dir)
    kept = filters.keep_catalog_companies(s, table(spark, base_dir, "model_catalog"))
    return kept.select("source_file", "Foreign_Exporter", "Competitor")


KEEP_CATALOG_COMPANIES_SQL = f"""
SELECT * FROM (SELECT source_file, Foreign_Exporter, {COMPETITOR_SQL} AS Competitor FROM shipments)
WHERE Competitor IN (SELECT company FROM model_catalog)"""


def exclude_car_makers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shipments without car-maker exporters (case-insensitive substrings, no word boundary)."""
    s = table(spark, base_dir, "shipments")
    return filters.exclude_car_makers(s).select("source_file", "Foreign_Exporter")


EXCLUDE_CAR_MAKERS_SQL = f"""
SELECT source_file, Foreign_Exporter FROM shipments WHERE NOT {CAR_MAKER_SQL}"""


def drop_nonpositive_quantity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shipment lines without zero or negative quantities; missing quantities stay."""
    s = table(spark, base_dir, "shipments")
    return filters.drop_nonpositive_quantity(s).select("source_file", "Quantity_Units", "Quantity")


DROP_NONPOSITIVE_QUANTITY_SQL = """
SELECT source_file, Quantity_Units, Quantity FROM shipments WHERE Quantity IS NULL OR Quantity > 0"""


def add_year_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year and month of each shipment's parsed date, the partitioning of history and report."""
    s = table(spark, base_dir, "shipments").withColumn("Date", parse_shipment_date("Date"))
    return add_year_month_op(s).select("source_file", "Date", "Year", "Month")


ADD_YEAR_MONTH_SQL = f"""
SELECT source_file, d AS Date, year(d)::INT AS Year, month(d)::INT AS Month
FROM (SELECT source_file, {SHIP_DATE_SQL} AS d FROM shipments)"""


def exclude_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows that survive the catalog's spare-part rules; the dropped rows are quarantined.

    The flagged rows are written once, partitioned by the flag, to a new
    folder under the checkpoint root; the kept partition is read back.
    """
    h = table(spark, base_dir, "history")
    flagged = parts.flag_parts(h, table(spark, base_dir, "model_catalog"))
    out = new_run_dir(spark, "exclude_parts")
    rows = flagged.select("Competitor", "Detailed_Description", "Euros_Unit_Price",
                          F.when(F.col("_is_part"), "quarantine").otherwise("kept").alias("outcome"))
    rows.write.partitionBy("outcome").parquet(out)
    return (spark.read.schema(rows.schema).parquet(out)
            .where(F.col("outcome") == "kept").drop("outcome"))


EXCLUDE_PARTS_SQL = """
WITH rules AS (
  SELECT company, coalesce(parts_characters, '') AS p, coalesce(min_unit_price, 0) AS m FROM model_catalog)
SELECT h.Competitor, h.Detailed_Description, h.Euros_Unit_Price FROM history h
WHERE h.Competitor IN (SELECT company FROM model_catalog)
  AND NOT EXISTS (
    SELECT 1 FROM rules r WHERE r.company = h.Competitor AND coalesce(
      (r.p <> '' AND r.m <> 0 AND regexp_matches(coalesce(h.Detailed_Description, ''), r.p)
         AND h.Euros_Unit_Price < r.m)
      OR (r.p = '' AND r.m <> 0 AND h.Euros_Unit_Price <= r.m)
      OR (r.p <> '' AND r.m = 0 AND regexp_matches(coalesce(h.Detailed_Description, ''), r.p)), false))"""


def drop_low_unit_price(spark: SparkSession, base_dir: str,
                        exempt_units: Sequence[str] = rules.PRICE_FLOOR_EXEMPT_UNITS) -> DataFrame:
    """History lines above the EUR unit-price floor, or in an exempt unit."""
    h = table(spark, base_dir, "history")
    return filters.drop_low_unit_price(h, exempt_units=exempt_units).select(
        "Competitor", "Quantity_Units", "Euros_Unit_Price")


DROP_LOW_UNIT_PRICE_SQL = """
SELECT Competitor, Quantity_Units, Euros_Unit_Price FROM history
WHERE Euros_Unit_Price IS NULL OR Euros_Unit_Price > 90 OR coalesce(Quantity_Units = 'KGS', false)"""


def override_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """History with Danfoss reciprocating and Bock screw types marked unknown."""
    h = table(spark, base_dir, "history")
    return h.select("Competitor", "models",
                    overridden_type(F.col("Competitor"), F.col("comp_types")).alias("comp_types"))


OVERRIDE_TYPES_SQL = """
SELECT Competitor, models,
  CASE WHEN (Competitor = 'Danfoss' AND comp_types = 'Recip') OR (Competitor = 'Bock' AND comp_types = 'Screw')
       THEN 'Unknown Type' ELSE comp_types END AS comp_types
FROM history"""


def floats_to_ints(spark: SparkSession, base_dir: str) -> DataFrame:
    """History with every floating-point column made an integer (missing as 0, truncated)."""
    h = floats_to_ints_op(table(spark, base_dir, "history"))
    return h.select("Competitor", "Quantity", "Trans_Amount_Foreign_Currency", "Trans_Unit_Price_Foreign_Currency")


FLOATS_TO_INTS_SQL = """
SELECT Competitor,
  trunc(CASE WHEN Quantity IS NULL OR isnan(Quantity) THEN 0 ELSE Quantity END)::BIGINT AS Quantity,
  trunc(CASE WHEN Trans_Amount_Foreign_Currency IS NULL OR isnan(Trans_Amount_Foreign_Currency) THEN 0
        ELSE Trans_Amount_Foreign_Currency END)::BIGINT AS Trans_Amount_Foreign_Currency,
  trunc(CASE WHEN Trans_Unit_Price_Foreign_Currency IS NULL OR isnan(Trans_Unit_Price_Foreign_Currency) THEN 0
        ELSE Trans_Unit_Price_Foreign_Currency END)::BIGINT AS Trans_Unit_Price_Foreign_Currency
FROM history"""

