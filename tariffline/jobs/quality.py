"""Quality-review and market reports over the shipments and the enriched history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffline import rules, schemas
from tariffline.functions.text import competitor
from tariffline.jobs.inputs import CAR_MAKER_SQL, COMPETITOR_SQL, ISO_DATE_SQL, table, tables
from tariffline.operators import filters, profiling
from tariffline.plans.account import account_for_lines as account
from tariffline.session import new_run_dir
from tariffline.sources.history import read_history_valid


def bitzer_model_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each recognised model among BITZER history rows."""
    h = table(spark, base_dir, "history").where(F.col("Competitor") == rules.BITZER)
    return profiling.shares_of(h, "models")


BITZER_MODEL_SHARES_SQL = """
SELECT models, count(*)::BIGINT AS n, count(*) / sum(count(*)) OVER () AS share
FROM history WHERE Competitor = 'BITZER' GROUP BY models"""


def distinct_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct catalog companies and families, history competitors and types."""
    cat, h = table(spark, base_dir, "model_catalog"), table(spark, base_dir, "history")
    return profiling.distinct_values([("catalog_company", cat, "company"), ("catalog_family", cat, "model_family"),
                                      ("competitor", h, "Competitor"), ("comp_type", h, "comp_types")])


DISTINCT_VALUES_SQL = """
SELECT DISTINCT 'catalog_company' AS source, company AS value FROM model_catalog
UNION SELECT DISTINCT 'catalog_family', model_family FROM model_catalog
UNION SELECT DISTINCT 'competitor', Competitor FROM history
UNION SELECT DISTINCT 'comp_type', comp_types FROM history"""


def duplicate_lines_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customs lines occurring more than once, within a workbook or across overlapping extracts.

    Groups are whole 17-field rows; the count and the distinct-file count are
    both combined map-side before the shuffle, so a heavily repeated line
    does not load one task.
    """
    s = table(spark, base_dir, "shipments")
    grouped = s.groupBy(*schemas.SHIPMENT_FIELDS).agg(
        F.count(F.lit(1)).alias("copies"), F.countDistinct("source_file").alias("files"))
    return grouped.where(F.col("copies") > 1).select(
        "Date", "Foreign_Exporter", "Detailed_Description", "Total_Dollar_Amount", "copies", "files")


DUPLICATE_LINES_REPORT_SQL = f"""
SELECT Date, Foreign_Exporter, Detailed_Description, Total_Dollar_Amount, copies, files FROM (
  SELECT {', '.join(schemas.SHIPMENT_FIELDS)}, count(*)::BIGINT AS copies, count(DISTINCT source_file)::BIGINT AS files
  FROM shipments GROUP BY ALL) WHERE copies > 1"""


def _cleaned_shipments(spark, base_dir):
    s = filters.exclude_car_makers(table(spark, base_dir, "shipments"))
    return s


def major_exporter_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of lines naming a major manufacturer, overall and for two tariff codes."""
    return profiling.major_exporter_share(_cleaned_shipments(spark, base_dir))


MAJOR_EXPORTER_SHARE_SQL = f"""
WITH s AS (SELECT HS_Code, coalesce(regexp_matches(upper(Foreign_Exporter),
  'BOCK|DANFOSS|MAYEKAWA|DORIN|FUJIAN|SRM|COMER|FU SHENG|DAIKIN|J&E|J & E|GEA|FRASCOLD|HANBELL|SNOWMAN|EMERSON|COPELAND|BITZER|SIAM|INVOTECH'),
  false) AS matched FROM shipments WHERE NOT {CAR_MAKER_SQL}),
sc AS (SELECT 'all' AS scope, matched FROM s
       UNION ALL SELECT HS_Code::VARCHAR, matched FROM s WHERE HS_Code IN (84143000, 84148011))
SELECT scope, matched, count(*) / sum(count(*)) OVER (PARTITION BY scope) AS share FROM sc GROUP BY scope, matched"""


def unidentified_by_hs_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines attributed to no competitor, per main tariff code, before unknown competitors go."""
    s = filters.drop_nonpositive_quantity(_cleaned_shipments(spark, base_dir))
    return profiling.unidentified_by_hs_code(s.withColumn("Competitor", competitor(F.col("Foreign_Exporter"))))


UNIDENTIFIED_BY_HS_CODE_SQL = f"""
WITH codes(HS_Code) AS (VALUES (84143000::BIGINT), (84148011::BIGINT), (84148019::BIGINT)),
s AS (SELECT HS_Code FROM shipments WHERE NOT {CAR_MAKER_SQL} AND (Quantity IS NULL OR Quantity > 0)
      AND ({COMPETITOR_SQL}) = 'Other')
SELECT c.HS_Code, count(s.HS_Code)::BIGINT AS n FROM codes c LEFT JOIN s ON c.HS_Code = s.HS_Code GROUP BY c.HS_Code"""


def unknown_model_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent of each known competitor's lines without a recognised model."""
    return profiling.unknown_model_rate(table(spark, base_dir, "history"))


UNKNOWN_MODEL_RATE_SQL = """
SELECT Competitor, 100.0 * count(*) FILTER (WHERE models = 'Unknown_Model') / count(*) AS percent
FROM history WHERE Competitor <> 'Other' GROUP BY Competitor"""


def unknown_type_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraction of each known competitor's lines without a type, highest first."""
    return profiling.unknown_type_rate(table(spark, base_dir, "history"))


UNKNOWN_TYPE_RATE_SQL = """
SELECT Competitor, nullif(count(*) FILTER (WHERE comp_types = 'Unknown Type'), 0) / count(*) AS rate
FROM history WHERE Competitor <> 'Other' GROUP BY Competitor"""


def unmatched_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Siam descriptions containing none of the expected Siam model codes."""
    return filters.unmatched_descriptions(table(spark, base_dir, "history")).select("Detailed_Description")


UNMATCHED_DESCRIPTIONS_SQL = """
SELECT Detailed_Description FROM history
WHERE Competitor = 'Siam' AND NOT coalesce(regexp_matches(Detailed_Description, 'ANB|AN6|RE|LNB|SNB|TNB'), false)"""


def unexpected_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows whose compressor type is none of the seven expected labels."""
    return filters.unexpected_types(table(spark, base_dir, "history")).select("Competitor", "models", "comp_types")


UNEXPECTED_TYPES_SQL = """
SELECT Competitor, models, comp_types FROM history
WHERE NOT coalesce(comp_types IN ('Unknown Type', 'Recip', 'Screw', 'Scroll', 'Open-type', 'Centrifugal', 'Rotary'),
                   false)"""


def slice_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of the standard analyst slices of the history."""
    c = F.col
    slices = [
        ("danfoss_recip", (c("Competitor") == "Danfoss") & (c("comp_types") == "Recip")),
        ("known_competitor", c("Competitor") != rules.OTHER_COMPETITOR),
        ("hs_84143000", c("HS_Code") == 84143000),
        ("hs_84148011", c("HS_Code") == 84148011),
        ("unit_set", c("Quantity_Units") == "SET"),
        ("unit_not_set", ~c("Quantity_Units").eqNullSafe("SET")),
        ("quantity_below_5000", c("Quantity") < 5000),
    ]
    return profiling.slice_counts(table(spark, base_dir, "history"), slices)


SLICE_COUNTS_SQL = """
UNPIVOT (SELECT
  count(*) FILTER (WHERE Competitor = 'Danfoss' AND comp_types = 'Recip')::BIGINT AS danfoss_recip,
  count(*) FILTER (WHERE Competitor <> 'Other')::BIGINT AS known_competitor,
  count(*) FILTER (WHERE HS_Code = 84143000)::BIGINT AS hs_84143000,
  count(*) FILTER (WHERE HS_Code = 84148011)::BIGINT AS hs_84148011,
  count(*) FILTER (WHERE Quantity_Units = 'SET')::BIGINT AS unit_set,
  count(*) FILTER (WHERE Quantity_Units IS DISTINCT FROM 'SET')::BIGINT AS unit_not_set,
  count(*) FILTER (WHERE Quantity < 5000)::BIGINT AS quantity_below_5000
FROM history) ON COLUMNS(*) INTO NAME slice VALUE n"""


def value_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and shares of each value of type, tariff code, model and competitor."""
    return profiling.value_shares(table(spark, base_dir, "history"), ["comp_types", "HS_Code", "models", "Competitor"])


VALUE_SHARES_SQL = """
WITH v AS (
  SELECT 'comp_types' AS column_name, comp_types AS value FROM history
  UNION ALL SELECT 'HS_Code', HS_Code::VARCHAR FROM history
  UNION ALL SELECT 'models', models FROM history
  UNION ALL SELECT 'Competitor', Competitor FROM history)
SELECT column_name, value, count(*)::BIGINT AS n, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM v WHERE value IS NOT NULL GROUP BY column_name, value"""


def profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type and non-null count of every shipments column."""
    return profiling.profile_columns(table(spark, base_dir, "shipments"))


PROFILE_COLUMNS_SQL = """
WITH c AS (SELECT count(source_file) AS source_file, count(loaded_at) AS loaded_at, count(HS_Code) AS HS_Code,
  count(Detailed_Description) AS Detailed_Description, count(Date) AS Date, count(Indian_Importer) AS Indian_Importer,
  count(Quantity_Units) AS Quantity_Units, count(Quantity) AS Quantity, count(Total_Dollar_Amount) AS Total_Dollar_Amount,
  count(USD_Unit_Price) AS USD_Unit_Price, count(Total_Rupees_Amount) AS Total_Rupees_Amount,
  count(Rupees_Unit_Price) AS Rupees_Unit_Price,
  count(*) FILTER (WHERE NOT isnan(Trans_Amount_Foreign_Currency)) AS Trans_Amount_Foreign_Currency,
  count(*) FILTER (WHERE NOT isnan(Trans_Unit_Price_Foreign_Currency)) AS Trans_Unit_Price_Foreign_Currency,
  count(Currency) AS Currency, count(Foreign_Exporter) AS Foreign_Exporter,
  count(Product_Description) AS Product_Description, count(Importer_Address) AS Importer_Address,
  count(Origin_Country) AS Origin_Country FROM shipments),
t(column_name, data_type) AS (VALUES ('source_file', 'string'), ('loaded_at', 'timestamp_ntz'), ('HS_Code', 'bigint'),
  ('Detailed_Description', 'string'), ('Date', 'string'), ('Indian_Importer', 'string'), ('Quantity_Units', 'string'),
  ('Quantity', 'bigint'), ('Total_Dollar_Amount', 'bigint'), ('USD_Unit_Price', 'bigint'),
  ('Total_Rupees_Amount', 'bigint'), ('Rupees_Unit_Price', 'bigint'), ('Trans_Amount_Foreign_Currency', 'double'),
  ('Trans_Unit_Price_Foreign_Currency', 'double'), ('Currency', 'string'), ('Foreign_Exporter', 'string'),
  ('Product_Description', 'string'), ('Importer_Address', 'string'), ('Origin_Country', 'string'))
SELECT t.column_name, t.data_type, u.non_null::BIGINT AS non_null
FROM t JOIN (UNPIVOT c ON COLUMNS(*) INTO NAME column_name VALUE non_null) u ON t.column_name = u.column_name"""


def product_line_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and shares of identical whole rows of the Danfoss centrifugal product line."""
    h = table(spark, base_dir, "history").select(*schemas.HISTORY_FIELDS)
    return profiling.product_line_counts(h)


PRODUCT_LINE_COUNTS_SQL = f"""
WITH k AS (SELECT {', '.join(schemas.HISTORY_FIELDS)} FROM history
  WHERE Competitor = 'Danfoss'
    AND regexp_matches(models, 'TTS300|TTS350|TTS400|TTS450|TGS230|TGS310|TGS380|TGS390|TGS490|TTH375|TGH285|VTX1600')
    AND {' AND '.join(f'{c} IS NOT NULL' for c in schemas.HISTORY_FIELDS)}
    AND NOT isnan(Quantity) AND NOT isnan(Trans_Amount_Foreign_Currency)
    AND NOT isnan(Trans_Unit_Price_Foreign_Currency))
SELECT *, count(*)::BIGINT AS n, count(*) / (SELECT count(*) FROM k) AS share FROM k GROUP BY ALL"""


def quantity_stats_by_unit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and sample deviation of quantity for lines in sets and for all others."""
    return profiling.quantity_stats_by_unit(table(spark, base_dir, "shipments"))


QUANTITY_STATS_BY_UNIT_SQL = """
SELECT CASE WHEN Quantity_Units = 'SET' THEN 'SET' ELSE 'other' END AS unit_group,
  count(*)::BIGINT AS n, avg(Quantity) AS mean, stddev_samp(Quantity) AS std
FROM shipments GROUP BY ALL"""


def quantity_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kernel density of shipment quantities below 5000 on a 200-point grid."""
    return profiling.quantity_density(table(spark, base_dir, "shipments"))


QUANTITY_DENSITY_SQL = """
WITH q AS (SELECT Quantity::DOUBLE AS q FROM shipments WHERE Quantity < 5000),
p AS (SELECT count(*) AS n, stddev_samp(q) * pow(count(*), -0.2) AS h, min(q) AS lo, max(q) AS hi FROM q),
g AS (SELECT i::INT AS point, p.lo - 3 * p.h + i * ((p.hi + 3 * p.h) - (p.lo - 3 * p.h)) / 199 AS x
      FROM p, range(200) t(i))
SELECT g.point, g.x, sum(exp(-pow(g.x - q.q, 2) / (2 * p.h * p.h))) / (p.n * p.h * sqrt(2 * pi())) AS density
FROM g, q, p GROUP BY g.point, g.x, p.n, p.h"""


def split_at_date(spark: SparkSession, base_dir: str, model: str = "CSH", cutoff: str = "2024-07-30") -> DataFrame:
    """One model's history rows before and after a cut-off date (the day itself in neither)."""
    h = read_history_valid(table(spark, base_dir, "history"))
    return filters.split_at_date(h, cutoff, model).select("side", "Date", "Detailed_Description")


SPLIT_AT_DATE_SQL = f"""
WITH h AS (SELECT {ISO_DATE_SQL} AS Date, Detailed_Description, models FROM history)
SELECT CASE WHEN Date < DATE '2024-07-30' THEN 'before' ELSE 'after' END AS side, Date, Detailed_Description
FROM h WHERE models = 'CSH' AND Date IS NOT NULL AND Date <> DATE '2024-07-30'"""


def account_for_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """What becomes of every landed line on its way into a first history, per workbook, with its USD value."""
    t = tables(spark, base_dir, "workbook_files", "shipments", "model_catalog", "fx_rates")
    return account(*t.values(), new_run_dir(spark, "account_for_lines"))
