"""Market analyses: prices for like models, importers changing supplier, misread exporters and missing catalog codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tariffline import rules, schemas
from tariffline.functions.text import competitor, is_car_maker, trim_white
from tariffline.jobs.inputs import CAR_MAKER_SQL, COMPETITOR_SQL, ISO_DATE_SQL, table
from tariffline.jobs.matching import MATCH_MODELS_SQL
from tariffline.jobs.workbooks import SUPPLIER_ALIAS_LIST_SQL
from tariffline.operators.matching import match_models
from tariffline.operators.profiling import beside_previous_year
from tariffline.sources.history import read_history_valid
from tariffline.sources.suppliers import supplier_alias_list


def competitor_price_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each competitor's prices changed since the year before, for the models it shipped in both years.

    The quantities of the year before are priced at both years' average prices, so a changed mix of models
    doesn't pass for a price change. Weight lines, lines without quantity and unknown models are left out.
    """
    h = read_history_valid(table(spark, base_dir, "history"))
    pieces = h.where(~F.coalesce(F.col("Quantity_Units").isin(*rules.WEIGHT_UNITS), F.lit(False)) & (F.col("Quantity") > 0)
                     & ~F.col("models").isin(rules.UNKNOWN_MODEL, rules.UNKNOWN_COMPANY))
    yearly = pieces.groupBy("Competitor", "models", F.year("Date").alias("Year")).agg(
        F.sum("Total_Euro_Amount").alias("eur"), F.sum("Quantity").alias("quantity"))
    before = F.lag(F.struct("Year", "eur", "quantity")).over(Window.partitionBy("Competitor", "models").orderBy("Year"))
    common = yearly.withColumn("before", before).where(F.col("before.Year") == F.col("Year") - 1)
    repriced, previous = F.sum(F.col("before.quantity") * F.col("eur") / F.col("quantity")), F.sum("before.eur")
    return common.groupBy("Year", "Competitor").agg(
        F.count("*").alias("common_models"), previous.alias("eur_previous"),
        F.when(previous != 0, repriced / previous).alias("price_ratio"))


COMPETITOR_PRICE_CHANGE_SQL = f"""
WITH y AS (SELECT Competitor, models, year(d)::INT AS Year, sum(Total_Euro_Amount) AS eur, sum(Quantity) AS q
           FROM (SELECT *, {ISO_DATE_SQL} AS d FROM history)
           WHERE d IS NOT NULL AND models NOT IN ('Unknown_Model', 'Unknown_Company') AND Quantity > 0
             AND coalesce(Quantity_Units NOT IN ('KGS', 'KGS '), true) GROUP BY ALL)
SELECT n.Year, n.Competitor, count(*)::BIGINT AS common_models, sum(b.eur)::BIGINT AS eur_previous,
  CASE WHEN sum(b.eur) <> 0 THEN sum(b.q * n.eur / n.q) / sum(b.eur) END AS price_ratio
FROM y n JOIN y b ON n.Competitor = b.Competitor AND n.models = b.models AND n.Year = b.Year + 1 GROUP BY ALL"""


def supplier_switching(spark: SparkSession, base_dir: str) -> DataFrame:
    """Between which competitors importers moved their purchases since the year before.

    What an importer bought less from some competitors and more from others has moved; it is split in
    proportion to both. Each importer has at most one entry a competitor, so the pairs stay few.
    """
    importer = F.upper(trim_white(F.col("Indian_Importer")))
    h = read_history_valid(table(spark, base_dir, "history"))
    change = (beside_previous_year(h, importer.alias("importer"), "Competitor").where(F.col("importer") != "")
              .groupBy("Year", "importer", "Competitor").agg((F.sum("now") - F.sum("before")).cast("double").alias("change"))
              .where(F.col("change") != 0))
    total = lambda side: F.aggregate(side, F.lit(0.0), lambda s, x: s + F.abs(x["change"]))
    sides = (change.groupBy("Year", "importer").agg(F.collect_list(F.struct("Competitor", "change")).alias("all"))
             .select("Year", "importer", F.filter("all", lambda x: x["change"] < 0).alias("falls"),
                     F.filter("all", lambda x: x["change"] > 0).alias("rises"))
             .withColumns({"fallen": total("falls"), "risen": total("rises")}))
    pairs = sides.withColumn("fall", F.explode("falls")).withColumn("rise", F.explode("rises"))
    moved = (F.least("fallen", "risen") * (-F.col("fall.change") / F.col("fallen")) * (F.col("rise.change") / F.col("risen")))
    return pairs.groupBy("Year", F.col("fall.Competitor").alias("from_competitor"), F.col("rise.Competitor").alias("to_competitor")).agg(
        F.sum(moved).alias("eur_moved"), F.count("*").alias("importers"))


SUPPLIER_SWITCHING_SQL = f"""
WITH h AS (SELECT {ISO_DATE_SQL} AS d, upper(trim(Indian_Importer)) AS importer, Competitor, Total_Euro_Amount AS eur FROM history),
l AS (SELECT max(d) AS last, year(min(d)) AS first_year FROM h),
u AS (SELECT year(d) AS Year, importer, Competitor, eur AS change FROM h WHERE d IS NOT NULL
      UNION ALL
      SELECT year(d) + 1, importer, Competitor, -eur FROM h, l
      WHERE year(d) + 1 < year(last)
         OR (year(d) + 1 = year(last) AND month(d) * 100 + day(d) <= month(last) * 100 + day(last))),
c AS (SELECT Year, importer, Competitor, sum(change)::DOUBLE AS change FROM u, l
      WHERE importer <> '' AND Year > first_year GROUP BY ALL),
s AS (SELECT Year, importer, -sum(change) FILTER (WHERE change < 0) AS fallen, sum(change) FILTER (WHERE change > 0) AS risen
      FROM c GROUP BY ALL)
SELECT s.Year::INT AS Year, a.Competitor AS from_competitor, b.Competitor AS to_competitor,
  sum(least(fallen, risen) * (-a.change / fallen) * (b.change / risen)) AS eur_moved, count(*)::BIGINT AS importers
FROM s JOIN c a ON a.Year = s.Year AND a.importer = s.importer AND a.change < 0
JOIN c b ON b.Year = s.Year AND b.importer = s.importer AND b.change > 0 GROUP BY ALL"""


def check_exporter_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exporters that the competitor rules or the car-maker filter treat otherwise than the supplier sheet says.

    The sheet's longest alias inside the exporter's name decides. Lines are counted per exporter first, so
    the aliases are tried once a name.
    """
    plain = lambda c: F.upper(trim_white(F.col(c)))
    aliases = (supplier_alias_list(table(spark, base_dir, "supplier_aliases")).select("supplier", plain("alias").alias("alias"))
               .where(F.col("alias") != "").distinct())
    # the sheet's cells, longest alias first
    ordered = aliases.agg(F.array_sort(F.collect_list(F.struct((-F.char_length("alias")).alias("rank"), "supplier", "alias")))).scalar()
    exporters = (table(spark, base_dir, "shipments").groupBy(plain("Foreign_Exporter").alias("exporter"))
                 .agg(F.count("*").alias("lines"), F.sum("Total_Dollar_Amount").alias("usd_total")).where(F.col("exporter") != ""))
    listed = F.get(F.filter("aliases", lambda a: F.contains(F.col("exporter"), a["alias"])), 0)["supplier"]
    return (exporters.withColumn("aliases", ordered).select(
        "exporter", listed.alias("listed_supplier"), competitor("exporter").alias("rule_competitor"),
        is_car_maker("exporter").alias("car_maker"), "lines", "usd_total")
        .where(F.col("car_maker") & F.col("listed_supplier").isNotNull() | (F.col("listed_supplier") != F.col("rule_competitor"))))


CHECK_EXPORTER_RULES_SQL = f"""
WITH a AS (SELECT DISTINCT supplier, upper(trim(alias)) AS alias FROM ({SUPPLIER_ALIAS_LIST_SQL}) WHERE trim(alias) <> ''),
e AS (SELECT upper(trim(Foreign_Exporter)) AS Foreign_Exporter, count(*)::BIGINT AS lines, sum(Total_Dollar_Amount)::BIGINT AS usd_total
      FROM shipments WHERE trim(Foreign_Exporter) <> '' GROUP BY ALL),
l AS (SELECT e.*, (SELECT supplier FROM a WHERE contains(e.Foreign_Exporter, a.alias)
                   ORDER BY length(alias) DESC, supplier LIMIT 1) AS listed_supplier FROM e)
SELECT Foreign_Exporter AS exporter, listed_supplier, {COMPETITOR_SQL} AS rule_competitor, {CAR_MAKER_SQL} AS car_maker, lines, usd_total
FROM l WHERE listed_supplier IS NOT NULL AND ({CAR_MAKER_SQL} OR listed_supplier <> {COMPETITOR_SQL})"""


def suggest_catalog_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model codes that the catalog lacks, with the lines and EUR value that each would explain.

    Candidates are the beginnings of words that mix letters and digits, in descriptions without a known
    model. A code gives way to a longer one that begins with it and has as many lines.
    """
    h = table(spark, base_dir, "history").select(*schemas.HISTORY_FIELDS)
    rows = (match_models(h, table(spark, base_dir, "model_catalog"), out=("_model", "_type", "_family"))
            .where(F.col("_model") == rules.UNKNOWN_MODEL).select(*h.columns).distinct())
    words = F.filter(F.array_distinct(F.split(F.upper("Detailed_Description"), "[^A-Z0-9]+")),
                     lambda w: F.regexp_like(w, F.lit("[A-Z]")) & F.regexp_like(w, F.lit("[0-9]")))
    codes = F.flatten(F.transform(words, lambda w: F.transform(F.sequence(F.lit(2), F.char_length(w)), lambda n: F.substring(w, F.lit(1), n))))
    found = (rows.select("Competitor", "Total_Euro_Amount", F.explode(F.array_distinct(codes)).alias("code"))
             .groupBy("Competitor", "code").agg(F.count("*").alias("lines"), F.sum("Total_Euro_Amount").alias("eur_total")))
    # A longer code with as many lines has a beginning, one character longer than this code, with as many.
    longer = found.groupBy("Competitor", F.expr("left(code, char_length(code) - 1)").alias("code")).agg(F.max("lines").alias("longer_lines"))
    spread = found.groupBy("code").agg(F.count("*").alias("competitors"))
    return (found.where(F.col("lines") >= 2).join(longer, ["Competitor", "code"], "left")
            .where(F.coalesce(F.col("longer_lines") < F.col("lines"), F.lit(True))).join(spread, "code")
            .select("Competitor", "code", "lines", "eur_total", "competitors"))


SUGGEST_CATALOG_CODES_SQL = f"""
WITH unknown AS (SELECT DISTINCT Competitor, Detailed_Description FROM ({MATCH_MODELS_SQL}) WHERE match_model = 'Unknown_Model'),
r AS (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM history h WHERE EXISTS (SELECT 1 FROM unknown u
      WHERE u.Competitor = h.Competitor AND u.Detailed_Description IS NOT DISTINCT FROM h.Detailed_Description))),
w AS (SELECT id, Competitor, Total_Euro_Amount AS eur, unnest(regexp_extract_all(upper(Detailed_Description), '[A-Z0-9]+')) AS w FROM r),
p AS (SELECT DISTINCT id, Competitor, eur, left(w, n) AS code
      FROM (SELECT *, unnest(generate_series(2, length(w))) AS n FROM w WHERE regexp_matches(w, '[A-Z]') AND regexp_matches(w, '[0-9]'))),
f AS (SELECT Competitor, code, count(*)::BIGINT AS lines, sum(eur)::BIGINT AS eur_total FROM p GROUP BY ALL)
SELECT f.*, (SELECT count(*) FROM f g WHERE g.code = f.code)::BIGINT AS competitors FROM f
WHERE lines >= 2 AND NOT EXISTS (SELECT 1 FROM f g WHERE g.Competitor = f.Competitor AND g.lines = f.lines
                                 AND length(g.code) > length(f.code) AND starts_with(g.code, f.code))"""
