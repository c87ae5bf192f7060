"""Jobs of the model matchers, the token counts and the weight-quantity repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tariffline.jobs.inputs import table
from tariffline.operators import imputation, matching
from tariffline.operators.selftest import matcher_self_test as self_test

_MATCH_COLS = ("match_model", "match_type", "match_family")


def match_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model of each history description by the company's longest matching family."""
    h = table(spark, base_dir, "history").select("Competitor", "Detailed_Description")
    return matching.match_models(h, table(spark, base_dir, "model_catalog"), out=_MATCH_COLS)


MATCH_MODELS_SQL = """
WITH h AS (SELECT row_number() OVER () AS rid, Competitor, Detailed_Description,
                  coalesce(Detailed_Description, '') AS d FROM history),
c AS (SELECT company, catalog_order, model_family AS f, coalesce(model_details, '') AS det, compressor_type,
             compressor_family FROM model_catalog),
hits AS (SELECT h.rid, c.*, row_number() OVER (PARTITION BY h.rid ORDER BY length(c.f) DESC, c.catalog_order) AS k
         FROM h JOIN c ON c.company = h.Competitor
         WHERE strpos(h.d, c.f) > 0 AND (c.det = '' OR strpos(h.d, c.det) > strpos(h.d, c.f))),
best AS (SELECT * FROM hits WHERE k = 1),
known AS (SELECT DISTINCT company FROM model_catalog)
SELECT h.Competitor, h.Detailed_Description,
  CASE WHEN k.company IS NULL THEN 'Unknown_Company' WHEN b.rid IS NULL THEN 'Unknown_Model'
       WHEN b.det = '' THEN b.f ELSE b.f || '...' || b.det END AS match_model,
  CASE WHEN k.company IS NULL OR b.rid IS NULL THEN '' ELSE b.compressor_type END AS match_type,
  CASE WHEN k.company IS NULL OR b.rid IS NULL THEN 'Unknown_Family' ELSE b.compressor_family END AS match_family
FROM h LEFT JOIN known k ON k.company = h.Competitor LEFT JOIN best b ON b.rid = h.rid"""


def match_models_by_token(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model of each history description by the token matcher (last hit wins)."""
    h = table(spark, base_dir, "history").select("Competitor", "Detailed_Description")
    return matching.match_models_by_token(h, table(spark, base_dir, "model_catalog"),
                                          table(spark, base_dir, "dictionary_words"), out=_MATCH_COLS)


MATCH_MODELS_BY_TOKEN_SQL = """
WITH h AS (SELECT row_number() OVER () AS rid, Competitor, Detailed_Description,
                  coalesce(Detailed_Description, '') AS d FROM history),
skip AS (SELECT word FROM dictionary_words
         UNION SELECT unnest(['Screw', 'Compressor', 'Comp', 'Compresor', 'Recip', 'Rotary', 'Centrifugal'])),
split AS (SELECT rid, Competitor, list_filter(regexp_split_to_array(d,
            '[\\s\\x0b\\x1c-\\x1f\\x{85}\\p{Zs}\\x{2028}\\x{2029}]+'), lambda x: x <> '') AS arr
          FROM h WHERE Competitor <> 'BITZER'),
toks AS (SELECT rid, Competitor, 1 AS pos, d AS tok FROM h WHERE Competitor = 'BITZER'
         UNION ALL
         SELECT rid, Competitor, generate_subscripts(arr, 1) AS pos, unnest(arr) AS tok FROM split),
kept AS (SELECT * FROM toks WHERE tok NOT IN (SELECT word FROM skip)),
c AS (SELECT company, catalog_order, model_family AS f, coalesce(model_details, '') AS det, compressor_type,
             compressor_family FROM model_catalog),
hits AS (SELECT k.rid, c.*, row_number() OVER (PARTITION BY k.rid ORDER BY k.pos DESC, c.catalog_order DESC) AS r
         FROM kept k JOIN c ON c.company = k.Competitor
         WHERE strpos(k.tok, c.f) > 0 AND (c.det = '' OR (strpos(k.tok, c.det) > 0
                                                        AND strpos(k.tok, c.f) < strpos(k.tok, c.det)))),
best AS (SELECT * FROM hits WHERE r = 1)
SELECT h.Competitor, h.Detailed_Description,
  CASE WHEN h.Competitor = 'Other' THEN 'Unknown_Company' WHEN b.rid IS NULL THEN 'Unknown_Model'
       WHEN b.det = '' THEN b.f ELSE b.f || '...' || b.det END AS match_model,
  CASE WHEN h.Competitor = 'Other' OR b.rid IS NULL THEN '' ELSE b.compressor_type END AS match_type,
  CASE WHEN h.Competitor = 'Other' OR b.rid IS NULL THEN 'Unknown_Family' ELSE b.compressor_family END AS match_family
FROM h LEFT JOIN best b ON b.rid = h.rid"""


def drop_dictionary_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of the description tokens the token matcher would try."""
    return matching.kept_token_counts(table(spark, base_dir, "history"), table(spark, base_dir, "dictionary_words"))


DROP_DICTIONARY_WORDS_SQL = """
WITH t AS (SELECT unnest(regexp_split_to_array(Detailed_Description,
                 '[\\s\\x0b\\x1c-\\x1f\\x{85}\\p{Zs}\\x{2028}\\x{2029}]+')) AS token FROM history
           WHERE Detailed_Description IS NOT NULL)
SELECT token, count(*)::BIGINT AS occurrences FROM t
WHERE token <> '' AND token NOT IN (SELECT word FROM dictionary_words)
  AND token NOT IN ('Screw', 'Compressor', 'Comp', 'Compresor', 'Recip', 'Rotary', 'Centrifugal')
GROUP BY token"""


def matcher_self_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Generated descriptions around each catalog model, checked against the matcher."""
    return self_test(table(spark, base_dir, "model_catalog"))


def impute_weight_quantities(spark: SparkSession, base_dir: str) -> DataFrame:
    """History with weight-line quantities replaced by their competitor-and-type median."""
    h = table(spark, base_dir, "history").select("Competitor", "comp_types", "Quantity_Units", "Quantity")
    return imputation.impute_weight_quantities(h)


IMPUTE_WEIGHT_QUANTITIES_SQL = """
WITH m AS (SELECT Competitor, comp_types, median(Quantity) AS med FROM history
           WHERE Quantity_Units IN ('KGS', 'KGS ') GROUP BY ALL)
SELECT h.Competitor, h.comp_types, h.Quantity_Units,
  CASE WHEN h.Quantity_Units IN ('KGS', 'KGS ') THEN m.med ELSE h.Quantity END::DOUBLE AS Quantity
FROM history h LEFT JOIN m ON h.Competitor IS NOT DISTINCT FROM m.Competitor
  AND h.comp_types IS NOT DISTINCT FROM m.comp_types"""


def impute_weight_quantities_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """As the exact repair, with an approximate median of bounded memory per group."""
    h = table(spark, base_dir, "history").select("Competitor", "comp_types", "Quantity_Units", "Quantity")
    return imputation.impute_weight_quantities(h, approximate=True)


