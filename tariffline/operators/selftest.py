"""Property check of the matcher on descriptions generated from the catalog itself.

For every catalog row, descriptions are generated that put 0 to 5 random
capital letters before the family, between family and details, and after the
details; the matcher must recognise a model in each. Random texts of 15
capitals are checked too; hits there are reported, not failed, because short
families such as single letters can occur in random text.

Randomness comes from hashing (seed, catalog row, sample, position), so a
recomputed partition generates exactly the same texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffline import rules
from tariffline.operators.matching import match_models
from tariffline.sources.catalog import read_model_catalog

_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _random_caps(seed: int, slot: int, length: Column) -> Column:
    letters = F.lit(_LETTERS)
    chars = F.transform(
        F.sequence(F.lit(1), F.lit(15)),
        lambda i: F.substring(letters, (F.pmod(F.xxhash64(F.lit(seed), F.lit(slot), F.col("catalog_order"),
                                                          F.col("sample"), i), F.lit(26)) + 1).cast("int"), 1))
    return F.array_join(F.slice(chars, 1, length), "")


def _length(seed: int, slot: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(100 + slot), F.col("catalog_order"), F.col("sample")),
                  F.lit(6)).cast("int")


def generated_descriptions(catalog: DataFrame, samples: int = 20, seed: int = 7) -> DataFrame:
    """Positive (around the model) and negative (random capitals) descriptions per catalog row."""
    cat = read_model_catalog(catalog).where(F.col("company").isNotNull())
    rows = cat.withColumn("sample", F.explode(F.sequence(F.lit(1), F.lit(samples))))
    around = F.concat(_random_caps(seed, 1, _length(seed, 1)), F.col("model_family"),
                      _random_caps(seed, 2, _length(seed, 2)), F.col("model_details"),
                      _random_caps(seed, 3, _length(seed, 3)))
    positive = rows.select("catalog_order", F.col("company").alias("Competitor"), "sample",
                           F.lit(True).alias("positive"), around.alias("Detailed_Description"))
    negative = rows.select("catalog_order", F.col("company").alias("Competitor"), "sample",
                           F.lit(False).alias("positive"), _random_caps(seed, 4, F.lit(15)).alias("Detailed_Description"))
    return positive.unionByName(negative)


def matcher_self_test(catalog: DataFrame, samples: int = 20, seed: int = 7) -> DataFrame:
    """Per catalog row: positives found, random texts that hit, whether every positive was found
    (``passed``) and whether no random text was matched (``random_clean``)."""
    texts = generated_descriptions(catalog, samples, seed)
    matched = match_models(texts, catalog).withColumn("found", F.col("models") != rules.UNKNOWN_MODEL)
    summary = matched.groupBy("catalog_order", "Competitor").agg(
        F.count_if(F.col("positive")).alias("positives"),
        F.count_if(F.col("positive") & F.col("found")).alias("positives_found"),
        F.count_if(~F.col("positive")).alias("negatives"),
        F.count_if(~F.col("positive") & F.col("found")).alias("negatives_found"))
    cat = read_model_catalog(catalog).select("catalog_order", "model_family", "model_details")
    return (summary.join(cat, "catalog_order", "inner")
            .withColumns({"passed": F.col("positives_found") == F.col("positives"),
                          "random_clean": F.col("negatives_found") == 0})
            .select(F.col("Competitor").alias("company"), "catalog_order", "model_family", "model_details",
                    "positives", "positives_found", "negatives", "negatives_found", "passed", "random_clean"))
