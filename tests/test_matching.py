"""Model matchers and spare-part rules: golden cases and brute-force comparisons."""

import re

import pytest
from pyspark.sql import functions as F

from tariffline.operators.matching import index_catalog, kept_token_counts, match_models, match_models_by_token
from tariffline.operators.parts import split_parts
from tariffline.operators.selftest import matcher_self_test
from tariffline.sources.tables import read_table

# A small made-up catalog covering each kind of rule.
CATALOG = [
    (0, "BITZER", "CSH", None, "Screw", "CS", None, None),
    (1, "BITZER", "CSH95", None, "Screw", "CS-L", "GASKET", None),
    (2, "BITZER", "4G", "30", "Recip", "ECO", None, None),
    (3, "Bock", "FKX", None, "Open-type", "FK", None, None),
    (4, "Bock", "HG", None, "Recip", None, None, 150.0),
    (5, "Danfoss", "TTS300", None, "Centrifugal", "TT", "KIT|VALVE", 500.0),
    (6, "Danfoss", "MT", None, "Recip", "MT", None, None),
    (7, "Copeland/Emerson", "ZR", "144", "Scroll", "ZR-L", None, None),
    (8, "Copeland/Emerson", "ZR", None, "Scroll", "ZR", None, None),
    (9, "Siam", "ANB", None, None, "AN", None, None),
    (10, "Hanbell", "RC2", None, "Screw", "RC", None, None),
]
CATALOG_SCHEMA = ("catalog_order int, company string, model_family string, model_details string, "
                  "compressor_type string, compressor_family string, parts_characters string, min_unit_price double")


@pytest.fixture
def catalog(spark):
    return spark.createDataFrame(CATALOG, CATALOG_SCHEMA)


def _match(spark, catalog, rows, by_token=False, words=None):
    df = spark.createDataFrame(rows, "Competitor string, Detailed_Description string")
    out = match_models_by_token(df, catalog, words) if by_token else match_models(df, catalog)
    return [(r["models"], r["match_type"], r["comp_family"]) for r in out.collect()]


def test_longest_family_wins(spark, catalog):
    got = _match(spark, catalog, [("BITZER", "SCREW_COMP_CSH9573"), ("BITZER", "RECIP_4GE-30Y"),
                                  ("BITZER", "30_PCS_4GE-30Y"), ("Copeland/Emerson", "SCROLL ZR144"),
                                  ("Danfoss", "TTS300 MT64"), ("Daikin", "ANY"), ("Other", "CSH"),
                                  ("Siam", "ANB33"), ("Bock", None)])
    assert got == [("CSH95", "Screw", "CS-L"), ("4G...30", "Recip", "ECO"), ("Unknown_Model", "", "Unknown_Family"),
                   ("ZR...144", "Scroll", "ZR-L"), ("TTS300", "Centrifugal", "TT"),
                   ("Unknown_Company", "", "Unknown_Family"), ("Unknown_Company", "", "Unknown_Family"),
                   ("ANB", None, "AN"), ("Unknown_Model", "", "Unknown_Family")]


def test_token_matcher_last_hit_wins(spark, catalog):
    got = _match(spark, catalog, [("Danfoss", "TTS300 MT64"), ("Other", "CSH"), ("Daikin", "X"),
                                  ("BITZER", "SCREW_COMP_CSH9573"), ("Copeland/Emerson", "ZR144")], by_token=True)
    assert got == [("MT", "Recip", "MT"), ("Unknown_Company", "", "Unknown_Family"),
                   ("Unknown_Model", "", "Unknown_Family"), ("CSH95", "Screw", "CS-L"),
                   ("ZR", "Scroll", "ZR")]


def test_token_matcher_skips_dictionary_words(spark, catalog):
    words = spark.createDataFrame([("MT64",)], "word string")
    got = _match(spark, catalog, [("Danfoss", "TTS300 MT64"), ("Danfoss", "Recip MT64 TTS300")], True, words)
    assert got == [("TTS300", "Centrifugal", "TT"), ("TTS300", "Centrifugal", "TT")]


def _longest_brute(catalog_rows, company, text):
    rows = [r for r in catalog_rows if r["company"] == company]
    if not rows:
        return ("Unknown_Company", "", "Unknown_Family")
    text = text or ""
    for r in sorted(rows, key=lambda r: (-len(r["model_family"]), r["catalog_order"])):
        fam, det = r["model_family"], r["model_details"] or ""
        if det == "":
            if fam in text:
                return (fam, r["compressor_type"], r["compressor_family"])
        elif fam in text and text.find(det) > text.find(fam) and det in text:
            return (f"{fam}...{det}", r["compressor_type"], r["compressor_family"])
    return ("Unknown_Model", "", "Unknown_Family")


def _token_brute(catalog_rows, words, company, text):
    if company == "Other":
        return ("Unknown_Company", "", "Unknown_Family")
    rows = sorted((r for r in catalog_rows if r["company"] == company), key=lambda r: r["catalog_order"])
    text = text or ""
    chunks = [text] if company == "BITZER" else text.split()
    result = ("Unknown_Model", "", "Unknown_Family")
    for chunk in chunks:
        if chunk in words:
            continue
        for r in rows:
            fam, det = r["model_family"], r["model_details"] or ""
            if det != "":
                if fam in chunk and det in chunk and chunk.find(fam) < chunk.find(det):
                    result = (f"{fam}...{det}", r["compressor_type"], r["compressor_family"])
            elif fam in chunk:
                result = (fam, r["compressor_type"], r["compressor_family"])
    return result


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matchers_equal_brute_force_on_history(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    cat = read_table(spark, base, "model_catalog")
    words_df = read_table(spark, base, "dictionary_words")
    hist = read_table(spark, base, "history").select("Competitor", "Detailed_Description")
    cat_rows = [r.asDict() for r in cat.collect()]
    words = {r[0] for r in words_df.collect()} | {"Screw", "Compressor", "Comp", "Compresor", "Recip", "Rotary",
                                                  "Centrifugal"}
    longest = match_models(hist, cat).collect()
    for r in longest:
        assert (r["models"], r["match_type"], r["comp_family"]) == _longest_brute(
            cat_rows, r["Competitor"], r["Detailed_Description"])
    tokens = match_models_by_token(hist, cat, words_df).collect()
    for r in tokens:
        assert (r["models"], r["match_type"], r["comp_family"]) == _token_brute(
            cat_rows, words, r["Competitor"], r["Detailed_Description"])


def test_token_counts_equal_brute_force(spark, data_root):
    base = f"{data_root}/odd"
    hist = read_table(spark, base, "history")
    words_df = read_table(spark, base, "dictionary_words")
    words = {r[0] for r in words_df.collect()} | {"Screw", "Compressor", "Comp", "Compresor", "Recip", "Rotary",
                                                  "Centrifugal"}
    expected = {}
    for r in hist.select("Detailed_Description").collect():
        for t in re.split(r"\s+", r[0] or ""):
            if t and t not in words and r[0] is not None:
                expected[t] = expected.get(t, 0) + 1
    got = {r["token"]: r["occurrences"] for r in kept_token_counts(hist, words_df).collect()}
    assert got == expected


def test_index_catalog_orders_by_length_then_sheet(spark, catalog):
    got = [(r["company"], r["rank"], r["model_family"]) for r in
           index_catalog(catalog).where(F.col("company") == "BITZER").orderBy("rank").collect()]
    assert got == [("BITZER", 1, "CSH95"), ("BITZER", 2, "CSH"), ("BITZER", 3, "4G")]


def test_parts_rules(spark, catalog):
    rows = [("Bock", "HG4", 150), ("Bock", "HG4", 151), ("Danfoss", "VALVE KIT", 499), ("Danfoss", "VALVE KIT", 500),
            ("BITZER", "GASKET FOR CSH95", 10_000), ("Daikin", "X", 1), ("Other", "Y", 1), ("Hanbell", "RC2", 1),
            ("Bock", "HG4", None), ("BITZER", None, 5)]
    df = spark.createDataFrame(rows, "Competitor string, Detailed_Description string, Euros_Unit_Price long")
    kept, parts = split_parts(df, catalog)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [("Bock", "HG4", 151), ("Danfoss", "VALVE KIT", 500), ("Hanbell", "RC2", 1), ("Bock", "HG4", None),
         ("BITZER", None, 5)], key=str)
    assert sorted(map(tuple, parts.collect()), key=str) == sorted(
        [("Bock", "HG4", 150), ("Danfoss", "VALVE KIT", 499), ("BITZER", "GASKET FOR CSH95", 10_000)], key=str)


def test_self_test_finds_every_generated_model(spark, data_root):
    cat = read_table(spark, f"{data_root}/sf0.001", "model_catalog")
    result = matcher_self_test(cat, samples=10).collect()
    assert len(result) == cat.count()
    assert all(r["passed"] for r in result)
    again = matcher_self_test(cat, samples=10).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, result))


def test_token_matcher_skips_dictionary_words_that_name_a_family(spark):
    from tariffline.operators.matching import match_models_by_token
    # a made-up catalog and dictionary; other columns must not matter
    cat = spark.createDataFrame(
        [(1, "Bock", "HG", None, "RECIP", "A"), (2, "Bock", "HG", "X", "SCREW", "B"), (3, "Siam", "HGA", None, "ROTARY", "C")],
        "catalog_order int, company string, model_family string, model_details string, compressor_type string, "
        "compressor_family string").withColumns({"parts_characters": F.lit(None).cast("string"),
                                                 "min_unit_price": F.lit(None).cast("double")})
    words = spark.createDataFrame([("HGA",), ("HG4",), ("VALVE",), (None,)], "word string")
    rows = [(1, "Bock", "HG4 VALVE", "Unknown_Model"), (2, "Bock", "HG4 HG5", "HG"), (3, "Bock", "HG4X HGA", "HG...X"),
            (4, "Siam", "HGA", "Unknown_Model"), (5, "Siam", "HGA1", "HGA"), (6, "Other", "HG", "Unknown_Company"),
            (7, "Dorin", "HG", "Unknown_Model"), (8, "Bock", None, "Unknown_Model")]
    df = spark.createDataFrame(rows, "line int, Competitor string, Detailed_Description string, expected string")
    got = match_models_by_token(df.repartition(3), cat, words).collect()
    assert len(got) == len(rows) and all(r["models"] == r["expected"] for r in got)


def test_tokens_split_like_python(spark):
    from tariffline.operators.matching import tokens_of
    # made-up descriptions with several kinds of white space
    texts = ["A　B", "A\xa0B\tC", "  lead  trail ", "x y\x1cz", "no-split​here", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(tokens_of(F.col("t"))).collect()]
    assert got == [t.split() for t in texts]
