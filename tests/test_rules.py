"""Golden cases of the row rules, on small rows built here (names are made up)."""

import datetime as dt

from pyspark.sql import functions as F

from tariffline.functions.text import competitor, keyword_type, rewrite_codes, upper_or_empty
from tariffline.functions.types import consolidated_type, overridden_type
from tariffline.operators import filters
from tariffline.plans.enrich import floats_to_ints


def _one(spark, values, schema="v string"):
    return spark.createDataFrame([(v,) for v in values], schema)


def test_competitor_priority_is_rule_order(spark):
    df = _one(spark, ["DANFOSS BOCK JV", "COMERCIAL SUR", "ACME", None, "oxford bitzer ltd", "  siam  "])
    got = [r[0] for r in df.select(competitor(F.col("v"))).collect()]
    assert got == ["Bock", "Hanbell", "Other", "Other", "BITZER", "Siam"]


def test_competitor_ignores_case(spark):
    df = _one(spark, ["Danfoss Works", "DANFOSS WORKS", "danfoss works"])
    assert {r[0] for r in df.select(competitor(F.col("v"))).collect()} == {"Danfoss"}


def test_keyword_type_priority(spark):
    df = _one(spark, ["SCREW OR RECIP", "plain unit", None, "rotary scroll", "Screw"])
    got = [r[0] for r in df.select(keyword_type(F.col("v"))).collect()]
    assert got == ["Recip", "", "", "Scroll", "Screw"]


def test_bock_rewrites_hit_inside_numbers(spark):
    df = _one(spark, ["A1440", "14057", "x20071y", "11700 144"])
    got = [r[0] for r in df.select(rewrite_codes(upper_or_empty(F.col("v")))).collect()]
    assert got == ["A HG 0", " FEX ", "X FKX Y", " F16   HG "]


def test_car_makers_are_plain_substrings(spark):
    df = _one(spark, ["Oxford Bitzer Ltd", None, "Bradford Co", "Volvo Penta", "Bitzer"])
    kept = [r[0] for r in filters.exclude_car_makers(df, col="v").collect()]
    assert kept == [None, "Bitzer"]


def test_nonpositive_quantity(spark):
    df = spark.createDataFrame([(0,), (-3,), (None,), (5,)], "Quantity long")
    assert sorted(r[0] or 0 for r in filters.drop_nonpositive_quantity(df).collect()) == [0, 5]


def test_price_floor_and_exempt_units(spark):
    df = spark.createDataFrame([("NOS", 90), ("NOS", 91), ("KGS", 1), ("KGS ", 1), (None, 5), ("NOS", None)],
                               "Quantity_Units string, Euros_Unit_Price long")
    kept = {tuple(r) for r in filters.drop_low_unit_price(df).collect()}
    assert kept == {("NOS", 91), ("KGS", 1), ("NOS", None)}
    notebook = {tuple(r) for r in filters.drop_low_unit_price(df, exempt_units=["KGS", "KGS "]).collect()}
    assert notebook == {("NOS", 91), ("KGS", 1), ("KGS ", 1), ("NOS", None)}


def test_type_consolidation_table(spark):
    pairs = [("Scroll", "Rotary", "Scroll"), ("Centrifugal", "Screw", "CentrifugalScrew"),
             (None, "Scroll", "Unknown Type"), ("", "", "Unknown Type"), (" ", "", "Unknown Type"),
             ("", "Screw", "Screw"), ("Open-type", "Rotary", "Open-typeRotary"), ("Open-type", "", "Open-type"),
             ("ACP", "Recip", "ACP"), ("Rotary", "", "Rotary"), ("Recip", "Scroll", "Recip")]
    df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "a string, b string")
    got = [r[0] for r in df.select(consolidated_type(F.col("a"), F.col("b"))).collect()]
    assert got == [c for _, _, c in pairs]


def test_type_overrides(spark):
    df = spark.createDataFrame([("Danfoss", "Recip"), ("Bock", "Screw"), ("Bock", "Recip"), ("Danfoss", None)],
                               "c string, t string")
    got = [r[0] for r in df.select(overridden_type(F.col("c"), F.col("t"))).collect()]
    assert got == ["Unknown Type", "Unknown Type", "Recip", None]


def test_floats_to_ints_truncates_and_zeroes(spark):
    df = spark.createDataFrame([(12.5, -0.5), (None, float("nan")), (-7.9, 3.0)], "a double, b double")
    got = [tuple(r) for r in floats_to_ints(df).collect()]
    assert got == [(12, 0), (0, 0), (-7, 3)]
    assert dict(floats_to_ints(df).dtypes) == {"a": "bigint", "b": "bigint"}


def test_split_at_date_leaves_cutoff_out(spark):
    d = dt.date
    df = spark.createDataFrame([(d(2024, 7, 29), "CSH"), (d(2024, 7, 30), "CSH"), (d(2024, 7, 31), "CSH"),
                                (d(2024, 7, 31), "CSH95")], "Date date, models string")
    got = sorted((r["side"], r["Date"]) for r in filters.split_at_date(df, "2024-07-30", "CSH").collect())
    assert got == [("after", d(2024, 7, 31)), ("before", d(2024, 7, 29))]
