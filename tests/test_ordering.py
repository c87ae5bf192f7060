"""Sorting, previews and unions."""

import datetime as dt

from tariffline.operators.ordering import preview, sort_by_date, union_batches


def test_sort_puts_undated_last(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 1),), (None,), (dt.date(2023, 1, 1),)], "Date date")
    assert [r[0] for r in sort_by_date(df).collect()] == [dt.date(2023, 1, 1), dt.date(2024, 2, 1), None]


def test_preview_is_ordered_top_n(spark):
    df = spark.createDataFrame([(i, f"r{i}") for i in (5, 3, 9, 1)], "k int, v string")
    assert [r["k"] for r in preview(df, 2, ["k"]).collect()] == [1, 3]


def test_union_pads_missing_columns(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([(2,)], "k int")
    assert sorted(map(tuple, union_batches([a, b, a]).collect()), key=str) == sorted(
        [(1, "x"), (2, None), (1, "x")], key=str)
