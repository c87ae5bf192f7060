"""Gap-filled rates and EUR conversion."""

import datetime as dt

import pytest

from tariffline.operators.fx import convert_currency, fill_daily_rates, missing_fx_rows

D = dt.date


def test_fill_forward_and_backward(spark):
    # Thursday null, Friday 1.25, Monday 1.5
    rates = spark.createDataFrame([(D(2024, 1, 4), None), (D(2024, 1, 5), 1.25), (D(2024, 1, 8), 1.5)],
                                  "rate_date date, rate double")
    got = {r[0]: r[1] for r in fill_daily_rates(rates).collect()}
    assert got == {D(2024, 1, 4): 1.25, D(2024, 1, 5): 1.25, D(2024, 1, 6): 1.25, D(2024, 1, 7): 1.25,
                   D(2024, 1, 8): 1.5}


def test_conversion_truncates_toward_zero(spark):
    rates = spark.createDataFrame([(D(2024, 1, 5), 1.25)], "rate_date date, rate double")
    ships = spark.createDataFrame([(D(2024, 1, 5), 101, 101), (D(2024, 1, 5), -101, -101), (None, 5, 5),
                                   (D(2024, 2, 1), 7, 7)],
                                  "Date date, Total_Dollar_Amount long, USD_Unit_Price long")
    got = sorted((r["Total_Dollar_Amount"], r["Total_Euro_Amount"], r["Euros_Unit_Price"])
                 for r in convert_currency(ships, fill_daily_rates(rates)).collect())
    assert got == [(-101, -80, -80), (5, None, None), (7, None, None), (101, 80, 80)]
    missing = missing_fx_rows(ships, rates)
    assert sorted(r["Total_Dollar_Amount"] for r in missing.collect()) == [5, 7]


def test_conversion_can_raise_on_missing_rate(spark):
    rates = spark.createDataFrame([(D(2024, 1, 5), 1.25)], "rate_date date, rate double")
    ships = spark.createDataFrame([(D(2024, 3, 5), 1, 1)], "Date date, Total_Dollar_Amount long, USD_Unit_Price long")
    with pytest.raises(Exception):
        convert_currency(ships, fill_daily_rates(rates), on_missing="raise").collect()
    with pytest.raises(ValueError):
        convert_currency(ships, fill_daily_rates(rates), on_missing="nearest")


def test_conversion_can_carry_the_nearest_rate(spark):
    rates = spark.createDataFrame([(D(2024, 1, 5), 1.25), (D(2024, 1, 8), 2.0)], "rate_date date, rate double")
    ships = spark.createDataFrame([(D(2023, 12, 1), 10, 10), (D(2024, 3, 5), 10, 10), (None, 10, 10)],
                                  "Date date, Total_Dollar_Amount long, USD_Unit_Price long")
    got = sorted((r["Date"] or D(1, 1, 1), r["Total_Euro_Amount"])
                 for r in convert_currency(ships, fill_daily_rates(rates), on_missing="carry").collect())
    assert got == [(D(1, 1, 1), None), (D(2023, 12, 1), 8), (D(2024, 3, 5), 5)]


def test_read_rate_csv_with_dotted_header(spark, scratch_dir):
    from tariffline.sources.fx import read_fx_csv
    path = f"{scratch_dir}/rates.csv"
    with open(path, "w") as fh:
        fh.write('DATE,TIME PERIOD,US dollar/Euro (EXR.D.USD.EUR.SP00.A)\n'
                 '2024-01-04,04 Jan 2024,\n2024-01-05,05 Jan 2024,1.25\n2024-01-08,08 Jan 2024,1.5\n')
    rates = read_fx_csv(spark, path, rate_col="US dollar/Euro (EXR.D.USD.EUR.SP00.A)")
    got = {r["rate_date"]: r["rate"] for r in fill_daily_rates(rates).collect()}
    assert got[D(2024, 1, 4)] == 1.25 and got[D(2024, 1, 7)] == 1.25 and got[D(2024, 1, 8)] == 1.5
