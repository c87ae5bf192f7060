"""Streams over landed files: a stop and restart neither loses nor repeats rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tariffline.operators.monthly import monthly_totals, prepare_monthly_rows
from tariffline.operators.fx import fill_daily_rates
from tariffline.sources.workbooks import ingest_workbooks, standardize_shipments
from tariffline.streaming.ingest import start_ingest
from tariffline.streaming.monthly import read_monthly_totals, start_monthly_totals
from tests.helpers import rows_of

SHIP_SCHEMA = ("source_file string, loaded_at timestamp_ntz, HS_Code bigint, Detailed_Description string, "
               "Date string, Indian_Importer string, Quantity_Units string, Quantity bigint, "
               "Total_Dollar_Amount bigint, USD_Unit_Price bigint, Total_Rupees_Amount bigint, "
               "Rupees_Unit_Price bigint, Trans_Amount_Foreign_Currency double, "
               "Trans_Unit_Price_Foreign_Currency double, Currency string, Foreign_Exporter string, "
               "Product_Description string, Importer_Address string, Origin_Country string")


# The shipment rows below are made up for the tests.
def _row(f, t, date, exporter, qty, usd, origin="IT"):
    return (f, t, 84143000, "screw comp", date, "IMPORTER 1", "NOS", qty, usd, usd, usd * 83, usd * 83,
            float(usd), float(usd), "USD", exporter, "COMPRESSOR", "ADDR", origin)


def _batches():
    t1, t2, t3 = (dt.datetime(2024, m, 5) for m in (1, 2, 3))
    return [
        [_row("2024/a.xlsx", t1, "2024/1/3", "Bitzer Works", 2, 100),
         _row("2024/a.xlsx", t1, "2024/1/3", "Bitzer Works", 2, 100)],
        [_row("2024/b.xlsx", t2, "2024/2/1", "Danfoss", 1, 50, None), _row("2024/b.xlsx", t2, None, "Volvo", 1, 5)],
        # a late row: dated a month before earlier arrivals
        [_row("2024/c.xlsx", t3, "2023/12/30", "danfoss", 3, 300), _row("misc/d.xlsx", t3, "2024/3/1", "Siam", 1, 9)],
    ]


def _land(spark, inbox, batch, n, days_old=0):
    staged = f"{os.path.dirname(inbox)}/staged-{n}"
    spark.createDataFrame(batch, SHIP_SCHEMA).coalesce(1).write.parquet(staged)
    part = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
    os.link(f"{staged}/{part}", f"{inbox}/arrival-{n}.parquet")
    stamp = 1_700_000_000 + 1000 * n - 86_400 * days_old
    os.utime(f"{inbox}/arrival-{n}.parquet", (stamp, stamp))


def _workbooks(spark):
    return spark.createDataFrame(
        [("2024/a.xlsx", ["原产国 ", "日期"]), ("2024/b.xlsx", ["日期"]), ("2024/c.xlsx", ["原产国"]),
         ("misc/d.xlsx", ["原产国"])], "file_path string, headers array<string>")


def test_ingest_stream_restart_equals_batch(spark, scratch_dir):
    inbox = f"{scratch_dir}/inbox"
    os.makedirs(inbox)
    wb = _workbooks(spark)
    batches = _batches()
    schema = spark.createDataFrame([], SHIP_SCHEMA).schema
    for n, batch in enumerate(batches[:2]):
        _land(spark, inbox, batch, n)
    start_ingest(spark, inbox, schema, wb, f"{scratch_dir}/table", f"{scratch_dir}/ckpt",
                 files_per_batch=1).awaitTermination()
    _land(spark, inbox, batches[2], 2, days_old=30)  # a file far older than the newest one counts too
    start_ingest(spark, inbox, schema, wb, f"{scratch_dir}/table", f"{scratch_dir}/ckpt").awaitTermination()
    start_ingest(spark, inbox, schema, wb, f"{scratch_dir}/table", f"{scratch_dir}/ckpt").awaitTermination()
    streamed = spark.read.parquet(f"{scratch_dir}/table")
    everything = spark.createDataFrame([r for b in batches for r in b], SHIP_SCHEMA)
    expected = ingest_workbooks(wb, everything)
    cols = expected.columns
    assert rows_of(streamed, cols) == rows_of(expected, cols)
    origins = {r["source_file"]: r["Origin_Country"] for r in streamed.collect()}
    assert origins == {"2024/a.xlsx": "IT", "2024/b.xlsx": "", "2024/c.xlsx": "IT"}


def test_monthly_stream_counts_late_rows_once(spark, scratch_dir):
    inbox = f"{scratch_dir}/inbox"
    os.makedirs(inbox)
    batches = _batches()
    schema = spark.createDataFrame([], SHIP_SCHEMA).schema
    rates = spark.createDataFrame([(dt.date(2023, 12, 1), 1.25), (dt.date(2024, 3, 31), 1.0)],
                                  "rate_date date, rate double")
    out, ckpt = f"{scratch_dir}/totals", f"{scratch_dir}/ckpt"
    for n, batch in enumerate(batches[:2]):
        _land(spark, inbox, batch, n)
    start_monthly_totals(spark, inbox, schema, rates, out, ckpt).awaitTermination()
    _land(spark, inbox, batches[2], 2, days_old=30)  # a file far older than the newest one counts too
    start_monthly_totals(spark, inbox, schema, rates, out, ckpt).awaitTermination()
    start_monthly_totals(spark, inbox, schema, rates, out, ckpt).awaitTermination()
    got = read_monthly_totals(spark, out)
    everything = standardize_shipments(spark.createDataFrame([r for b in batches for r in b], SHIP_SCHEMA))
    expected = monthly_totals(prepare_monthly_rows(everything, fill_daily_rates(rates)))
    assert rows_of(got, expected.columns) == rows_of(expected)
    dec = got.where((F.col("Year") == 2023) & (F.col("Month") == 12)).first()
    assert (dec["Competitor"], dec["lines"], dec["eur_total"]) == ("Danfoss", 1, 240)
