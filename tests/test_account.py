"""The account of landed lines adds up to the tables and to the history that a first run publishes."""

from pyspark.sql import functions as F

from tariffline.jobs import history, quality
from tariffline.sources.tables import read_table


def test_every_line_has_one_fate(spark, data_root, scratch_dir):
    names = ("workbook_files", "shipments", "model_catalog", "fx_rates")
    t = {n: read_table(spark, f"{data_root}/sf0.001", n) for n in names}
    # made up for the test: unreadable dates, missing dates and whole copies of lines under a later file's name
    odd = t["shipments"].where("Quantity % 5 = 0").withColumn("Date", F.when(F.col("Quantity") % 2 == 0, "2024/13/1"))
    odd = odd.union(t["shipments"].where("Quantity % 5 = 1").withColumn("source_file", F.lit("misc/notes.xlsx")))
    copies = t["shipments"].where("source_file like '2024/%' and Origin_Country is not null").withColumn("source_file", F.lit("2026/zzz.xlsx"))
    t["shipments"] = t["shipments"].union(odd).union(copies)
    for name, table in t.items():
        table.write.parquet(f"{scratch_dir}/{name}.parquet")
    record = quality.account_for_lines(spark, scratch_dir)
    total = record.agg(F.sum("lines"), F.sum("usd_total")).first()
    assert tuple(total) == tuple(t["shipments"].agg(F.count("*"), F.sum("Total_Dollar_Amount")).first())
    assert record.count() == record.select("source_file", "fate").distinct().count()
    lines = {r.fate: r.n for r in record.groupBy("fate").agg(F.sum("lines").alias("n")).collect()}
    assert set(lines) == {"other_folder", "car_maker", "undated", "unreadable_date", "nonpositive_quantity",
                          "unlisted_competitor", "spare_part", "low_price", "repeated", "published"}
    assert lines["published"] == history.first_history_run(spark, scratch_dir).count()
    assert record.where("source_file = '2026/zzz.xlsx' and fate = 'published'").count() == 0
