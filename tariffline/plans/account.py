"""What becomes of every landed line on its way into a first history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffline import schemas
from tariffline.functions.text import is_car_maker
from tariffline.operators.filters import is_low_unit_price
from tariffline.operators.fx import convert_currency, fill_daily_rates
from tariffline.operators.incremental import add_year_month
from tariffline.operators.parts import part_condition
from tariffline.plans.enrich import classify, enrich_shipments, rewrite_bock_codes, upper_texts
from tariffline.sources.fx import read_fx_rates
from tariffline.sources.tables import stored
from tariffline.sources.workbooks import in_year_folder, ingest_workbooks


def account_for_lines(workbook_files: DataFrame, shipments: DataFrame, catalog: DataFrame, fx_rates: DataFrame,
                      folder: str) -> DataFrame:
    """(source_file, fate, lines, usd_total): the first rule that removes each line, or how it was published.

    In order: other_folder, car_maker, undated, unreadable_date, no_rate, nonpositive_quantity,
    unlisted_competitor, spare_part, low_price. Of lines that the history can't tell apart the one from the
    first file is published and the others are repeated. The record is written to the new folder ``folder``.
    """
    ingested = ingest_workbooks(workbook_files, shipments, flag_unreadable=True)
    ingested = ingested.withColumn("line", F.struct(*schemas.SHIPMENT_FIELDS))
    # The rules see the texts as the enrichment leaves them at their step.
    seen = rewrite_bock_codes(classify(upper_texts(convert_currency(ingested, fill_daily_rates(read_fx_rates(fx_rates))))))
    companies, is_part = part_condition(catalog, F.coalesce("Detailed_Description", F.lit("")), F.col("Euros_Unit_Price"))
    fate = (F.when(is_car_maker("Foreign_Exporter"), "car_maker").when(F.col("unreadable_date"), "unreadable_date")
            .when(F.col("Date").isNull(), "undated").when(F.col("Total_Euro_Amount").isNull(), "no_rate")
            .when(F.col("Quantity") <= 0, "nonpositive_quantity").when(~F.col("Competitor").isin(companies), "unlisted_competitor")
            .when(is_part, "spare_part").when(is_low_unit_price(), "low_price").otherwise("kept"))
    judged = stored(seen.select("source_file", fate.alias("fate"), "line"), f"{folder}/judged")

    # Cheap lines still count towards the median quantities, so they take part until the end.
    batch = judged.where(F.col("fate").isin("kept", "low_price")).select("source_file", "line.*")
    enriched = add_year_month(enrich_shipments(batch, catalog, read_fx_rates(fx_rates), keep=("source_file",)))
    equal = enriched.groupBy("source_file", *schemas.HISTORY_FIELDS).agg(F.count("*").alias("n"))
    first = F.row_number().over(Window.partitionBy(*schemas.HISTORY_FIELDS).orderBy("source_file")) == 1
    usd, one = F.col("Total_Dollar_Amount"), F.when(F.col("first"), 1).otherwise(0)
    entry = lambda name, n: F.struct(F.lit(name).alias("fate"), n.cast("long").alias("lines"), (n * usd).alias("usd_total"))
    kept = (equal.withColumn("first", first)
            .select("source_file", F.explode(F.array(entry("published", one), entry("repeated", F.col("n") - one))).alias("e"))
            .select("source_file", "e.*").where(F.col("lines") > 0))

    elsewhere = shipments.where(~in_year_folder(F.col("source_file"))).select("source_file", F.lit("other_folder").alias("fate"), "Total_Dollar_Amount")
    removed = judged.where(F.col("fate") != "kept").select("source_file", "fate", F.col("line.Total_Dollar_Amount"))
    counted = elsewhere.unionByName(removed).select("source_file", "fate", F.lit(1).cast("long").alias("lines"),
                                                    F.col("Total_Dollar_Amount").alias("usd_total"))
    return stored(counted.unionByName(kept).groupBy("source_file", "fate").agg(
        F.sum("lines").alias("lines"), F.sum("usd_total").alias("usd_total")), f"{folder}/record")
