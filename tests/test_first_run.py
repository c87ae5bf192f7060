"""Starting a history from nothing, and giving a stored one new labels."""

from pyspark.sql import functions as F

from tariffline import schemas
from tariffline.plans.enrich import relabel
from tariffline.plans.run import add_new_rows
from tariffline.sources.snapshots import StoredHistory
from tariffline.sources.tables import read_table
from tariffline.sources.workbooks import ingest_workbooks


def run_first(spark, tables, tmp_path):
    shipments = ingest_workbooks(tables["workbook_files"], tables["shipments"])
    return add_new_rows(StoredHistory(spark, str(tmp_path / "history")), shipments, tables, str(tmp_path / "run"))


def test_first_run_publishes_dated_rows_once_and_keeps_undated_ones_apart(spark, data_root, tmp_path):
    names = ("workbook_files", "shipments", "model_catalog", "fx_rates")
    tables = {n: read_table(spark, f"{data_root}/sf0.001", n) for n in names}
    # one undated copy of every tenth line, made up for the test
    undated = tables["shipments"].where("HS_Code % 10 = 0").withColumn("Date", F.lit(None).cast("string"))
    tables["shipments"] = tables["shipments"].union(undated)
    result = run_first(spark, tables, tmp_path)
    history = result.history.read()
    assert history.columns == list(schemas.HISTORY_FIELDS)
    assert history.count() == history.distinct().count() > 0
    assert history.where("Date is null or Total_Euro_Amount is null").count() == 0
    taken = spark.read.parquet(str(tmp_path / "run/taken"))
    assert result.counts["undated_rows"] == taken.where("part = 'undated'").count() > 0


def test_new_rows_keep_their_labels_and_relabelling_twice_changes_nothing(spark, data_root, tmp_path):
    names = ("workbook_files", "shipments", "model_catalog", "fx_rates")
    tables = {n: read_table(spark, f"{data_root}/sf0.001", n) for n in names}
    fresh = run_first(spark, tables, tmp_path).history.read()
    assert relabel(fresh, tables["model_catalog"]).where("relabelled").count() == 0
    stale = fresh.withColumns({"models": F.lit("?"), "comp_types": F.lit("?"), "comp_family": F.lit("?")})
    again = relabel(stale, tables["model_catalog"])
    assert again.where("not relabelled").count() == 0
    assert again.drop("relabelled").exceptAll(fresh).count() == 0
