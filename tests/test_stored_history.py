"""The stored history and the runs that keep it up to date, against the same rules applied to whole tables."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tariffline import schemas
from tariffline.operators.filters import exclude_car_makers
from tariffline.operators.incremental import add_year_month, merge_history
from tariffline.plans import run
from tariffline.plans.enrich import enrich_shipments
from tariffline.plans.load import ingest_files
from tariffline.sources.fx import read_fx_rates
from tariffline.sources.history import read_history_valid
from tariffline.sources.snapshots import StoredHistory
from tariffline.sources.tables import read_table
from tariffline.sources.workbooks import ingest_workbooks

D = dt.date


def history_rows(spark, rows):
    """Full history rows from (date, competitor, quantity, unit); the other columns are null."""
    given = spark.createDataFrame(rows, "Date date, Competitor string, Quantity double, Quantity_Units string")
    return add_year_month(given).select(*(
        F.col(c) if c in ("Date", "Competitor", "Quantity", "Quantity_Units", "Year", "Month")
        else F.lit(None).cast(schemas.HISTORY_TYPES.get(c, "string")).alias(c) for c in schemas.HISTORY_FIELDS))


def test_only_named_months_are_replaced_and_read(spark, scratch_dir):
    empty = StoredHistory(spark, f"{scratch_dir}/h")
    assert empty.number == 0 and empty.read().count() == 0 and empty.latest_date() is None
    first = empty.replace((), history_rows(spark, [(D(2024, 1, 5), "A", 1.0, None), (D(2024, 2, 1), "B", None, None), (D(2024, 3, 9), "C", 1.0, None)]))
    second = first.replace(["2024-02", "2024-03"], history_rows(spark, [(D(2024, 2, 2), "D", 4.0, "KGS ")]))
    assert sorted(r.Competitor for r in second.read().collect()) == ["A", "D"]
    assert sorted(r.Competitor for r in first.read().collect()) == ["A", "B", "C"]  # an earlier snapshot stays readable
    assert second.latest_date() == D(2024, 2, 2) and second.latest_date(D(2024, 2, 1)) == D(2024, 1, 5)
    files = second.read(["2024-02"]).inputFiles()
    assert files and all("stored_month=2024-02" in f for f in files)
    with pytest.raises(ValueError, match="2024-01"):
        second.replace(["2024-02"], history_rows(spark, [(D(2024, 1, 2), "E", 4.0, None)]))
    assert second.replace(second.runs, second.read().limit(0)).read().count() == 0
    assert StoredHistory(spark, f"{scratch_dir}/h").number == 3


def test_only_the_first_of_two_runs_publishes(spark, scratch_dir):
    start = StoredHistory(spark, scratch_dir)
    start.replace((), history_rows(spark, [(D(2024, 1, 5), "A", 1.0, None)]))
    with pytest.raises(RuntimeError, match="another run"):
        start.replace((), history_rows(spark, [(D(2024, 1, 5), "B", 1.0, None)]))
    assert [r.Competitor for r in StoredHistory(spark, scratch_dir).read().collect()] == ["A"]


@pytest.fixture(scope="module")
def case(spark, data_root, tmp_path_factory):
    """Small whole tables, the ingested shipments and a scheduled run on the stored history."""
    t = {n: read_table(spark, f"{data_root}/sf0.001", n) for n in ("workbook_files", "shipments", "history", "model_catalog", "fx_rates", "workbook_contents")}
    folder = str(tmp_path_factory.mktemp("runs"))
    shipments = ingest_workbooks(t["workbook_files"], t["shipments"], flag_unreadable=True)
    stored = run.store_history(spark, f"{folder}/history", t["history"])
    return t, shipments, stored, run.add_new_rows(stored, shipments, t, f"{folder}/run"), folder


def enriched(t, rows):
    return add_year_month(enrich_shipments(rows, t["model_catalog"], read_fx_rates(t["fx_rates"]))).select(*schemas.HISTORY_FIELDS)


def same(a, b):
    b = b.select(*(F.col(c).cast(kind) for c, kind in a.dtypes))
    return a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_the_scheduled_run_adds_newer_rows_once(spark, case):
    t, shipments, stored, result, folder = case
    valid = read_history_valid(t["history"]).select(*schemas.HISTORY_FIELDS)
    newer = exclude_car_makers(shipments).where(F.col("Date") > valid.agg(F.max("Date")).first()[0])
    assert same(result.history.read(), merge_history(valid, enriched(t, newer)))
    counts = {r.measure: r.rows for r in spark.read.parquet(f"{folder}/run/counts").collect()}
    assert counts == result.counts and counts["batch_rows"] == newer.count() > 0
    parts = ("car_maker", "unreadable_date", "undated", "skipped", "batch")
    assert sum(counts[f"{p}_rows"] for p in parts) == counts["raw_rows"] == shipments.count()
    again = run.add_new_rows(result.history, shipments, t, f"{folder}/again")
    assert again.counts["added_rows"] == 0 and same(again.history.read(), result.history.read())
    reported = spark.read.option("header", True).csv(f"{folder}/run/report")
    assert reported.count() == result.history.read({f"{d:%Y-%m}" for (d,) in newer.select("Date").distinct().collect()}).count()


def test_a_replay_replaces_the_last_month(case):
    t, shipments, stored, _, folder = case
    before, rows = StoredHistory(stored.spark, stored.path), exclude_car_makers(shipments)
    cut = rows.agg(F.add_months(F.max("Date"), -1)).first()[0]
    once = run.replay_last_month(before, shipments, t, f"{folder}/replay")
    expected = merge_history(before.read().where(F.col("Date") <= cut), enriched(t, rows.where(F.col("Date") > cut)))
    assert same(once.history.read(), expected)
    twice = run.replay_last_month(once.history, shipments, t, f"{folder}/replay-2")
    assert same(twice.history.read(), expected)


def plain(row):
    """A row as the comparison with known rows sees it."""
    weight = row.Quantity_Units in ("KGS", "KGS ")
    return tuple(None if v == "" or (weight and c == "Quantity") else v for c, v in row.asDict().items())


@pytest.mark.parametrize("source", ["late rows", "files"])
def test_missing_rows_are_added_once(spark, case, source):
    t, shipments, _, _, folder = case
    name = source.replace(" ", "-")
    stored = run.store_history(spark, f"{folder}/{name}-history", t["history"])
    if source == "files":
        files = ingest_files(t["workbook_contents"].select("file_path", "modified_at", "content"), f"{folder}/{name}-decoded")
        assert files.rejected.count() > 0
        rows = wanted = files.rows
        wanted = exclude_car_makers(wanted).where("Date is not null")
    else:
        rows = shipments
        wanted = exclude_car_makers(shipments).where(F.col("Date") <= stored.latest_date())
    result = run.add_missing_rows(stored, rows, t, f"{folder}/{name}", late_only=source != "files")
    before = stored.read().collect()
    known = {plain(r) for r in before}
    added = {tuple(r) for r in enriched(t, wanted).collect() if plain(r) not in known}
    assert added and Counter(map(tuple, result.history.read().collect())) == Counter(map(tuple, before)) + Counter(added - {tuple(r) for r in before})
    assert result.counts["added_rows"] == len(added)
    again = run.add_missing_rows(result.history, rows, t, f"{folder}/{name}-again", late_only=source != "files")
    assert again.counts["added_rows"] == 0 and again.counts["known_rows"] > 0


def test_a_date_without_a_rate_stops_the_run(case):
    t, shipments, stored, _, folder = case
    short = dict(t, fx_rates=t["fx_rates"].where("rate_date < '2026-05-01'"))  # a rate file that ends early
    with pytest.raises(Exception, match="no exchange rate for the shipment date 2026-0"):
        run.add_new_rows(stored, shipments, short, f"{folder}/unpriced")
