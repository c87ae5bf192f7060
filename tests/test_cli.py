"""The command line runs a job end to end and writes its result."""

import json

from tariffline.__main__ import available_jobs, main
from tariffline.sources.snapshots import StoredHistory


def test_lists_every_job():
    jobs = available_jobs()
    assert {"monthly_model_summary", "enrich_shipments", "unit_price_bands", "ingest_workbooks"} <= set(jobs)


def test_job_writes_its_result(spark, data_root, scratch_dir):
    out = f"{scratch_dir}/summary"
    assert main(["job", "monthly_model_summary", "--data", f"{data_root}/sf0.001", "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.count() > 0 and "eur_total" in written.columns
    csv_out = f"{scratch_dir}/shares"
    assert main(["job", "value_shares", "--data", f"{data_root}/sf0.001", "--out", csv_out, "--format", "csv"]) == 0
    assert spark.read.option("header", True).csv(csv_out).count() > 0


def test_a_stored_history_is_kept_up_to_date(spark, data_root, scratch_dir, capsys):
    def call(*args):
        assert main([*args, "--data", f"{data_root}/odd", "--history", f"{scratch_dir}/history"]) == 0
        return json.loads(capsys.readouterr().out.strip().splitlines()[-1])

    assert call("store")["snapshot"] == 1
    before = StoredHistory(spark, f"{scratch_dir}/history").read().count()
    first = call("run", "--out", f"{scratch_dir}/new")
    assert first["counts"]["raw_rows"] > first["counts"]["batch_rows"] >= first["counts"]["added_rows"] > 0
    assert StoredHistory(spark, f"{scratch_dir}/history").read().count() == before + first["counts"]["added_rows"]
    assert call("run", "--out", f"{scratch_dir}/late", "--mode", "late")["snapshot"] == 3
