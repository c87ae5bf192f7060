"""Command line: run one job and write its result, or keep a stored history up to date.

    python -m tariffline list
    python -m tariffline job monthly_model_summary --data /data/tables --out /data/out/summary
    python -m tariffline store --data /data/tables --history /data/history
    python -m tariffline run --data /data/tables --history /data/history --out /shared/runs/2026-06

Jobs read the tables of ``--data`` (``<name>.parquet``) and write their result to
``--out`` as Parquet (or CSV with ``--format csv``). ``store`` publishes the table
``history`` as the first snapshot of a stored history. ``run`` adds the newer
shipments to it, or all of them when nothing is stored yet; ``--mode replay``
enriches the last month again and ``--mode late`` adds rows that earlier runs came
too late for. The session is taken from the environment (``spark-submit``
settings) or started locally.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from functools import partial

from pyspark.sql import SparkSession

from tariffline.jobs import cleaning, currency, drift, history, market, matching, quality, review, workbooks
from tariffline.plans import run
from tariffline.sources.snapshots import StoredHistory
from tariffline.sources.tables import read_table
from tariffline.sources.workbooks import ingest_workbooks

_MODULES = (workbooks, cleaning, currency, matching, history, drift, quality, review, market)


def available_jobs() -> dict:
    """Every job function of the ``jobs`` package taking ``(spark, base_dir)``, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and \
                    list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    return SparkSession.builder.appName("tariffline").config("spark.ui.enabled", "false").getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tariffline", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    job = sub.add_parser("job", help="run one job and write its result")
    job.add_argument("name")
    job.add_argument("--data", required=True, help="folder holding <table>.parquet files")
    job.add_argument("--out", required=True, help="output folder (must not exist)")
    job.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    store = sub.add_parser("store", help="publish the table history as a stored history")
    upkeep = sub.add_parser("run", help="bring a stored history up to date")
    for command in (store, upkeep):
        command.add_argument("--data", required=True)
        command.add_argument("--history", required=True, help="folder of the stored history")
    upkeep.add_argument("--out", required=True, help="new folder for this run's outputs")
    upkeep.add_argument("--mode", choices=("new", "replay", "late"), default="new")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name, fn in sorted(jobs.items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    spark = _session()
    if args.command == "job":
        if args.name not in jobs:
            parser.error(f"unknown job {args.name!r}; see 'list'")
        result = jobs[args.name](spark, args.data)
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        else:
            writer.parquet(args.out)
        return 0
    if args.command == "store":
        stored = run.store_history(spark, args.history, read_table(spark, args.data, "history"))
        print(json.dumps({"snapshot": stored.number}))
        return 0
    tables = {n: read_table(spark, args.data, n) for n in ("workbook_files", "shipments", "model_catalog", "fx_rates")}
    shipments = ingest_workbooks(tables["workbook_files"], tables["shipments"], flag_unreadable=True)
    modes = {"new": run.add_new_rows, "replay": run.replay_last_month, "late": partial(run.add_missing_rows, late_only=True)}
    result = modes[args.mode](StoredHistory(spark, args.history), shipments, tables, args.out)
    print(json.dumps({"snapshot": result.history.number, "folder": result.folder, "counts": result.counts}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
