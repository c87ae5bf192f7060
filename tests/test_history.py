"""Weight-quantity repair, incremental split, merge, snapshots and drift."""

import datetime as dt
import random

from pyspark.sql import Observation
from pyspark.sql import functions as F

from tariffline import schemas
from tariffline.operators import drift, incremental
from tariffline.operators.imputation import impute_weight_quantities
from tariffline.sources import history as hist
from tariffline.sources.tables import read_table

D = dt.date


# Competitors, types and quantities in these tests are made up.
def test_weight_median_of_both_units(spark):
    df = spark.createDataFrame([("A", "Screw", "KGS", 10.0), ("A", "Screw", "KGS ", 15.0),
                                ("A", "Screw", "NOS", 99.0), ("B", None, "KGS", 4.0), ("B", None, "KGS", None)],
                               "Competitor string, comp_types string, Quantity_Units string, Quantity double")
    got = sorted(map(tuple, impute_weight_quantities(df).collect()), key=str)
    assert got == sorted([("A", "Screw", "KGS", 12.5), ("A", "Screw", "KGS ", 12.5), ("A", "Screw", "NOS", 99.0),
                          ("B", None, "KGS", 4.0), ("B", None, "KGS", 4.0)], key=str)


def test_exact_and_approximate_medians_on_random_groups(spark):
    rng = random.Random(3)
    rows = [(rng.choice("ABC"), "T", "KGS", float(rng.randint(-5, 40))) for _ in range(3001)]
    df = spark.createDataFrame(rows, "Competitor string, comp_types string, Quantity_Units string, Quantity double")
    exact = {r["Competitor"]: r["Quantity"] for r in impute_weight_quantities(df).collect()}
    approx = {r["Competitor"]: r["Quantity"] for r in impute_weight_quantities(df, approximate=True).collect()}
    for g in "ABC":
        vals = sorted(q for c, _, _, q in rows if c == g)
        n = len(vals)
        mid = (vals[(n - 1) // 2] + vals[n // 2]) / 2
        assert exact[g] == mid
        ranks = [i + 1 for i, v in enumerate(vals) if v == approx[g]]
        assert any(abs(r - (n + 1) / 2) <= 0.01 * n for r in ranks)


def test_high_water_mark(spark):
    history = spark.createDataFrame([(D(2024, 3, 31),)], "Date date")
    raw = spark.createDataFrame([(D(2024, 3, 31),), (D(2024, 4, 1),), (None,)], "Date date")
    assert [r[0] for r in incremental.split_increment(raw, history).collect()] == [D(2024, 4, 1)]
    empty = spark.createDataFrame([], "Date date")
    assert incremental.split_increment(raw, empty).count() == 3


def test_replay_keeps_boundary_unless_asked(spark):
    history = spark.createDataFrame([(D(2024, 2, 29),), (D(2024, 3, 31),)], "Date date")
    raw = spark.createDataFrame([(D(2024, 3, 31),), (D(2024, 2, 29),), (D(2024, 3, 1),)], "Date date")
    new, old = incremental.replay_last_month(raw, history)
    assert sorted(r[0] for r in new.collect()) == [D(2024, 3, 1), D(2024, 3, 31)]
    assert sorted(r[0] for r in old.collect()) == [D(2024, 2, 29)]
    _, old_strict = incremental.replay_last_month(raw, history, drop_boundary=True)
    assert old_strict.count() == 0


def test_merge_is_idempotent_and_nulls_equal(spark, data_root):
    h = read_table(spark, f"{data_root}/odd", "history").select(*schemas.HISTORY_FIELDS)
    once = incremental.merge_history(h)
    twice = incremental.merge_history(once, h.sample(fraction=0.3, seed=1))
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0
    pair = spark.createDataFrame([(None, "x"), (None, "x"), ("", "x")], "a string, b string")
    assert incremental.merge_history(pair).count() == 2


def exchanged(df):
    """The rows of ``df`` and the bytes that its exchanges moved."""
    def size(node):
        own = node.metrics().apply("dataSize").value() if node.nodeName() == "Exchange" else 0
        return own + sum(size(node.children().apply(i)) for i in range(node.children().size()))

    adaptive = df.sparkSession.conf.get("spark.sql.adaptive.enabled")
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df.collect(), size(df._jdf.queryExecution().executedPlan())
    finally:
        df.sparkSession.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_only_rows_that_may_be_equal_are_exchanged(spark):
    text = F.repeat(F.format_string("line %d ", "id"), F.lit(40))
    wide = lambda first, last: spark.range(first, last).select(
        text.alias("text"), F.lit(None).cast("string").alias("Quantity_Units"), F.lit(0.0).alias("Quantity"),
        F.lit(2024).alias("Year"), F.lit(1).alias("Month"))
    rows = wide(0, 2000).union(wide(0, 5)).union(wide(0, 5).withColumn("Quantity", F.lit(-0.0)))
    kept, moved = exchanged(incremental.distinct_rows(rows))
    merged, all_bytes = exchanged(incremental.merge_history(rows))
    assert sorted(kept) == sorted(merged) and len(kept) == 2000
    assert moved < all_bytes / 4
    new, moved = exchanged(incremental.without_known(wide(0, 2000), wide(1990, 4000)))
    assert sorted(new) == sorted(wide(0, 1990).collect())
    assert moved < all_bytes / 2


def test_latest_period_takes_year_and_month_together(spark):
    df = spark.createDataFrame([(D(2024, 12, 5),), (D(2025, 1, 3),)], "Date date")
    assert tuple(incremental.latest_period(df).first()) == (2025, 1)


def test_snapshot_round_trip_is_stable(spark, data_root, scratch_dir):
    h = read_table(spark, f"{data_root}/odd", "history")
    first = hist.write_history_snapshot(hist.history_snapshot(h), f"{scratch_dir}/a")
    second = hist.write_history_snapshot(hist.history_snapshot(first), f"{scratch_dir}/b")
    assert first.count() == second.count()
    assert first.exceptAll(second).count() == 0
    assert dict(first.dtypes)["Date"] == "date"


def _daily(spark, rows):
    return spark.createDataFrame(rows, "Competitor string, models string, Date date, Quantity double, "
                                       "Total_Dollar_Amount long")


def test_drift_band(spark):
    base = _daily(spark, [("A", "M", D(2024, 1, d), q, 100) for d, q in ((1, 8.0), (2, 10.0), (3, 12.0))])
    calm = _daily(spark, [("A", "M", D(2024, 2, 1), 12.0, 100)])
    loud = _daily(spark, [("A", "M", D(2024, 2, 1), 13.0, 100)])
    assert drift.detect_drift(drift.compare_periods(base, calm)).count() == 0
    assert drift.detect_drift(drift.compare_periods(base, loud)).count() == 1


def test_drift_needs_two_baseline_days_and_both_sides(spark):
    one_day = _daily(spark, [("A", "M", D(2024, 1, 1), 8.0, 100)])
    new = _daily(spark, [("A", "M", D(2024, 2, 1), 80.0, 900), ("B", "M", D(2024, 2, 1), 1.0, 1)])
    compared = drift.compare_periods(one_day, new)
    assert compared.count() == 1
    assert drift.detect_drift(compared).count() == 0


def test_valid_history_drops_unparsable_dates(spark):
    df = spark.createDataFrame([("2025-02-30",), ("n/a",), ("",), ("#VALUE!",), ("2025-02-03",), (None,)], "Date string")
    obs = Observation("t")
    kept = hist.read_history_valid(df, obs)
    assert [r[0] for r in kept.collect()] == [D(2025, 2, 3)]
    assert obs.get["dropped_rows"] == 5
    assert kept.where(F.col("Date").isNull()).count() == 0


def test_batch_drift_against_brute_force(spark):
    import statistics
    rows_hist = [("A", "M", D(2024, 1, d), q, u) for d, q, u in ((2, 8.0, 90), (3, 10.0, 100), (4, 12.0, 110))]
    rows_hist += [("A", "M", D(2023, 9, 1), 500.0, 5000), ("B", "N", D(2024, 1, 3), 1.0, 10)]
    rows_new = [("A", "M", D(2024, 2, 1), 13.0, 100), ("A", "M", D(2024, 2, 1), 1.0, 5), ("B", "N", D(2024, 2, 2), 1.0, 10)]
    flagged = {(r["Competitor"], r["models"]) for r in
               drift.drift_between(_daily(spark, rows_new), _daily(spark, rows_hist)).collect()}
    expected = set()
    latest = max(r[2] for r in rows_hist)
    cut = D(latest.year, latest.month - 3, latest.day) if latest.month > 3 else D(latest.year - 1, latest.month + 9, latest.day)
    for key in {(r[0], r[1]) for r in rows_new}:
        def daily(rows):
            sums = {}
            for c, m, d, q, u in rows:
                if (c, m) == key:
                    a = sums.setdefault(d, [0.0, 0])
                    a[0] += q
                    a[1] += u
            return list(sums.values())
        old = daily([r for r in rows_hist if r[2] > cut])
        new = daily(rows_new)
        if len(old) < 2 or not new:
            continue
        for i in (0, 1):
            mean, sd = statistics.mean(v[i] for v in old), statistics.stdev(v[i] for v in old)
            cur = statistics.mean(v[i] for v in new)
            if cur > mean + sd or cur < mean - sd:
                expected.add(key)
    assert flagged == expected == {("A", "M")}


def test_drift_with_empty_history_uses_the_batch(spark):
    batch = _daily(spark, [("A", "M", D(2024, 2, d), float(d), 10) for d in (1, 2, 3)])
    empty = _daily(spark, [])
    assert drift.drift_between(batch, empty).count() == 0


def test_period_report_files_fit_a_sheet(spark, scratch_dir):
    import glob
    from tariffline.sources.reports import write_period_report
    rows = [(2024, 1, f"r{i}") for i in range(5)] + [(2024, 2, "x")]
    df = spark.createDataFrame(rows, "Year int, Month int, v string")
    write_period_report(df, f"{scratch_dir}/rep", sheet_rows=3)
    jan = glob.glob(f"{scratch_dir}/rep/report_year=2024/report_month=1/*.csv")
    counts = [sum(1 for _ in open(f)) - 1 for f in jan]
    assert sum(counts) == 5 and max(counts) <= 2
    back = spark.read.option("header", True).csv(f"{scratch_dir}/rep")
    assert back.where(F.col("report_month") == 2).first()["v"] == "x"


def test_history_csv_keeps_spaces_and_line_breaks(spark, scratch_dir):
    df = spark.createDataFrame([("KGS ", " lead", ""), (None, "multi\nline", "x")], "u string, d string, e string")
    hist.write_history_csv(df, f"{scratch_dir}/csv")
    back = hist.read_history_csv(spark, f"{scratch_dir}/csv")
    # CSV has no null marker: empty text reads back as null, which is why the state is kept in Parquet
    assert sorted(map(tuple, back.collect()), key=str) == sorted([("KGS ", " lead", None), (None, "multi\nline", "x")],
                                                                  key=str)


def test_bucketed_median_across_bucket_edges(spark):
    from tariffline.operators.imputation import exact_group_medians
    rng = random.Random(11)
    rows = [("hot", "T", float(rng.choice([rng.randint(0, 50), rng.randint(0, 5000), 7]))) for _ in range(4000)]
    rows += [("even", None, v) for v in (1.0, 2.0, 3.0, 10.0)] + [("one", "T", 5.0)]
    df = spark.createDataFrame(rows, "Competitor string, comp_types string, Quantity double")
    for buckets in (2, 3, 7, 256):
        got = {(r["Competitor"], r["comp_types"]): r["_median"]
               for r in exact_group_medians(df, buckets=buckets).collect()}
        for key in got:
            vals = sorted(q for c, t, q in rows if (c, t) == key)
            n = len(vals)
            assert got[key] == (vals[(n - 1) // 2] + vals[n // 2]) / 2, (buckets, key)
        assert len(got) == 3


def test_empty_snapshot_reads_back_empty(spark, data_root, scratch_dir):
    h = read_table(spark, f"{data_root}/odd", "history").limit(0)
    out = hist.write_history_snapshot(hist.history_snapshot(h), f"{scratch_dir}/empty")
    assert out.count() == 0 and out.columns == list(schemas.HISTORY_FIELDS)


def test_one_pass_comparison_equals_two_windows(spark, data_root):
    h = hist.read_history_valid(read_table(spark, f"{data_root}/odd", "history"))
    baseline, current = drift.split_periods(h)
    two = drift.compare_periods(baseline, current)
    one = drift.compare_recent(h)
    cols = two.columns
    rnd = [F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in two.dtypes]
    assert one.select(*cols).select(*rnd).exceptAll(two.select(*rnd)).count() == 0
    assert two.select(*rnd).exceptAll(one.select(*cols).select(*rnd)).count() == 0
