"""Whole-chain checks: the enrichment plan stays in the JVM and the jobs run end to end."""

import contextlib
import dataclasses
import io
import re

import pytest
from pyspark.sql import functions as F

from tariffline import schemas
from tariffline.plans.enrich import NOTEBOOK, EnrichOptions, enrich_shipments
from tariffline.plans.run import notebook_full_rebuild
from tariffline.sources.fx import read_fx_rates
from tariffline.sources.tables import read_table
from tariffline.sources.workbooks import standardize_shipments

NAMES = ("workbook_files", "shipments", "history", "model_catalog", "fx_rates", "dictionary_words")


@pytest.fixture
def odd_tables(spark, data_root):
    return {n: read_table(spark, f"{data_root}/odd", n) for n in NAMES}


def _plan(df, mode="simple"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_enrichment_has_no_python_and_no_cartesian_product(spark, odd_tables):
    t = odd_tables
    # without the intermediate write, so the plan holds the whole chain
    for options, words in ((EnrichOptions(checkpoint=False), None),
                           (dataclasses.replace(NOTEBOOK, checkpoint=False), t["dictionary_words"])):
        kwargs = {"options": options, "words": words}
        out = enrich_shipments(standardize_shipments(t["shipments"]), t["model_catalog"],
                               read_fx_rates(t["fx_rates"]), **kwargs)
        plan = _plan(out)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_enrichment_output_rules(spark, odd_tables):
    t = odd_tables
    out = enrich_shipments(standardize_shipments(t["shipments"]), t["model_catalog"], read_fx_rates(t["fx_rates"]))
    assert out.columns == list(schemas.SHIPMENT_FIELDS + schemas.ENRICHMENT_FIELDS)
    companies = {r[0] for r in t["model_catalog"].select("company").distinct().collect()}
    assert {r[0] for r in out.select("Competitor").distinct().collect()} <= companies
    assert out.where(F.col("Quantity") <= 0).count() == 0
    assert out.where((F.col("Euros_Unit_Price") <= 90) & (F.col("Quantity_Units") != "KGS")).count() == 0
    bitzer = out.where(F.col("Competitor") == "BITZER").select("Detailed_Description").collect()
    assert all(" " not in r[0] for r in bitzer)
    assert out.where(F.col("comp_types").isNull() | F.col("comp_family").isNull()).count() == 0


def test_enrichment_is_stable_under_repartitioning(spark, odd_tables):
    t = odd_tables
    ships = standardize_shipments(t["shipments"])
    a = enrich_shipments(ships, t["model_catalog"], read_fx_rates(t["fx_rates"]))
    b = enrich_shipments(ships.repartition(7), t["model_catalog"], read_fx_rates(t["fx_rates"]))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_notebook_rebuild_makes_integers(spark, odd_tables):
    out = notebook_full_rebuild(odd_tables)
    types = dict(out.dtypes)
    assert all(types[c] != "double" for c in out.columns)
    assert out.where(F.col("Origin_Country") != "").count() == 0


def _formatted_plan(df):
    return _plan(df, "formatted")


def test_monthly_summary_reads_only_its_columns(spark, data_root):
    from tariffline.jobs.history import monthly_model_summary
    plan = _formatted_plan(monthly_model_summary(spark, f"{data_root}/sf0.001"))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read == ["ReadSchema: struct<Date:string,Quantity:double,Total_Euro_Amount:bigint,Competitor:string,"
                    "models:string,comp_types:string>"]
    assert sum(1 for line in plan.splitlines() if re.match(r"\(\d+\) Exchange", line)) == 1


def test_weight_filter_reaches_the_scan(spark, data_root):
    from tariffline.jobs.matching import impute_weight_quantities
    plan = _formatted_plan(impute_weight_quantities(spark, f"{data_root}/sf0.001"))
    assert "In(Quantity_Units, [KGS,KGS ])" in plan
