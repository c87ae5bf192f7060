"""Property checks with generated inputs: matcher against brute force, merge idempotence."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tariffline.operators.incremental import merge_history
from tariffline.operators.matching import match_models
from tests.test_matching import CATALOG, CATALOG_SCHEMA, _longest_brute

FRAGMENTS = ["CSH", "95", "73", "4G", "E-", "30", "Y", "FKX", "HG", "TTS", "300", "MT", "64", "ZR", "144",
             "ANB", "RC2", " ", "_", "x", "kit", "VALVE"]
COMPANIES = ["BITZER", "Bock", "Danfoss", "Copeland/Emerson", "Siam", "Hanbell", "Daikin", "Other"]

descriptions = st.lists(st.tuples(st.sampled_from(COMPANIES),
                                  st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)),
                        min_size=1, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=descriptions)
def test_longest_family_matcher_equals_brute_force(spark, rows):
    catalog = spark.createDataFrame(CATALOG, CATALOG_SCHEMA)
    cat_rows = [r.asDict() for r in catalog.collect()]
    df = spark.createDataFrame(rows, "Competitor string, Detailed_Description string")
    for r in match_models(df, catalog).collect():
        assert (r["models"], r["match_type"], r["comp_family"]) == _longest_brute(
            cat_rows, r["Competitor"], r["Detailed_Description"])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from([1.0, 2.5, None])), max_size=30),
       repeat=st.integers(min_value=1, max_value=3))
def test_merge_is_a_set_union(spark, rows, repeat):
    df = spark.createDataFrame(rows, "k string, q double")
    merged = merge_history(df, *[df] * repeat)
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(set(rows), key=str)
