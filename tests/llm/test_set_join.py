"""Rare shingles are worked out once, though linking reads them twice."""

from tariffline.llm.set_join import _share_rare_shingles


def test_rare_shingles_are_stored_before_they_are_joined(spark):
    sets = spark.createDataFrame([(1, [1, 2, 3, 4]), (2, [1, 2, 3, 4, 5]), (3, [7, 8])], "id long, shingles array<long>")
    links = _share_rare_shingles(sets, 75)
    assert "collect_list" not in links._jdf.queryExecution().toString()
    assert {tuple(r) for r in links.collect()} == {(1, 1), (2, 1)}
