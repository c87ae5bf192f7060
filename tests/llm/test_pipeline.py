"""The filtering stages of the corpus pipeline on rows with nulls, repeats and clashing names. All texts are made up."""

import numpy as np

import corpus_pipeline as pipeline


def test_filtering_stages_keep_clean_rows_as_they_are(spark, scratch_dir):
    r = np.random.default_rng(8)
    prose = lambda words: " ".join(r.choice(words.split(), 60))
    rows = [(i, prose("river stone walk under bridge green leaf open road morning small house"), "en") for i in range(40)]
    rows += [(i, prose("zug wagen strecke bahn gleis halle fahrt karte abend stadt licht platz"), "de") for i in range(40, 80)]
    rows += [rows[3], (None, rows[5][1] + " and a different end", None), (90, None, "en"), (91, "", None), (92, "12 34 56", "en")]
    question = "which of these ten words in a row can be found here"
    rows += [(93, f"{rows[7][1]} {question} {rows[9][1]}", "en")]
    clashing = ("score", "lang_pred", "toxicity", "n_words", "matches")
    docs = spark.createDataFrame([(*row, *(f"{c} of {row[0]}" for c in clashing)) for row in rows],
                                 "doc_id long, text string, lang string, " + ", ".join(f"{c} string" for c in clashing))
    spark.createDataFrame([(i, 0) for i in range(80)], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([("q1", question), ("q2", None)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    stages = dict(pipeline.STAGES)
    given = sorted(map(repr, docs.where("doc_id is null or doc_id < 90 or doc_id = 93").collect()))
    for name in ("language", "toxicity"):
        docs = stages[name](spark, docs, scratch_dir)
        assert sorted(map(repr, docs.collect())) == given, name
    docs = stages["near duplicates"](spark, docs, scratch_dir)
    assert docs.where("doc_id = 3").count() == 1
    clean = stages["decontamination"](spark, docs, scratch_dir)
    assert clean.columns == docs.columns and clean.where("doc_id = 93").count() == 0
    assert clean.count() == docs.count() - 1 and clean.where("score <> concat('score of ', doc_id)").count() == 0
