"""Prepares a training corpus from the table ``documents``, stage by stage.

Each stage reads what the one before kept. ``run`` writes every stage's rows to a new folder under
``spark.checkpoint.dir`` and reads them again, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffline.llm import decontaminate, language, toxicity
from tariffline.llm.encoding import default_tokenizer, tokenizer_json
from tariffline.llm.packing import pack_documents
from tariffline.llm.queries import fold
from tariffline.llm.set_join import keep_one_of_each_group
from tariffline.session import new_run_dir
from tariffline.sources.tables import read_table

LEAST_LANGUAGE_SCORE = 0.5
TOXIC_SCORE = 0.7


def passing(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: Column) -> DataFrame:
    """The rows of ``docs`` whose judged form meets ``condition``, repeated rows and null ids included.

    Columns other than doc_id and text step aside meanwhile, so that none clashes with what ``judge`` adds.
    """
    names = [c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(docs.columns)]
    return judge(docs.toDF(*names)).where(condition).select(names).toDF(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those that no learned language explains better than all others."""
    model = language.train(docs, F.lit(True))
    known = (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return passing(docs, lambda rows: language.identify(rows, model), known)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic under a model of the labelled ones."""
    labels = read_table(spark, sf_dir, "labels").where(fold(3) != 1)
    model = toxicity.train(labels, docs)
    return passing(docs, lambda rows: toxicity.score_toxicity(rows, model), F.col("toxicity") < TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten or more words in a row, or all words, of a benchmark item."""
    items = read_table(spark, sf_dir, "benchmark")
    return passing(docs, lambda rows: decontaminate.find_matches(rows, items), F.size("matches") == 0)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the remaining documents in training sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_json(default_tokenizer("word_bpe_49k.json")), end_id=1)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_texts),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's rows."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_run_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
