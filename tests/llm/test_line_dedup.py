"""Removal of repeated lines, against a plain Python version. All texts are made up."""

import collections
import hashlib

import numpy as np
from pyspark.sql import functions as F

from tariffline.llm import queries
from tariffline.llm.line_dedup import drop_repeated_lines


def expected(rows, least_docs=2, least_chars=10):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(" \t\n\v\f\r").translate(lower)
    holders = collections.defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= least_chars:
                holders[key(line)].add(doc_id)
    first = {k: min((i for i in ids if i is not None), default=None) for k, ids in holders.items() if len(ids) >= least_docs}
    out = collections.Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if key(x) not in first or first[key(x)] == doc_id]
        out[doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    return out


def test_repeated_lines_stay_in_the_first_document(spark):
    r = np.random.default_rng(6)
    pool = [f"Common line number {i}" for i in range(12)] + ["short", "", "ÄRGER IM NETZ", "ärger im netz", " \tPADDED line text\r", "padded LINE text"]
    rows = [(i, "\n".join(pool[x] for x in r.integers(0, len(pool), r.integers(1, 9)))) for i in range(60)]
    rows += [(70, None), (71, ""), (72, "\n\n"), (73, "only here, and here\nonly here, and here"), rows[5], (5, "another text\n" + pool[0]),
             (None, pool[1]), (None, "without an id twice"), (None, "without an id twice\nx"), (80, "\n".join([pool[0]] * 5000 + ["end"]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("dropped", F.lit("kept")).withColumn("line", F.lit(1))
    for limits in ((2, 10), (5, 3)):
        assert collections.Counter(map(tuple, drop_repeated_lines(docs, *limits).collect())) == expected(rows, *limits)
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_the_report_hashes_what_is_left(spark, scratch_dir):
    rows = [(1, "a line of some length\nb"), (2, "A line of some length\nc")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = {tuple(x) for x in queries.drop_lines_of_other_documents(spark, scratch_dir).collect()}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert found == {(1, 2, 0, digest(rows[0][1])), (2, 2, 1, digest("c"))}
