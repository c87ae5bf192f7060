"""Fill-in-the-middle texts, against a version that cuts strings. All texts are made up."""

import hashlib
import re

from pyspark.sql import functions as F

from tariffline.llm import queries
from tariffline.llm.middles import move_middles, restore, restore_texts, rotate

TEXTS = ["Some words, then more words.", "", None, "a", "é", "日本 語 ok", "x<P>y", "<<S", "a<M", "M>b <", "1\n2\r\n3", "\x00 z", "word " * 40_000, "<"]


def expected(doc_id, text):
    """(units, form, prefix, middle, output) by the rules, with strings."""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text or "", re.S)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, cut, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or cut % 100 >= 90 or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text or ""
    a, b = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if order % 100 < 20:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_middles_move_and_return(spark):
    rows = [(i, TEXTS[i % len(TEXTS)]) for i in range(140)] + [(None, "no id here"), (3, "a"), (3, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"form": F.lit("other"), "output": F.lit(0)})
    found = restore_texts(move_middles(docs)).collect()
    assert sorted(map(repr, ((x.doc_id, *expected(x.doc_id, t), t or "") for (_, t), x in zip(rows, found)))) == sorted(map(repr, map(tuple, found)))
    assert {x.form for x in found} == {"plain", "psm", "spm"}
    assert restore_texts(move_middles(docs.limit(0))).count() == 0
    assert restore(b"<P>left as it is", "plain") == b"<P>left as it is"


def test_rotation_exchanges_neighbours():
    buffer = bytearray(b"..abcXY..")
    rotate(buffer, 2, 5, 7)
    assert buffer == b"..XYabc.."


def test_the_report_hashes_both_texts(spark, scratch_dir):
    spark.createDataFrame([(i, "Two words. More?") for i in range(9)], "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    for x in queries.move_document_middles(spark, scratch_dir).collect():
        n, form, prefix, middle, output = expected(x.doc_id, "Two words. More?")
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (output, "Two words. More?")]
        assert tuple(x) == (x.doc_id, n, form, prefix, middle, *digests)
