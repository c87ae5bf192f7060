"""Removal of lines that repeat across documents, such as menus, notices and licences.

Lines are compared by a 128-bit hash of their trimmed lower-case text. A hot line costs one row a task
when documents are counted, and Spark splits it over tasks when its occurrences are looked up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffline.llm.blocks import byte_slices
from tariffline.session import new_run_dir

WHITE_SPACE = " \t\n\v\f\r"


def drop_repeated_lines(docs: DataFrame, least_docs: int = 2, least_chars: int = 10) -> DataFrame:
    """Keep a line found in ``least_docs`` documents or more only in the document with the smallest id.

    Returns (doc_id, n_lines, n_dropped, text) for each row of ``docs``; other columns are dropped. Lines are
    compared without white space at their ends and with A-Z as a-z. Only those with ``least_chars`` characters
    or more go, and all their repeats in a document go together. A null text is one empty line. Rows with the
    same id count as one document, and so do rows without an id, which come after all others.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "lines")
    # A row is known by its id and text, so the same row twice gives the same result twice.
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumns(
        {"text_hash": F.xxhash64("text"), "text_bytes": F.octet_length("text")})
    kind = docs.schema["doc_id"].dataType.simpleString()
    (rows.mapInArrow(_line_hashes(least_chars), f"doc_id {kind}, text_hash long, text_bytes int, position int, line binary")
     .write.parquet(f"{folder}/all"))
    lines = spark.read.parquet(f"{folder}/all")
    (lines.select("line", "doc_id").distinct().groupBy("line").agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("first_id"))
     .where(F.col("n_docs") >= least_docs).write.parquet(f"{folder}/repeated"))
    # Between two stored tables Spark can split the occurrences of a hot line over tasks.
    dropped = (lines.join(spark.read.parquet(f"{folder}/repeated"), "line").where(~F.col("doc_id").eqNullSafe(F.col("first_id")))
               .groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), F.col("text_bytes").alias("bytes"))
               .agg(F.collect_set("position").alias("dropped")))
    same = rows.doc_id.eqNullSafe(dropped.id) & (rows.text_hash == dropped.hash) & (rows.text_bytes == dropped.bytes)
    return (rows.join(dropped, same, "left").select("doc_id", "text", "dropped")
            .mapInArrow(_without_lines, f"doc_id {kind}, n_lines long, n_dropped long, text string"))


def _line_hashes(least_chars: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that gives the position and hash of every long enough line of its texts."""
    def hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches):
            lines = pc.split_pattern(part.column("text"), "\n")
            counts = pc.list_value_length(lines).to_numpy()
            keys = pc.ascii_lower(pc.utf8_trim(pc.list_flatten(lines), characters=WHITE_SPACE))
            chosen = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= least_chars)
            owners = np.repeat(np.arange(len(part)), counts)[chosen]
            positions = chosen - (np.cumsum(counts) - counts)[owners]
            digests = [blake2b(key, digest_size=16).digest() for key in keys.take(pa.array(chosen)).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c).take(pa.array(owners)) for c in ("doc_id", "text_hash", "text_bytes")),
                 pa.array(positions, pa.int32()), pa.array(digests, pa.binary())],
                names=["doc_id", "text_hash", "text_bytes", "position", "line"])

    return hashes


def _without_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the lines at the positions listed in ``dropped``."""
    for part in byte_slices(batches):
        lines = pc.split_pattern(part.column("text"), "\n")
        counts = pc.list_value_length(lines).to_numpy().astype(np.int64)
        before = np.concatenate([[0], np.cumsum(counts)])
        n_dropped = pc.fill_null(pc.list_value_length(part.column("dropped")), 0).to_numpy(zero_copy_only=False)
        keep = np.ones(before[-1], bool)
        keep[np.repeat(before[:-1], n_dropped) + pc.list_flatten(part.column("dropped")).to_numpy()] = False
        left = np.concatenate([[0], np.cumsum(counts - n_dropped)])
        kept = pa.ListArray.from_arrays(pa.array(left, pa.int32()), pc.list_flatten(lines).filter(pa.array(keep)))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(counts), pa.array(n_dropped, pa.int64()), pc.binary_join(kept, "\n")],
            names=["doc_id", "n_lines", "n_dropped", "text"])
