"""Token ids of a corpus in ORC files, ordered by document id.

ORC keeps integers run-length encoded in stripes, each with a row index and a Bloom filter on the
document id. Readers take stripes in parallel and skip those that can't hold a wanted document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tariffline.llm.blocks import TextBlock, byte_slices
from tariffline.llm.encoding import encoder

STRIPE_BYTES = 16 << 20


def with_end(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end_id`` after each text, and the new offsets."""
    return np.insert(ids, offsets[1:], np.uint32(end_id)), offsets + np.arange(len(offsets))


def write_token_files(docs: DataFrame, definition: str, path: str, end_id: int) -> None:
    """Write (doc_id, shard, first, n_tokens, ids) of every document of ``docs`` to ORC files at ``path``.

    Files and the rows in them ascend by doc_id; equal ids follow the order of their texts, and a
    null id comes first. A null text is empty and holds only ``end_id``. ``shard`` numbers the files
    in order and ``first`` counts the ids before the document in its file. Other columns are dropped.
    """
    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, written = TaskContext.get().partitionId(), 0
        for part in byte_slices(batches):
            ids, offsets = with_end(*encoder(definition).encode(TextBlock(part.column("text"))), end_id)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.full(len(part), shard), pa.int32()),
                 pa.array(written + offsets[:-1], pa.int64()), pa.array(np.diff(offsets), pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.view(np.int32)))],
                names=["doc_id", "shard", "first", "n_tokens", "ids"])
            written += len(ids)

    kind = ordered.schema["doc_id"].dataType.simpleString()
    (ordered.mapInArrow(encode, f"doc_id {kind}, shard int, first long, n_tokens long, ids array<int>")
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.stripe.size", STRIPE_BYTES)
     .option("orc.compress", "ZSTD").mode("errorifexists").orc(path))


def read_token_files(spark: SparkSession, path: str, wanted: Column | None = None) -> DataFrame:
    """The stored rows with ``start``, the number of ids of all documents before, in place of ``first``.

    ``wanted`` is a condition on doc_id; it reaches the stripes' statistics and Bloom filters. Only
    the last row of each file is needed to know where the next begins.
    """
    stored = spark.read.orc(path)
    sizes = stored.groupBy("shard").agg(F.sum("n_tokens").alias("size"))  # one row a file
    bases = sizes.select("shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("base"))
    rows = stored if wanted is None else stored.where(wanted)
    return (rows.join(F.broadcast(bases), "shard")
            .select("doc_id", (F.col("base") + F.col("first")).alias("start"), "n_tokens", "ids"))


def with_checksums(rows: DataFrame) -> DataFrame:
    """The rows with ``ids_crc32``, the crc32 of the ids as unsigned little-endian 32-bit integers, for ``ids``."""
    kept = [c for c in rows.columns if c != "ids"]

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values = np.asarray(ids.values).astype("<u4", copy=False)
            bounds = np.asarray(ids.offsets)
            crc = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(crc, pa.int64())],
                                             names=[*kept, "ids_crc32"])

    schema = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in kept)
    return rows.mapInArrow(sums, f"{schema}, ids_crc32 long")
