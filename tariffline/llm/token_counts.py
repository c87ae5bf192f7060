"""Token counts of whole texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffline.llm.blocks import TextBlock, byte_slices
from tariffline.llm.encoding import encoder


def count_tokens(docs: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) of every row's whole text, without added special tokens.

    Texts are encoded in slices of equal bytes; only lengths leave the function. A null text counts
    as empty (0 bytes, 0 tokens); repeated rows and null ids are counted like others; other columns
    are not read. ``definition`` is the tokenizer's JSON text.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches):
            texts = part.column("text")
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()),
                 pa.array(encoder(definition).count(TextBlock(texts)), pa.int64())],
                names=["id", "n_bytes", "n_tokens"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_column)
