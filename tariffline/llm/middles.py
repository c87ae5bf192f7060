"""Fill-in-the-middle texts: the middle of a document moves to its end, where a model learns to fill it in.

A text is cut in three, each part gets its sentinel, and the parts change places within one byte
buffer: a rotation by three reversals needs no second copy and is undone by the same steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tariffline.llm.blocks import byte_slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


def rotate(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange ``buffer[start:middle]`` and ``buffer[middle:end]`` in place by three reversals."""
    for low, high in ((start, middle), (middle, end), (start, end)):
        part = memoryview(buffer)[low:high]
        part[:] = bytes(part[::-1])


def unit_starts(text: bytes) -> np.ndarray:
    """Where the text may be cut: the first byte of every run of A-Z and a-z and of every other character."""
    data = np.frombuffer(text, np.uint8)
    letter, first = _LETTER[data], (data & 0xC0) != 0x80
    first[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(first)


def draws(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers below 2**32 that depend on the seed and the document's id only."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


def move_middle(text: bytes, first: int, second: int, form: str) -> bytes:
    """The text cut at two bytes, its parts marked and put in the order of ``form``."""
    buffer = bytearray(text)
    for at, sentinel in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):  # from the end, so that earlier cuts hold
        buffer[at:at] = sentinel
    suffix = second + 6
    rotate(buffer, first + 3 if form == PREFIX_FIRST else 0, suffix, len(buffer))
    return bytes(buffer)


def restore(output: bytes, form: str) -> bytes:
    """The text that ``move_middle`` gave ``output`` for; a plain text is its own."""
    if form == PLAIN:
        return output
    buffer = bytearray(output)
    start = buffer.find(SUFFIX)
    after = buffer.find(MIDDLE if form == PREFIX_FIRST else PREFIX)
    rotate(buffer, start, after, len(buffer))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.rfind(sentinel)
        del buffer[at:at + 3]
    return bytes(buffer)


def move_middles(docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """(doc_id, n_units, form, prefix_chars, middle_chars, output) of every row of ``docs``; other columns are dropped.

    ``percent`` of the texts are cut, at units chosen by the document's id, and ``suffix_first_percent`` of
    these begin with the suffix. The others stay plain, with null lengths, and so do empty texts and those
    that hold a sentinel already. A null text is empty. Rows with the same id and text get the same result.
    """
    def transform(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches):
            out = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").cast(pa.binary()).to_pylist()):
                text, (a, b, cut, order) = text or b"", draws(seed, doc_id)
                starts = unit_starts(text)
                if not text or cut % 100 >= percent or any(s in text for s in (PREFIX, SUFFIX, MIDDLE)):
                    out.append((len(starts), PLAIN, None, None, text))
                    continue
                form = SUFFIX_FIRST if order % 100 < suffix_first_percent else PREFIX_FIRST
                first, second = (int(x) for x in np.append(starts, len(text))[sorted((a % (len(starts) + 1), b % (len(starts) + 1)))])
                chars = [len(text[x:y].decode()) for x, y in ((0, first), (first, second))]
                out.append((len(starts), form, *chars, move_middle(text, first, second, form)))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array(column, kind) for column, kind in zip(zip(*out), kinds)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns[:4], columns[4].cast(pa.string())], names=names)

    names = ["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        transform, f"doc_id {kind}, n_units long, form string, prefix_chars long, middle_chars long, output string")


def restore_texts(moved: DataFrame) -> DataFrame:
    """``moved``, as ``move_middles`` returns it, with the original ``text``, rebuilt from ``output`` and ``form``."""
    def rebuild(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches, "output"):
            outputs = part.column("output").cast(pa.binary()).to_pylist()
            texts = pa.array(map(restore, outputs, part.column("form").to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([*part.columns, texts.cast(pa.string())], names=[*part.schema.names, "text"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in moved.schema)
    return moved.mapInArrow(rebuild, f"{schema}, text string")
