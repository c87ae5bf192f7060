"""Packing documents into training sequences of one length with little padding.

Documents are cut into full windows and a rest. The rests are packed by their length histogram:
all combinations of up to three lengths that fill a window are enumerated, non-negative least
squares finds how often each is used, the counts are rounded down, and what is left is packed
greedily. This runs apart in every shard of the pieces, whose size doesn't grow with the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffline.llm.blocks import TextBlock, byte_slices, spans
from tariffline.llm.encoding import encoder
from tariffline.llm.token_files import with_end

SHARD_DOCUMENTS = 60_000
LENGTH_CLASSES = 256
_STEPS = 400


def cut_documents(docs: DataFrame, definition: str, end_id: int, window: int) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens) of the pieces that documents are cut into.

    Every document ends with ``end_id``, so a null or empty text is one piece of one id. ``start``
    counts its ids before the piece, ``doc_tokens`` all its ids. Rows with equal or null ids are
    documents of their own.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches):
            ids, offsets = with_end(*encoder(definition).encode(TextBlock(part.column("text"))), end_id)
            tokens = np.diff(offsets)
            pieces = -(-tokens // window)
            row = np.repeat(np.arange(len(part)), pieces)
            start = spans(np.zeros(len(part), np.int64), pieces) * window
            length = np.minimum(window, tokens[row] - start)
            raw, at = ids.astype("<u4", copy=False), offsets[row] + start
            crc = [zlib.crc32(raw[a:b]) for a, b in zip(at.tolist(), (at + length).tolist())]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(length),
                 pa.array(crc, pa.int64()), pa.array(tokens[row])],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def pack(pieces: DataFrame, window: int, shards: int) -> DataFrame:
    """``pieces`` with the sequence that each lies in (``sequence_id``) and where (``offset``).

    ``pieces`` needs an integer column ``length`` from 1 to ``window``; other columns are kept.
    Sequences hold at most ``window`` tokens without gaps. An empty table stays empty.
    """
    columns = [F.col(c) for c in pieces.columns]
    sharded = pieces.withColumn("_shard", F.pmod(F.xxhash64(*columns), F.lit(shards)))

    def place(table: pa.Table) -> pa.Table:
        sequence, offset = pack_lengths(np.asarray(table["length"]), window)
        base = table["_shard"][0].as_py() << 32
        return (table.drop(["_shard"]).append_column("sequence_id", pa.array(base + sequence))
                .append_column("offset", pa.array(offset)))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return sharded.groupBy("_shard").applyInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, definition: str, end_id: int, window: int = 2048) -> DataFrame:
    """The packed pieces of all documents; see ``cut_documents`` and ``pack`` for the columns."""
    shards = max(1, -(-docs.count() // SHARD_DOCUMENTS))
    return pack(cut_documents(docs, definition, end_id, window), window, shards)


def pack_lengths(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For pieces of the given lengths, the number of the sequence and the offset in it."""
    unit = -(-window // LENGTH_CLASSES)
    classes = -(-lengths // unit)
    top = window // unit
    order = np.argsort(-lengths, kind="stable")
    members = {c: order[classes[order] == c].tolist() for c in np.unique(classes).tolist()}
    sequences: list[list[int]] = [[i] for i in members.pop(top, [])] if window % unit == 0 else []
    histogram = np.zeros(top + 2)
    for c, rows in members.items():
        histogram[c] = len(rows)
    combinations = fillings(np.flatnonzero(histogram), top)
    for combination, count in zip(combinations.tolist(), repeat_counts(combinations, histogram).tolist()):
        parts = [c for c in combination if c]
        count = min(count, *(len(members[c]) // parts.count(c) for c in parts))
        sequences += [[members[c].pop() for c in parts] for _ in range(count)]
    left = sorted((i for rows in members.values() for i in rows), key=lambda i: -lengths[i])
    sequences += best_fit(left, lengths, window)
    sizes = np.fromiter(map(len, sequences), np.int64, len(sequences))
    placed = np.fromiter((i for s in sequences for i in s), np.int64, len(lengths))
    ends = np.cumsum(lengths[placed])
    begins = ends - lengths[placed]
    first = np.cumsum(sizes) - sizes
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    sequence[placed] = np.repeat(np.arange(len(sequences)), sizes)
    offset[placed] = begins - np.repeat(begins[first], sizes)
    return sequence, offset


def fillings(classes: np.ndarray, top: int) -> np.ndarray:
    """Every set of two or three of the length classes that adds up to ``top``; 0 stands for no third."""
    present = np.zeros(top + 1, bool)
    present[0] = True
    present[classes[classes <= top]] = True
    a, b = np.meshgrid(np.arange(1, top), np.arange(1, top), indexing="ij")
    c = top - a - b
    fits = (a >= b) & (b >= c) & (c >= 0) & present[a] & present[b]
    fits[fits] = present[c[fits]]
    return np.stack([a[fits], b[fits], c[fits]], axis=1)


def repeat_counts(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """How often to use each combination: non-negative least squares against the histogram, rounded down.

    Solved by accelerated projected gradients. Column sums of the matrix are at most 3 and row sums
    at most three times the number of combinations that a class is in, which bounds the step.
    """
    if not len(combinations):
        return np.zeros(0, np.int64)
    target = histogram.copy()
    target[0] = 0
    used = np.bincount(combinations[combinations > 0], minlength=len(histogram))
    step = 1 / (3 * max(1, used.max()))
    x = ahead = np.zeros(len(combinations))
    momentum = 1.0
    for _ in range(_STEPS):
        made = np.bincount(combinations.ravel(), np.repeat(ahead, 3), len(histogram))
        made[0] = 0
        new = np.maximum(0, ahead - step * (made - target)[combinations].sum(axis=1))
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / following * (new - x)
        x, momentum = new, following
    return np.floor(x + 1e-6).astype(np.int64)


def best_fit(pieces: list[int], lengths: np.ndarray, window: int) -> list[list[int]]:
    """Pack pieces, longest first, each into the fullest sequence that still holds it."""
    rooms: list[list[list[int]]] = [[] for _ in range(window + 1)]  # open sequences by the room left
    filled = np.zeros(window + 1, bool)
    out = []
    for i in pieces:
        size = int(lengths[i])
        room = size + int(np.argmax(filled[size:]))
        if filled[room]:
            sequence = rooms[room].pop()
            filled[room] = bool(rooms[room])
        else:
            room, sequence = window, []
            out.append(sequence)
        sequence.append(i)
        rooms[room - size].append(sequence)
        filled[room - size] = True
    return out
