"""Vectorised handling of the texts in Arrow batches: slices by bytes, words, hashes, n-grams.

Words are compared by 64-bit hashes of their bytes, so a million distinct words collide with a
probability of about 3e-8.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 4 << 20
PORTIONED_BYTES = 1 << 30  # tables of fewer text bytes are handled in the smallest portions
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_LONG = 200  # bytes from which on a polynomial hash could meet regular texts that it can't tell apart
_SEGMENT = 1 << 17
_BASE = 0x9E3779B97F4A7C15 | 1
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWER = _powers(_BASE, _SEGMENT + 1)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), _SEGMENT + 1)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)

#: Byte codes with A-Z equal to a-z, and with every byte different.
FOLDED = _BYTE_CODES.copy()
FOLDED[65:91] = FOLDED[97:123]
EXACT = _BYTE_CODES

#: Which bytes belong to words: all but ASCII white space; only digits, a-z, A-Z and non-ASCII.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


def byte_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                target: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches' rows in slices of about ``target`` text bytes; a longer text comes alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + target, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def bound_batches(spark: SparkSession) -> None:
    """Let Spark hand texts to Python in batches of 8 MB, unless the session has a limit other than the default.

    A batch is held several times over, by Spark and by Python, in every task of an executor.
    """
    if spark.conf.get(_BATCH_LIMIT).rstrip("b") == str(64 << 20):
        spark.conf.set(_BATCH_LIMIT, str(8 << 20))


def small(numbers: np.ndarray) -> np.ndarray:
    """The same whole numbers from 0 on in their smallest type; below 65,536 they are sorted digit by digit, which is quicker."""
    return numbers.astype(np.min_scalar_type(int(numbers.max()))) if len(numbers) else numbers


def sort_order(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Positions by ``groups`` (whole numbers from 0 on) and, within a group, by ``values``; equal ones in any order."""
    order = np.argsort(values)
    return order[np.argsort(small(groups)[order], kind="stable")]


def portion(total: int, least: int, most: int) -> int:
    """How many of ``total`` text bytes to handle at once: ``least``, but more in larger tables, up to ``most``.

    Where every slice of texts sends a row to every bucket, portions of a fixed size would let the
    number of rows grow with the square of the table.
    """
    return max(least, min(most, total * least // PORTIONED_BYTES))


class TextBlock:
    """The bytes of a string column, with where each text begins; a null is an empty text."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        self.data = np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]]
        self.offsets = bounds - bounds[0]

    def words(self, inside: np.ndarray, codes: np.ndarray = FOLDED) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the words in order, and the number of words before each text."""
        starts, ends = self.word_bounds(inside)
        return self.hashes(starts, ends, codes), np.searchsorted(starts, self.offsets)

    def word_bounds(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and past-the-end byte of every maximal run of word bytes within a text."""
        member = inside[self.data]
        fresh = np.zeros(len(member) + 1, bool)
        fresh[self.offsets] = True
        begins, stops = member.copy(), member
        begins[1:] &= ~member[:-1] | fresh[1:-1]
        stops[:-1] &= ~member[1:] | fresh[1:-1]
        return np.flatnonzero(begins), np.flatnonzero(stops) + 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range; ranges are in order and don't overlap."""
        out = np.empty(len(starts), np.uint64)
        at = 0
        while at < len(starts):
            base = starts[at]
            stop = int(np.searchsorted(ends, base + _SEGMENT, "right"))
            if stop <= at:  # one word longer than a segment
                at += 1
                continue
            values = codes[self.data[base:ends[stop - 1]]]
            total = np.zeros(len(values) + 1, np.uint64)
            np.cumsum(values * _POWER[:len(values)], out=total[1:])
            low, high = starts[at:stop] - base, ends[at:stop] - base
            out[at:stop] = (total[high] - total[low]) * _INVERSE[low]
            at = stop
        for i in np.flatnonzero(ends - starts > _LONG).tolist():
            out[i] = self._long_hash(starts[i], ends[i], codes)
        return mixed(out)

    def _long_hash(self, start: int, end: int, codes: np.ndarray) -> int:
        digest = blake2b(digest_size=8)
        for low in range(start, end, _SEGMENT):
            digest.update(codes[self.data[low:min(end, low + _SEGMENT)]].tobytes())
        return int.from_bytes(digest.digest(), "little")


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for the ``n`` words from each position on; the last n - 1 positions have none."""
    size = max(0, len(words) - n + 1)
    out = np.full(size, n, np.uint64)
    for k in range(n):
        out = mixed(out + words[k:k + size]) if k else out * _MIX + words[:size]
    return out


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every range, one after the other."""
    if not len(lengths):
        return np.zeros(0, np.int64)
    before = np.cumsum(lengths) - lengths
    return np.arange(before[-1] + lengths[-1]) + np.repeat(starts - before, lengths)
