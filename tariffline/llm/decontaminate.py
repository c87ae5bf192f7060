"""Finds benchmark texts in training documents through suffix arrays of the training text.

Each slice of the corpus gets a suffix array of its words. Every suffix of a test item is looked up
in it by binary search, which gives all verbatim matches with their places.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffline.llm.blocks import ALPHANUMERIC, TextBlock, byte_slices, spans

WINDOW = 10
TEST_BLOCK_BYTES = 32 << 20


@dataclass(frozen=True)
class TestSuffixes:
    """The windows of a block of test items: each item's words from every place on, ``width`` at most."""

    vocabulary: np.ndarray  # sorted word hashes
    words: np.ndarray       # word numbers of all items, then ``width`` times -1
    starts: np.ndarray      # where each window begins
    sizes: np.ndarray       # its words
    item: np.ndarray        # the item's number
    place: np.ndarray       # the window's first word in the item


def test_suffixes(texts: pa.Array, width: int) -> TestSuffixes:
    """Windows of ``width`` words; an item with fewer words is one window, one without words has none."""
    words, offsets = TextBlock(texts).words(ALPHANUMERIC)
    vocabulary, numbers = np.unique(words, return_inverse=True)
    lengths = np.diff(offsets)
    windows = np.where(lengths > 0, np.maximum(1, lengths - width + 1), 0)
    item = np.repeat(np.arange(len(lengths)), windows)
    starts = spans(offsets[:-1], windows)
    return TestSuffixes(vocabulary, np.append(numbers, np.full(width, -1)), starts,
                        np.minimum(width, lengths[item]), item, starts - offsets[:-1][item])


def suffix_array(words: np.ndarray, width: int) -> np.ndarray:
    """Positions of ``words`` in the order of the ``width`` words from there on, by prefix doubling."""
    rank, known = words - words.min(), 1
    while known < width:
        following = np.zeros(len(rank), np.int64)
        following[:-known] = rank[known:] + 1
        rank = np.unique(rank * (int(rank.max()) + 2) + following, return_inverse=True)[1]
        known *= 2
    return np.argsort(rank, kind="stable")


def find_ranges(words: np.ndarray, order: np.ndarray, tests: TestSuffixes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For every test window, the part of the suffix array that begins with it."""
    padded = np.append(words, np.full(width, -2))
    bounds = []
    for past_equal in (False, True):
        low, high = np.zeros(len(tests.starts), np.int64), np.full(len(tests.starts), len(order))
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            at, start, size = order[middle], tests.starts[open_], tests.sizes[open_]
            sign = np.zeros(len(open_), np.int64)
            for k in range(width):
                tied = np.flatnonzero((sign == 0) & (k < size))
                if not tied.size:
                    break
                sign[tied] = np.sign(padded[at[tied] + k] - tests.words[start[tied] + k])
            right = (sign < 0) | (past_equal & (sign == 0))
            low[open_[right]] = middle[right] + 1
            high[open_[~right]] = middle[~right]
        bounds.append(low)
    return bounds[0], bounds[1]


def matches_in(block: TextBlock, tests: TestSuffixes, width: int) -> tuple[np.ndarray, ...]:
    """Longest verbatim matches as (text, item, first word in the item, first word in the text, words); and the texts' words."""
    hashes, offsets = block.words(ALPHANUMERIC)
    none = np.zeros(0, np.int64)
    if not len(tests.starts) or not len(hashes):
        return none, none, none, none, none, np.diff(offsets)
    sieve = np.zeros(1 << 20, bool)
    sieve[tests.vocabulary & np.uint64((1 << 20) - 1)] = True
    maybe = np.flatnonzero(sieve[hashes & np.uint64((1 << 20) - 1)])
    numbers = np.full(len(hashes), -1, np.int64)
    place = np.minimum(np.searchsorted(tests.vocabulary, hashes[maybe]), len(tests.vocabulary) - 1)
    numbers[maybe] = np.where(tests.vocabulary[place] == hashes[maybe], place, -1)
    # A match lies within one text and holds words of the test items only; other runs stay out of the array.
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    fresh = np.append(True, (text[1:] != text[:-1]) | (numbers[1:] < 0) | (numbers[:-1] < 0))
    run = np.cumsum(fresh) - 1
    keep = np.flatnonzero((numbers >= 0) & (np.bincount(run)[run] >= tests.sizes.min()))
    if not len(keep):
        return none, none, none, none, none, np.diff(offsets)
    gap = np.append(0, np.cumsum(run[keep[1:]] != run[keep[:-1]]))  # a -1 goes between runs
    words, origin = np.full(len(keep) + gap[-1], -1, np.int64), np.full(len(keep) + gap[-1], -1, np.int64)
    words[np.arange(len(keep)) + gap] = numbers[keep]
    origin[np.arange(len(keep)) + gap] = keep
    order = suffix_array(words, width)
    low, high = find_ranges(words, order, tests, width)
    # Equal windows of an item have the same range. The first stands for all, so repeated words don't multiply.
    found = np.flatnonzero(high > low)
    found = found[np.unique(tests.item[found] * (len(order) + 1) + low[found], return_index=True)[1]]
    window = np.repeat(found, (high - low)[found])
    at = origin[order[spans(low[found], (high - low)[found])]]
    # Windows that follow each other in the text are one longer match.
    sort = np.lexsort((at, tests.item[window]))
    window, at = window[sort], at[sort]
    item, first, size = tests.item[window], tests.place[window], tests.sizes[window]
    begins = np.append(True, (item[1:] != item[:-1]) | (at[1:] != at[:-1] + 1) | (text[at[1:]] != text[at[:-1]]))[:len(at)]
    begin = np.flatnonzero(begins)
    end = np.append(begin[1:], len(at))[:len(begin)] - 1
    where = text[at[begin]]
    return where, item[begin], first[begin], at[begin] - offsets[where], at[end] + size[end] - at[begin], np.diff(offsets)


def find_matches(docs: DataFrame, tests: DataFrame, width: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words`` and ``matches``, an array of (start, words, item_id, item_start).

    ``tests`` has item_id and text. It is taken in blocks of about ``TEST_BLOCK_BYTES``; each is sent
    to all executors and met by one pass over the documents, so any number of items is handled
    without a shuffle. A match is a longest stretch of a text in which every ``width`` words in a row, or
    all words of a shorter item, occur in the item; ``item_start`` is where its first words first do. Null
    texts have no words, and items without words never match. Repeated items match each for itself.
    Earlier columns named n_words or matches are replaced.
    """
    total = tests.agg(F.sum(F.length(F.encode("text", "UTF-8")))).first()[0] or 0
    blocks = 1 + total // TEST_BLOCK_BYTES
    id_type = tests.schema["item_id"].dataType.simpleString()
    match = f"array<struct<start:int, words:int, item_id:{id_type}, item_start:int>>"
    found = docs.drop("n_words", "matches").withColumn("matches", F.array().cast(match))
    for k in range(blocks):
        found = _pass(found, tests.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k), width, match)
    return found


def _pass(docs: DataFrame, tests: DataFrame, width: int, match: str) -> DataFrame:
    block = tests.where("text is not null").select("item_id", "text").toArrow().combine_chunks()
    texts = block["text"].combine_chunks() if len(block) else pa.array([], pa.string())
    shared = docs.sparkSession.sparkContext.broadcast((test_suffixes(texts, width), block["item_id"].to_pylist()))
    kept = [f for f in docs.schema if f.name not in ("matches", "n_words")]

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffixes, ids = shared.value
        for part in byte_slices(batches):
            text, item, item_start, start, words, n_words = matches_in(TextBlock(part.column("text")), suffixes, width)
            found = part.column("matches").to_pylist()
            for t, i, s, a, n in zip(text.tolist(), item.tolist(), item_start.tolist(), start.tolist(), words.tolist()):
                found[t] = [*found[t], {"start": a, "words": n, "item_id": ids[i], "item_start": s}]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(f.name) for f in kept), pa.array(n_words, pa.int64()),
                 pa.array(found, part.schema.field("matches").type)],
                names=[*(f.name for f in kept), "n_words", "matches"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return docs.select(*(f"`{f.name}`" for f in kept), "matches").mapInArrow(
        search, f"{schema}, n_words long, matches {match}")


def matched_words(matches: str = "matches"):
    """The number of words of a text that lie in any of its matches."""
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).alias("upto"))
    return F.aggregate(F.array_sort(matches), start, lambda a, m: F.struct(
        (a.hit + F.greatest(F.lit(0), m.start + m.words - F.greatest(m.start, a.upto))).alias("hit"),
        F.greatest(a.upto, m.start + m.words).alias("upto")), lambda a: a.hit)
