"""Language identification by prediction by partial matching over bytes.

For every language a context tree counts which byte follows the last zero to three bytes. A text's
language is the one whose frozen tree encodes the whole text in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffline.llm.blocks import TextBlock, bound_batches, byte_slices

SAMPLE_ROWS = 2_000
UNKNOWN = "und"
_KINDS = 128  # byte classes: 0 begins a text, 1 holds all rarer bytes
_SAMPLE_SLICE_BYTES = 1 << 20
_SLICE_BYTES = 1 << 18  # each byte needs room for the bits of every language


@dataclass(frozen=True)
class LanguageModel:
    """Frozen trees. ``rows`` maps the last three byte classes to the longest known context."""

    languages: tuple[str, ...]
    classes: np.ndarray  # uint8[256]
    rows: np.ndarray     # int32[_KINDS ** 3]
    bits: np.ndarray     # float32[contexts, _KINDS, languages]

    def code_lengths(self, block: TextBlock) -> np.ndarray:
        """Bits that each language's tree needs for each text."""
        kinds = self.classes[block.data].astype(np.int32)
        contexts = self.rows[_contexts(kinds, block.offsets)]
        total = np.zeros((len(kinds) + 1, len(self.languages)))
        np.cumsum(self.bits[contexts, kinds], axis=0, out=total[1:], dtype=np.float64)
        return np.diff(total[block.offsets], axis=0)


def _contexts(kinds: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The three classes before each byte as one number, nearest last; 0 stands before a text."""
    first = offsets[:-1][offsets[:-1] < len(kinds)]
    before, out = kinds, np.zeros(len(kinds), np.int32)
    for shift in (1, _KINDS, _KINDS * _KINDS):
        before = np.concatenate([before[:1], before[:-1]])
        before[first] = 0
        out += before * shift
    return out


def train(docs: DataFrame, chosen: Column, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from rows where ``chosen`` holds and text and lang aren't null.

    About ``sample_rows`` rows of each language, picked by a hash of the text, are read; only their
    summed counts reach the driver. Without such rows the model knows no language.
    """
    bound_batches(docs.sparkSession)
    known = docs.where(chosen & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))  # one row a language
    sample = (known.join(F.broadcast(sizes), "lang")
              .where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.lit(float(sample_rows << 30)) / F.col("n")))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches, target=_SAMPLE_SLICE_BYTES):
            for lang in part.column("lang").unique():
                block = TextBlock(part.filter(pa.compute.equal(part.column("lang"), lang)).column("text"))
                last = _folded(block.data).astype(np.int64)
                first = block.offsets[:-1][block.offsets[:-1] < len(last)]
                key, before = last, last + 1
                for shift in (9, 18, 27):
                    before = np.concatenate([before[:1], before[:-1]])
                    before[first] = 0
                    key = key + (before << shift)
                keys, n = np.unique(key, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(keys), pa.string()),
                                                  pa.array(keys), pa.array(n)], names=["lang", "gram", "n"])

    grams = (sample.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    return _frozen(grams["lang"].to_pylist(), np.asarray(grams["gram"]), np.asarray(grams["n"]))


def _folded(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data)


def _frozen(langs: list[str], grams: np.ndarray, counts: np.ndarray) -> LanguageModel:
    languages = tuple(sorted(set(langs)))
    language = np.searchsorted(np.array(languages, object), np.array(langs, object)) if langs else np.zeros(0, int)
    classes = np.ones(256, np.uint8)
    frequency = np.bincount(grams & 511, counts, 256)
    common = [b for b in np.argsort(-frequency, kind="stable").tolist() if frequency[b]][:_KINDS - 2]
    classes[common] = np.arange(2, len(common) + 2)
    classes[65:91] = classes[97:123]
    after = classes[grams & 511].astype(np.int64)
    past = [np.where(b := (grams >> s) & 511, classes[np.maximum(b, 1) - 1], 0).astype(np.int64) for s in (9, 18, 27)]

    rows = np.zeros(_KINDS ** 3, np.int32)
    levels = [_code_probabilities(np.full((1, _KINDS, len(languages)), 1 / _KINDS), np.zeros(len(grams), int),
                                  after, language, counts)]
    base, spread = 0, np.zeros(len(grams), np.int64)
    places = np.zeros(1, np.int64)
    for depth, kind in enumerate(past):
        spread = spread + kind * _KINDS ** depth
        contexts, which = np.unique(spread, return_inverse=True)
        parents = np.searchsorted(places, contexts % _KINDS ** depth)
        levels.append(_code_probabilities(levels[-1][parents], which, after, language, counts))
        base += len(levels[-2])
        longer = rows.reshape(-1, _KINDS ** (depth + 1))
        longer[:, contexts] = base + np.arange(len(contexts))
        places = contexts
    return LanguageModel(languages, classes, rows, -np.log2(np.concatenate(levels)).astype(np.float32))


def _code_probabilities(shorter: np.ndarray, context: np.ndarray, after: np.ndarray, language: np.ndarray,
                        counts: np.ndarray) -> np.ndarray:
    """Probabilities of the next class in each context, given those in the context one byte shorter.

    With n bytes seen, d of them distinct, a seen class has count / (n + d). The escape d / (n + d)
    is shared among the unseen classes in proportion to the shorter context, so all add up to 1.
    """
    seen = np.zeros(shorter.shape)
    np.add.at(seen, (context, after, language), counts)
    total, distinct = seen.sum(axis=1, keepdims=True), (seen > 0).sum(axis=1, keepdims=True)
    unseen = np.where(seen > 0, 0, shorter)
    share = unseen.sum(axis=1, keepdims=True)
    escape = np.where(share > 0, distinct, 0)
    escaped = escape * unseen / np.where(share > 0, share, 1)
    return np.where(total > 0, (seen + escaped) / np.maximum(total + escape, 1), shorter)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the language's posterior under equal priors.

    A null text, one without a letter, or any text under a model without languages gets ``und`` and
    0. Of equally good languages the alphabetically first wins. All rows and columns are kept;
    earlier columns of these two names are replaced.
    """
    kept = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in byte_slices(batches, target=_SLICE_BYTES):
            if model.languages:
                bits = model.code_lengths(TextBlock(part.column("text")))
                best = bits.argmin(axis=1)
                score = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
                names = np.array(model.languages, object)[best]
            else:
                names, score = np.full(len(part), UNKNOWN, object), np.zeros(len(part))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(score)],
                                             names=[*part.schema.names, "lang_pred", "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (kept.mapInArrow(predict, f"{schema}, lang_pred string, score double")
            .withColumn("score", F.when(lettered, F.col("score")).otherwise(0.0))
            .withColumn("lang_pred", F.when(lettered, F.col("lang_pred")).otherwise(UNKNOWN)))
