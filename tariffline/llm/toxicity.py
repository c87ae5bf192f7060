"""Toxicity scores by logistic regression over hashed words, word pairs and pairs that skip a word.

Words also count by their beginnings, so that inflected forms share what is learned.

The weights are learned with the FTRL-proximal method: every feature has its own learning rate, and
L1 regularisation leaves most weights at zero, so the model is a short list of hashes and weights.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffline.llm.blocks import ALPHANUMERIC, FOLDED, TextBlock, bound_batches, byte_slices, mixed, ngrams
from tariffline.session import new_run_dir
from tariffline.sources.tables import stored

SAMPLE_ROWS = 12_000
BEGINNINGS = (4, 5, 6, 7)
LEAST_TEXTS = 3
_SIEVE = (1 << 20) - 1
_LOW_BITS = np.uint64((1 << 24) - 1)
_SLICE_BYTES = 1 << 20  # a word has seven features of sixteen bytes


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes with their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, block: TextBlock) -> np.ndarray:
        """Probability of toxicity of each text; each feature counts once a text."""
        sieve = np.zeros(_SIEVE + 1, bool)
        sieve[self.features & np.uint64(_SIEVE)] = True
        total = np.full(len(block.offsets) - 1, self.intercept)
        hits, texts = features(block, sieve)
        if len(hits) and len(self.features):
            place = np.minimum(np.searchsorted(self.features, hits), len(self.features) - 1)
            known = self.features[place] == hits
            pairs = np.unique(texts[known] * len(self.features) + place[known])
            np.add.at(total, pairs // len(self.features), self.weights[pairs % len(self.features)])
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def features(block: TextBlock, sieve: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Feature hashes of all texts and the text of each; ``sieve`` keeps those whose low bits it marks."""
    starts, ends = block.word_bounds(ALPHANUMERIC)
    words, offsets = block.hashes(starts, ends, FOLDED), np.searchsorted(starts, block.offsets)
    beginnings = [block.hashes(starts, np.minimum(ends, starts + n), FOLDED) for n in BEGINNINGS]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    skipping = mixed(words[:-2] * np.uint64(3) + words[2:]) if len(words) > 2 else words[:0]
    hashes, texts = [], []
    for grams in (words, *beginnings, ngrams(words, 2), skipping):
        width = len(words) - len(grams)
        keep = text[:len(grams)] == text[width:] if len(grams) else np.zeros(0, bool)
        if sieve is not None:
            keep &= sieve[grams & np.uint64(_SIEVE)]
        hashes.append(grams[keep])
        texts.append(text[:len(grams)][keep])
    return np.concatenate(hashes), np.concatenate(texts)


def train(labelled: DataFrame, docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from at most ``sample_rows`` rows of ``labelled`` (doc_id, toxic) and their texts in ``docs``.

    The rows are picked by a hash of doc_id. Null labels and ids take no part. With no toxic or no
    other text among them, every text gets the share of toxic ones (0 without rows) as its score.
    """
    chosen = (labelled.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(sample_rows))
    spark = docs.sparkSession
    bound_batches(spark)
    rows = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text"),
                  new_run_dir(spark, "toxicity-sample"))
    common = spark.sparkContext.broadcast(_common_bits(rows))

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for labels, texts in _features_by_text(batches):
            found = [x[_marked(common.value, x)].tobytes() for x in texts]
            yield pa.RecordBatch.from_arrays([labels.cast(pa.int32()), pa.array(found, pa.binary())], names=["toxic", "features"])

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, found = [], []
        for batch in batches:
            labels += batch.column("toxic").to_pylist()
            column = batch.column("features")  # the arrays are views of the batch, not copies
            _, offsets, data = column.buffers()
            bounds = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1] // 8
            values = np.frombuffer(data or b"", np.uint64, int(bounds[-1]))
            found += [values[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        keys, weights = ftrl(found, labels)
        found.clear()
        pa.default_memory_pool().release_unused()
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(weights)], names=["feature", "weight"])

    # The sample is bounded, so one task can go through it in order.
    learned = (rows.mapInArrow(extract, "toxic int, features binary").repartition(1)
               .mapInArrow(fit, "feature long, weight double").toArrow())
    keys, weights = np.asarray(learned["feature"]).view(np.uint64), np.asarray(learned["weight"])
    if not len(keys):
        return ToxicityModel(keys, weights, -50.0)
    return ToxicityModel(keys[:-1], weights[:-1], float(weights[-1]))


def _features_by_text(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """The labels of some texts, and each one's distinct features."""
    for part in byte_slices(batches, target=_SLICE_BYTES):
        hashes, texts = features(TextBlock(part.column("text")))
        bounds = np.searchsorted(texts[order := np.argsort(texts, kind="stable")], np.arange(len(part) + 1))
        yield part.column("toxic"), [np.unique(hashes[order[a:b]]) for a, b in zip(bounds[:-1], bounds[1:])]


def _common_bits(rows: DataFrame) -> np.ndarray:
    """A bit for each value of a feature's low bits, set if enough texts have such a feature.

    Most features are in one text only. Without them the rest is small enough for one task.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _features_by_text(batches):
            low, n = np.unique(np.concatenate([np.unique(x & _LOW_BITS) for x in texts]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(low.view(np.int64)).cast(pa.int32()), pa.array(n)], names=["low", "texts"])

    counted = rows.mapInArrow(count, "low int, texts long").groupBy("low").agg(F.sum("texts").alias("texts"))
    words = (counted.where(F.col("texts") >= LEAST_TEXTS).groupBy(F.shiftright("low", 5).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, low & 31)")).alias("bits")).toArrow())  # at most 2 ** 19 rows
    bits = np.zeros((int(_LOW_BITS) + 1) >> 5, np.uint32)
    bits[np.asarray(words["word"])] = np.asarray(words["bits"]).astype(np.uint32)
    return bits


def _marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    low = (hashes & _LOW_BITS).astype(np.uint32)
    return (bits[low >> np.uint32(5)] >> (low & np.uint32(31))) & np.uint32(1) == 1


def ftrl(found: list[np.ndarray], labels: list[int], passes: int = 12, rate: float = 5.0, l1: float = 5.0,
         l2: float = 0.0, least_texts: int = LEAST_TEXTS) -> tuple[np.ndarray, np.ndarray]:
    """Non-zero weights by sorted feature; the last pair is the intercept.

    Features in fewer than ``least_texts`` texts are left out, since they say nothing about others.
    """
    keys, texts = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
    keys = keys[texts >= least_texts]
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in found], dtype=np.int64)])
    places = np.empty(bounds[-1], np.int32)  # one array, whose memory the worker gives back as a whole
    ends = bounds[:-1].copy()
    for i, x in enumerate(found if len(keys) else ()):
        place = np.minimum(np.searchsorted(keys, x), len(keys) - 1)
        place = place[keys[place] == x]
        ends[i] += len(place)
        places[bounds[i]:ends[i]] = place
    order = np.random.default_rng(0).permutation(sorted(range(len(found)), key=lambda i: (len(found[i]), found[i][:8].tobytes())))
    z, n = np.zeros(len(keys)), np.zeros(len(keys))
    toxic = np.clip(np.mean(labels), 1e-3, 1 - 1e-3) if labels else 1e-9
    intercept, seen = np.log(toxic / (1 - toxic)), 1.0
    for _ in range(passes):
        for i in order:
            own = places[bounds[i]:ends[i]]
            w = _weights(z[own], n[own], rate, l1, l2)
            error = 1 / (1 + np.exp(-np.clip(w.sum() + intercept, -50, 50))) - (labels[i] > 0)
            change = (np.sqrt(n[own] + error * error) - np.sqrt(n[own])) / rate
            z[own] += error - change * w
            n[own] += error * error
            seen += error * error
            intercept -= 0.1 * error / np.sqrt(seen)
    w = _weights(z, n, rate, l1, l2)
    used = np.flatnonzero(w)
    return np.append(keys[used], np.uint64(0)), np.append(w[used], intercept)


def _weights(z: np.ndarray, n: np.ndarray, rate: float, l1: float, l2: float) -> np.ndarray:
    return -np.sign(z) * np.maximum(0, np.abs(z) - l1) / ((1 + np.sqrt(n)) / rate + l2)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1 for every whole text; a null text scores as an empty one.

    All rows and columns are kept; an earlier column ``toxicity`` is replaced.
    """
    kept = docs.drop("toxicity")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches, target=_SLICE_BYTES):
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(shared.value.scores(TextBlock(part.column("text"))))],
                                             names=[*part.schema.names, "toxicity"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(score, f"{schema}, toxicity double")
