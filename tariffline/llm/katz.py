"""Scores texts with a Katz back-off model of word pairs that is learned from the same corpus.

Counts are Good-Turing discounted, and what a context's discounts set free is spread over the words
not seen after it in proportion to their own probability, so every context's probabilities add up to
one. A word's occurrences are joined with their counts bucket by bucket: occurrences travel as packed
arrays, and each bucket holds all pairs of its contexts, or of its share of a frequent one.

Discounts are known only once all pairs are counted. So each bucket first stores its part of the model,
what each text's score holds besides discounts, and the tokens that back off with their contexts. The
discounts, estimated once over all buckets, then complete the scores from these tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffline.llm.blocks import NOT_SPACE, TextBlock, byte_slices, mixed, portion, small, sort_order
from tariffline.session import new_run_dir

BUCKET_BYTES, MOST_BUCKET_BYTES = 6 << 20, 18 << 20
PART_PAIRS = 400_000
KNOWN_WORDS = 1 << 20
DISCOUNTED = 5
BEGIN, END = np.uint64(1), np.uint64(2)
_ALL = np.uint64(0)  # stands for all contexts together
_SUMMARY = DISCOUNTED + 3
_SLICE_BYTES, _MOST_SLICE_BYTES = 4 << 20, 16 << 20
_ARRAYS = ("contexts", "runs", "words", "counts", "texts", "slices", "sums")


@dataclass(frozen=True)
class WordStatistics:
    """Totals of the training texts, and the counts of frequent words, which every task knows."""

    tokens: int
    types: int
    discounts: np.ndarray  # by count, 0 to DISCOUNTED
    unknown: float         # probability of all unseen words together
    scale: float           # turns a discounted count into a probability
    words: np.ndarray      # sorted hashes of frequent words
    counts: np.ndarray
    wide: np.ndarray       # sorted hashes of contexts too frequent for one bucket
    wide_totals: np.ndarray

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Of words by their count in training; 0 stands for any unseen word."""
        return np.where(counts > 0, discounted(counts, self.discounts) * self.scale, self.unknown)

    def baseline(self, counts: np.ndarray) -> np.ndarray:
        """log10 of the add-half estimate of a word's probability."""
        return np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.types + 1)))


def discounts(types: np.ndarray) -> np.ndarray:
    """Katz's factors for the counts 1 to DISCOUNTED; ``types[r]`` is how many grams occur r times.

    Where few grams make the estimate useless, half an occurrence is taken off.
    """
    r = np.arange(1, DISCOUNTED + 1)
    with np.errstate(all="ignore"):
        beyond = (DISCOUNTED + 1) * types[DISCOUNTED + 1] / types[1]
        factor = ((r + 1) * types[r + 1] / types[r] / r - beyond) / (1 - beyond)
    return np.append(1.0, np.where((factor > 0) & (factor < 1), factor, 1 - 0.5 / r))


def discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * np.where(counts <= DISCOUNTED, factors[np.minimum(counts, DISCOUNTED)], 1.0)


def tokens_of(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, and the number of tokens before each text."""
    words, offsets = block.words(NOT_SPACE)
    return np.insert(words, offsets[1:], END), offsets + np.arange(len(offsets))


def _places(sorted_: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted value is in ``sorted_``, or -1."""
    if not len(sorted_):
        return np.full(len(wanted), -1)
    place = np.minimum(np.searchsorted(sorted_, wanted), len(sorted_) - 1)
    return np.where(sorted_[place] == wanted, place, -1)


def _row(slice_: int, bucket: int, kind: str, ids: list | None = None, **arrays: np.ndarray) -> tuple:
    return slice_, bucket, kind, ids, *(arrays[a].tobytes() if a in arrays else None for a in _ARRAYS)


def _messages(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.list_(id_type), *[pa.binary()] * len(_ARRAYS)]
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      names=["slice", "bucket", "kind", "ids", *_ARRAYS])


def count_words(docs: DataFrame) -> DataFrame:
    """(word, count) of every distinct token of the rows where ``trains`` holds; words are given by their hashes."""
    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        words, which = np.unique(np.concatenate([w for w, _ in parts]), return_inverse=True)
        counts = np.bincount(which, np.concatenate([n for _, n in parts]), len(words)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "count"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        for part in byte_slices(batches, target=_SLICE_BYTES):
            parts.append(np.unique(tokens_of(TextBlock(part.column("text")))[0], return_counts=True))
            if sum(len(words) for words, _ in parts) > KNOWN_WORDS:
                yield merged(parts)
                parts = []
        if parts:
            yield merged(parts)

    return (docs.where("trains").select("text").mapInArrow(count, "word long, count long")
            .groupBy("word").agg(F.sum("count").alias("count")))


def word_statistics(words: DataFrame, buckets: int) -> WordStatistics:
    """Summaries of the counted words; at most KNOWN_WORDS of them, the most frequent, reach the driver."""
    rare = [F.count(F.when(F.col("count") == r, 1)) for r in range(DISCOUNTED + 2)]
    tokens, types, *times = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*"), *rare).first()
    times = np.array(times, float)
    factors = discounts(times)
    r = np.arange(DISCOUNTED + 1)
    freed = float((times[r] * r * (1 - factors)).sum())
    unknown = max(0.5, freed)
    total = tokens - freed + unknown
    sizes = (words.groupBy(F.floor(F.log2("count")).alias("power")).count().orderBy(F.desc("power")).collect())
    least, known = 1 << 62, 0
    for power, n in sizes:  # one row a power of two
        known += n
        if known > KNOWN_WORDS:
            break
        least = 1 << power
    frequent = words.where(F.col("count") >= least).toArrow()
    hashes, counts = np.asarray(frequent["word"]).view(np.uint64), np.asarray(frequent["count"])
    order = np.argsort(hashes)
    hashes, counts = hashes[order], counts[order]
    texts = counts[hashes == END].sum()
    contexts, totals = np.append(hashes, BEGIN), np.append(counts, texts)
    wide = np.flatnonzero(totals * 4 * buckets > tokens)
    wide = wide[np.argsort(contexts[wide])]
    return WordStatistics(tokens, types, factors, unknown / total, 1 / total, hashes, counts, contexts[wide], totals[wide])


def _home(contexts: np.ndarray, words: np.ndarray, stats: WordStatistics, buckets: int) -> np.ndarray:
    """The bucket of each pair: that of its context; a frequent context has as many buckets as it fills."""
    place = _places(stats.wide, contexts)
    wide = np.flatnonzero(place >= 0)
    shares = 1 + stats.wide_totals[place[wide]] * 4 * buckets // max(1, stats.tokens)
    key = contexts % np.uint64(buckets)
    key[wide] += mixed(contexts[wide] * np.uint64(3) + words[wide]) % shares.astype(np.uint64)
    return (key % np.uint64(buckets)).astype(np.int64)


def _planes(values: np.ndarray) -> np.ndarray:
    """The values' first bytes, then their second bytes and so on: small numbers compress better so."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)


def _values(planes: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _groups(key: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each value of ``key`` with its positions."""
    order = np.argsort(small(key), kind="stable")
    starts = np.flatnonzero(np.append(True, np.diff(key[order]) != 0)[:len(key)])
    for a, b in zip(starts, np.append(starts[1:], len(key))):
        yield int(key[order[a]]), order[a:b]


def score_texts(docs: DataFrame, trains: Column, bucket_bytes: int | None = None) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every row's whole text.

    The model learns from the rows where ``trains`` holds (null: not). ``score`` is the sum of the
    tokens' log10 probabilities, where a text's words (split at white space, A-Z lower-cased) are
    followed by an end; ``base_score`` is that of add-half word frequencies, and ``n_known`` the
    number of tokens that occur in training. A null text is empty: one token. Repeated rows and null
    ids are scored like others. Without training rows all words are equally unseen. Scores don't depend
    on how the rows are dealt to tasks or on ``bucket_bytes``, the text bytes a bucket stands for (by default
    BUCKET_BYTES, and more in larger tables), but for rounding.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", F.coalesce(trains, F.lit(False)).alias("trains"))
    id_type, folder = docs.schema["doc_id"].dataType.simpleString(), new_run_dir(spark, "katz")
    text_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(1 + text_bytes // (bucket_bytes or portion(text_bytes, BUCKET_BYTES, MOST_BUCKET_BYTES)))
    slice_bytes = portion(text_bytes, _SLICE_BYTES, _MOST_SLICE_BYTES)
    count_words(rows).write.parquet(f"{folder}/words")
    stats = word_statistics(spark.read.parquet(f"{folder}/words"), buckets)
    shared = spark.sparkContext.broadcast(stats)
    message = f"slice long, bucket long, kind string, ids array<{id_type}>, " + ", ".join(f"{a} binary" for a in _ARRAYS)

    def occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        """Per slice: its number, rows, tokens, and for each token the text, the context and the place among frequent words."""
        number = TaskContext.get().partitionId() << 32
        for part in byte_slices(batches, target=slice_bytes):
            part = part.sort_by([("trains", "descending")])  # training texts have the lower numbers
            words, offsets = tokens_of(TextBlock(part.column("text")))
            contexts = np.append(BEGIN, words[:-1])
            contexts[offsets[:-1]] = BEGIN
            learned = np.array([part.column("trains").to_pylist().count(True)])
            text = np.repeat(np.arange(len(part), dtype=np.uint32), np.diff(offsets))
            yield number, part, words, text, contexts, _places(shared.value.words, words), learned
            number += 1

    def ask_rare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part, words, text, contexts, place, learned in occurrences(batches):
            rare = np.flatnonzero(place < 0)
            yield _messages([_row(number, bucket, "rare", contexts=contexts[rare[own]], words=words[rare[own]],
                                  texts=text[rare[own]], counts=learned)
                             for bucket, own in _groups(words[rare] % np.uint64(buckets))], part.schema.field("doc_id").type)

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stats = shared.value
        for number, part, words, text, contexts, place, learned in occurrences(batches):
            known = place >= 0
            counts = stats.counts[place[known]]
            sums = np.stack([np.bincount(text[known], stats.baseline(counts), len(part)),
                             np.bincount(text[known], minlength=len(part)), np.bincount(text, minlength=len(part))])
            out = [_row(number, number % buckets, "texts", part.column("doc_id").to_pylist(), sums=sums, counts=learned)]
            order = np.flatnonzero(known)
            home = _home(contexts[order], words[order], stats, buckets)
            order = order[sort := sort_order(home, contexts[order])]
            for bucket, own in _groups(home[sort]):
                own = order[own]
                begins = np.flatnonzero(np.append(True, np.diff(contexts[own]) != 0))
                out.append(_row(number, bucket, "pairs", contexts=contexts[own[begins]],
                                runs=np.diff(np.append(begins, len(own))).astype(np.uint32),
                                words=_planes(place[own].astype(np.uint32)), counts=learned,
                                texts=_planes(text[own].astype(np.min_scalar_type(len(part))))))
            yield _messages(out, part.schema.field("doc_id").type)

    def count_rare(table: pa.Table) -> pa.Table:
        """Join the occurrences of rare words with the words' counts and send them to their contexts."""
        stats, ids = shared.value, table.schema.field("ids").type.value_type
        rare = table.to_pylist()
        read = lambda name, kind: np.concatenate([np.frombuffer(r[name], kind) for r in rare])
        contexts, words, text = read("contexts", np.uint64), read("words", np.uint64), read("texts", np.uint32)
        sizes = [len(r["texts"]) // 4 for r in rare]
        slices = np.repeat([r["slice"] for r in rare], sizes)
        learned = text < np.repeat(np.frombuffer(b"".join(r["counts"] for r in rare), np.int64), sizes)
        _, which = np.unique(words, return_inverse=True)
        counts = np.bincount(which, learned).astype(np.int64)[which]
        out = []
        for number, own in _groups(slices):
            texts, which = np.unique(text[own], return_inverse=True)
            out.append(_row(number, number % buckets, "sums", texts=texts, sums=np.stack(
                [np.bincount(which, stats.baseline(counts[own])), np.bincount(which, counts[own] > 0)])))
        for bucket, own in _groups(_home(contexts, words, stats, buckets)):
            out.append(_row(0, bucket, "counted", contexts=contexts[own], words=words[own].astype(np.uint32),
                            counts=np.where(learned[own], counts[own], -1 - counts[own]), texts=text[own], slices=slices[own]))
        return pa.Table.from_batches([_messages(out, ids)])

    def score(table: pa.Table) -> pa.Table:
        ids = table.schema.field("ids").type.value_type
        rows = table.to_pylist()
        bucket, passed = rows[0]["bucket"], [tuple(r.values()) for r in rows if r["kind"] in ("texts", "sums")]
        rows = [r for r in rows if r["kind"] in ("pairs", "counted")]
        pairs = _Occurrences.read(rows, shared.value)
        rows.clear()
        pa.default_memory_pool().release_unused()
        return pa.Table.from_batches([_messages(passed + pairs.scored(shared.value, bucket), ids)])

    path = f"{folder}/scored"
    counted = rows.mapInArrow(ask_rare, message).groupBy("bucket").applyInArrow(count_rare, message)
    (rows.mapInArrow(ask, message).union(counted).groupBy("bucket").applyInArrow(score, message)
     .write.partitionBy("kind").parquet(path))
    scored = spark.read.schema(message).parquet(path)
    factors, weights = shared_weights(scored.where("kind = 'shared'"), stats.wide)

    def settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add the discounts and back-off weights to the texts' scores."""
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                texts = np.frombuffer(r["texts"], np.uint32)
                if r["kind"] == "scores":
                    grades = _values(r["counts"], "u4").reshape(-1, DISCOUNTED)
                    out.append(_row(r["slice"], 0, "scores", texts=texts, sums=np.frombuffer(r["sums"], float) + grades @ np.log10(factors[1:])))
                    continue
                weight = backoff_weights(np.frombuffer(r["sums"], float).reshape(-1, _SUMMARY), factors)
                places = _places(shared.value.wide, np.frombuffer(r["contexts"], np.uint64))
                weight = np.where(places >= 0, weights[places], weight)[np.frombuffer(r["words"], np.uint32)]
                for number, own in _groups(np.frombuffer(r["slices"], np.int64)):
                    own_texts, which = np.unique(texts[own], return_inverse=True)
                    out.append(_row(number, 0, "scores", texts=own_texts, sums=np.bincount(which, weight[own])))
            yield _messages(out, batch.schema.field("ids").type.value_type)

    def combine(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        head = next(r for r in rows if r["kind"] == "texts")
        base, known, tokens = np.frombuffer(head["sums"], float).reshape(3, -1).copy()
        total = np.zeros(len(base))
        for r in rows:
            if r["kind"] == "sums":
                texts, more = np.frombuffer(r["texts"], np.uint32), np.frombuffer(r["sums"], float).reshape(2, -1)
                base[texts] += more[0]
                known[texts] += more[1]
            elif r["kind"] == "scores":
                total[np.frombuffer(r["texts"], np.uint32)] += np.frombuffer(r["sums"], float)
        return pa.table({"doc_id": pa.array(head["ids"], table.schema.field("ids").type.value_type),
                         "n_tokens": tokens.astype(np.int64), "n_known": known.astype(np.int64),
                         "train_tokens": np.full(len(base), trained), "base_score": base, "score": total})

    trained = stats.tokens
    settled = scored.where("kind in ('scores', 'waiting')").mapInArrow(settle, message)
    return (scored.where("kind in ('texts', 'sums')").unionByName(settled).groupBy("slice").applyInArrow(
        combine, f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double"))


def backoff_weights(summaries: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """log10 weights of contexts: what their discounts set free, over the probability of the words not seen after them.

    A summary holds the number of pairs that occur once, twice and so on to DISCOUNTED + 1 times, the
    occurrences of pairs beyond DISCOUNTED, and the seen words' own probability. Half an occurrence is
    kept free in each context, so that there is always something to back off to.
    """
    r, pairs = np.arange(1, DISCOUNTED + 1), summaries[:, :DISCOUNTED]
    total, kept = pairs @ r + summaries[:, -2], pairs @ (r * factors[1:]) + summaries[:, -2]
    free, unseen = np.maximum(1e-300, 1 - kept / (total + 0.5)), np.maximum(1e-300, 1 - summaries[:, -1])
    return np.where(total > 0, np.log10(free / unseen), 0)


def shared_weights(parts: DataFrame, wide: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The discounts of all pairs, and the weights of the contexts that several buckets share."""
    names = [f"s{k}" for k in range(_SUMMARY)]

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sums = np.frombuffer(row["sums"], float).reshape(-1, _SUMMARY)
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(row["contexts"], np.int64)), *map(pa.array, sums.T.copy())],
                                                 names=["context", *names])

    sums = (parts.select("contexts", "sums").mapInArrow(unpack, "context long, " + ", ".join(f"{n} double" for n in names))
            .groupBy("context").agg(*(F.sum(n).alias(n) for n in names)).toArrow())  # at most KNOWN_WORDS + 2 rows
    contexts = np.asarray(sums["context"]).view(np.uint64)
    values = np.stack([np.asarray(sums[n]) for n in names], axis=1)
    factors = discounts(np.append(0, values[contexts == _ALL].sum(axis=0)[:DISCOUNTED + 1]))
    summaries, places = np.zeros((len(wide), _SUMMARY)), _places(wide, contexts)
    summaries[places[places >= 0]] = values[places >= 0]
    return factors, np.append(backoff_weights(summaries, factors), 0)


@dataclass(frozen=True)
class _Occurrences:
    """All occurrences of a bucket's word pairs, one an element."""

    contexts: np.ndarray
    words: np.ndarray   # numbers of frequent words; 32 bits of the hash and a mark for others
    counts: np.ndarray  # of the word in training
    learned: np.ndarray
    slices: np.ndarray  # places in ``numbers``
    texts: np.ndarray
    numbers: np.ndarray

    @classmethod
    def read(cls, rows: list[dict], stats: WordStatistics) -> _Occurrences:
        parts: list[list[np.ndarray]] = []
        numbers = np.unique(np.concatenate([np.zeros(0, np.int64), *(
            np.frombuffer(r["slices"], np.int64) if r["slices"] else np.array([r["slice"]]) for r in rows)]))
        for r in rows:
            read = lambda name, kind: np.frombuffer(r[name], kind)
            if r["kind"] == "pairs":
                words = _values(r["words"], "u4").astype(np.int64)
                texts = _values(r["texts"], f"u{len(r['texts']) // len(words)}").astype(np.uint32)
                parts.append([np.repeat(read("contexts", np.uint64), read("runs", np.uint32)), words,
                              stats.counts[words].astype(np.uint32), texts < read("counts", np.int64)[0],
                              np.full(len(words), np.searchsorted(numbers, r["slice"]), np.int32), texts])
            else:
                counts = read("counts", np.int64)
                parts.append([read("contexts", np.uint64), read("words", np.uint32).astype(np.int64) | (1 << 32),
                              np.where(counts < 0, -1 - counts, counts).astype(np.uint32), counts >= 0,
                              np.searchsorted(numbers, read("slices", np.int64)).astype(np.int32), read("texts", np.uint32)])
        none = [np.zeros(0, k) for k in (np.uint64, np.int64, np.uint32, bool, np.int32, np.uint32)]
        return cls(*(np.concatenate([x, *(p.pop(0) for p in parts)]) for x in none), numbers)

    def scored(self, stats: WordStatistics, bucket: int) -> list[tuple]:
        """The bucket's tables: its pairs, texts' scores without discounts, tokens that back off, and shared summaries.

        Contexts are taken in parts of about PART_PAIRS occurrences, which bounds the memory.
        """
        out, scores, grades = [], np.zeros(len(self.contexts)), np.zeros(len(self.contexts), np.uint8)
        everything, wide, waiting, known = np.zeros(_SUMMARY), [], [], 0
        part = self.contexts >> np.uint64(20)
        part %= np.uint64(1 + len(part) // PART_PAIRS)
        for _, own in _groups(part):
            row, heads, summaries, context, scores[own], grades[own] = self._model(own, stats, bucket)
            out.append(row)
            everything += summaries.sum(axis=0)
            shared = _places(stats.wide, heads) >= 0
            wide.append((heads[shared], summaries[shared]))
            open_ = np.flatnonzero((grades[own] == 0) & (shared | (summaries[:, :-1].sum(axis=1) > 0))[context])
            used, which = np.unique(context[open_], return_inverse=True)
            waiting.append((heads[used], summaries[used], own[open_], which + known))
            known += len(used)
        for place, own in _groups(self.slices):
            texts, which = np.unique(self.texts[own], return_inverse=True)
            grade = grades[own]
            low = (grade > 0) & (grade <= DISCOUNTED)
            tally = np.bincount(which[low] * DISCOUNTED + grade[low] - 1, minlength=len(texts) * DISCOUNTED)
            out.append(_row(int(self.numbers[place]), bucket, "scores", texts=texts, sums=np.bincount(which, scores[own]),
                            counts=_planes(tally.astype(np.uint32))))
        if waiting:
            heads, summaries, own, which = (np.concatenate(x) for x in zip(*waiting))
            out.append(_row(0, bucket, "waiting", contexts=heads, sums=summaries, words=which.astype(np.uint32),
                            texts=self.texts[own], slices=self.numbers[self.slices[own]]))
            heads, summaries = (np.concatenate(x) for x in zip(*wide))
            out.append(_row(0, bucket, "shared", contexts=np.append(_ALL, heads), sums=np.vstack([everything, summaries])))
        return out

    def _model(self, own: np.ndarray, stats: WordStatistics, bucket: int) -> tuple:
        """For some contexts: the row of their pairs, the contexts and their summaries; and for each occurrence its
        context's place, its score without discount or back-off weight, and how often its pair occurs (DISCOUNTED + 1: more)."""
        order = own[np.argsort(self.words[own])]
        order = order[np.argsort(self.contexts[order], kind="stable")]
        contexts, words = self.contexts[order], self.words[order]
        new_context = np.append(True, contexts[1:] != contexts[:-1])
        first = np.flatnonzero(new_context | np.append(True, words[1:] != words[:-1]))  # of each pair
        count = np.add.reduceat(self.learned[order].astype(np.int64), first)
        context = np.cumsum(new_context[first]) - 1
        heads = contexts[new_context]
        wide = _places(stats.wide, heads)
        total = np.where(wide >= 0, np.append(stats.wide_totals, 0)[wide], np.bincount(context, count))
        alone = stats.probability(self.counts[order[first]].astype(np.int64))
        grade = np.minimum(count, DISCOUNTED + 1)
        few = (count > 0) & (count <= DISCOUNTED + 1)
        times = np.bincount(context[few] * (DISCOUNTED + 1) + count[few] - 1, minlength=len(heads) * (DISCOUNTED + 1))
        summaries = np.column_stack([times.reshape(-1, DISCOUNTED + 1), np.bincount(context, np.where(count > DISCOUNTED, count, 0)),
                                     np.bincount(context, np.where(count > 0, alone, 0))])
        score = np.log10(np.where(count > 0, count / (total[context] + 0.5), alone))
        stored = count > 0
        row = _row(0, bucket, "model", contexts=heads, runs=np.bincount(context, stored, len(heads)).astype(np.uint32),
                   words=words[first][stored].astype(np.uint32), counts=count[stored].astype(np.uint32))
        pair = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(order))))
        pair = pair[np.argsort(order)]  # back to the order of ``own``, which ascends
        return row, heads, summaries, context[pair], score[pair], grade[pair]
