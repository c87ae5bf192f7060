"""Exact near-duplicate groups by the Jaccard similarity of word shingles.

Most documents have no near duplicate. They are found first: a document whose shingles mostly occur
nowhere else can't be similar to any. To learn this, shingles go to buckets as packed arrays. Only the
few documents left are compared, set by set, in groups that share rare shingles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffline.llm.blocks import NOT_SPACE, TextBlock, byte_slices, mixed, ngrams, portion, small, sort_order, spans
from tariffline.llm.components import connected_components
from tariffline.session import new_run_dir

SHINGLE_WORDS = 5
PERCENT = 75
BUCKET_BYTES, MOST_BUCKET_BYTES = 8 << 20, 32 << 20
GROUP_SETS = 4_000
_SLICE_BYTES = 4 << 20


def shingle_sets(block: TextBlock, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in rising order, and the number of shingles before each text.

    A text of fewer than ``n`` words, but not none, has one shingle of all its words.
    """
    words, offsets = block.words(NOT_SPACE)
    counts = np.diff(offsets)
    whole = np.maximum(0, counts - n + 1)
    hashes = ngrams(words, n)[spans(offsets[:-1], whole)]
    text = np.repeat(np.arange(len(counts)), whole)
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        joined = np.zeros(len(short), np.uint64)
        for k in range(n - 1):
            more = counts[short] > k
            joined[more] = mixed(joined[more] + words[offsets[short[more]] + k] + np.uint64(k))
        hashes, text = np.append(hashes, joined), np.append(text, short)
    order = sort_order(text, hashes)
    hashes, text = hashes[order], text[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))[:len(hashes)]
    return hashes[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def shared_shingles(docs: DataFrame, n: int) -> DataFrame:
    """(doc_id, n_shingles, n_shared) of every row: distinct shingles, and how many occur in other rows too.

    Per slice of texts and bucket of shingles one packed row is shuffled, whatever the frequency of a
    shingle: those found twice in a slice are known to be shared and travel once. Shingles are told
    apart by 32 bits within a bucket, so a few may wrongly count as shared, but none as unshared.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(1 + text_bytes // portion(text_bytes, BUCKET_BYTES, MOST_BUCKET_BYTES))
    kind = docs.schema["doc_id"].dataType.simpleString()
    header = f"ids array<{kind}>, sizes binary"
    schema = f"slice long, bucket long, {header}, counts binary, keys binary, rows binary, others binary"

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for part in byte_slices(batches, target=_SLICE_BYTES):
            hashes, offsets = shingle_sets(TextBlock(part.column("text")), n)
            text = np.repeat(np.arange(len(part), dtype=np.uint32), np.diff(offsets))
            order = np.argsort(hashes)
            hashes, text = hashes[order], text[order]
            twice = np.zeros(len(hashes) + 1, bool)
            twice[1:-1] = hashes[1:] == hashes[:-1]
            first, twice = ~twice[:-1], twice[:-1] | twice[1:]
            counts = np.bincount(text[twice], minlength=len(part)).astype(np.uint32)
            bucket = small((hashes >> np.uint64(32)) % np.uint64(buckets))
            rows = [(number, number % buckets, part.column("doc_id").to_pylist(),
                     np.diff(offsets).astype(np.uint32).tobytes(), counts.tobytes(), None, None, None)]
            sent = np.flatnonzero(first)
            sent = sent[np.argsort(bucket[sent], kind="stable")]
            bounds = np.searchsorted(bucket[sent], np.arange(buckets + 1))
            low, kind_of_text = hashes.astype(np.uint32), np.min_scalar_type(len(part))
            for b in np.flatnonzero(np.diff(bounds)).tolist():
                own = sent[bounds[b]:bounds[b + 1]]
                once = own[~twice[own]]
                rows.append((number, b, None, None, None, low[once].tobytes(), text[once].astype(kind_of_text).tobytes(),
                             low[own[twice[own]]].tobytes()))
            yield _batch(rows, schema, kind)
            number += 1

    def answer(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        asked = [r for r in rows if r["keys"] is not None]
        keys = [np.frombuffer(r["keys"], np.uint32) for r in asked]
        every, times = np.unique(np.concatenate(
            [np.zeros(0, np.uint32), *keys, *(np.frombuffer(r["others"], np.uint32) for r in asked)]), return_counts=True)
        common = every[times > 1]
        out = [(r["slice"], r["ids"], r["sizes"], r["counts"]) for r in rows if r["ids"] is not None]
        for r, own in zip(asked, keys):
            if len(own) and len(common):
                place = np.minimum(np.searchsorted(common, own), len(common) - 1)
                texts = np.frombuffer(r["rows"], f"u{len(r['rows']) // len(own)}")[common[place] == own]
                if len(texts):
                    out.append((r["slice"], None, None, np.bincount(texts).astype(np.uint32).tobytes()))
        return pa.Table.from_batches([_batch(out, f"slice long, {header}, counts binary", kind)])

    def combine(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        head = next(r for r in rows if r["ids"] is not None)
        total = np.zeros(len(head["ids"]), np.int64)
        for r in rows:
            counts = np.frombuffer(r["counts"], np.uint32)
            total[:len(counts)] += counts
        return pa.table({"doc_id": pa.array(head["ids"], table.schema.field("ids").type.value_type),
                         "n_shingles": pa.array(np.frombuffer(head["sizes"], np.uint32).astype(np.int64)),
                         "n_shared": pa.array(total)})

    return (docs.select("doc_id", "text").mapInArrow(ask, schema)
            .groupBy("bucket").applyInArrow(answer, f"slice long, {header}, counts binary")
            .groupBy("slice").applyInArrow(combine, f"doc_id {kind}, n_shingles long, n_shared long"))


def _batch(rows: list[tuple], schema: str, id_kind: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "binary": pa.binary()}
    fields = [f.split(" ") for f in schema.split(", ")]
    ids = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[id_kind]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kinds.get(kind, pa.list_(ids))) for column, (_, kind) in zip(zip(*rows), fields)],
        names=[name for name, _ in fields])


def find_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links among ``sets`` that join the same sets together as all pairs of at least ``percent`` similarity do.

    Sets are taken by size. A set's rarest elements are looked up in lists that are ordered by the
    element's position in the other set, so that the part of a list that lies too far back is skipped
    as a block. Sets that are connected already need no comparison. Once a set is linked to another,
    that one's counted overlaps bound its own, which settles most of the remaining candidates.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    if len(sets) < 2 or not sizes.sum():
        return []
    needed = lambda a, b: -(-percent * (a + b) // (100 + percent))  # the overlap that makes a link
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    element = np.argsort(np.argsort(times, kind="stable"), kind="stable")[element]  # rare elements come first
    element = element[np.lexsort((element, owner))]
    start = np.cumsum(sizes) - sizes
    position = np.arange(len(element)) - start[owner]
    prefix = sizes - -(-percent * sizes // 100) + 1
    listed = np.flatnonzero(position < prefix[owner])
    width = int(prefix.max()) + 1
    key = element[listed] * width + position[listed]
    by_key = np.argsort(key, kind="stable")
    key, listed = key[by_key], owner[listed][by_key]
    turn = np.empty(len(sets), np.int64)
    order = np.argsort(sizes, kind="stable")
    turn[order] = np.arange(len(sets))

    label, marked, links = np.arange(len(sets)), np.zeros(len(times), bool), []
    counted: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def connect(a: int, b: int) -> None:
        if label[a] != label[b]:
            links.append((a, b))
            label[label == label[b]] = label[a]

    for a in order.tolist():
        own = element[start[a]:start[a] + sizes[a]]
        if not len(own):
            continue
        furthest = min(width - 1, sizes[a] * (100 - percent) // (100 + percent))
        low = np.searchsorted(key, own[:prefix[a]] * width)
        high = np.searchsorted(key, own[:prefix[a]] * width + furthest, "right")
        others, votes = np.unique(listed[spans(low, high - low)], return_counts=True)
        fit = (turn[others] < turn[a]) & (100 * sizes[others] >= percent * sizes[a])
        others = others[fit][np.argsort(-votes[fit], kind="stable")]
        done, overlaps, step = [], [], 1
        marked[own] = True
        while len(others := others[label[others] != label[a]]):
            now, others = others[:step], others[step:]
            both = np.add.reduceat(marked[element[spans(start[now], sizes[now])]].astype(np.int64), np.cumsum(sizes[now]) - sizes[now])
            done.append(now)
            overlaps.append(both)
            for b, common in zip(now.tolist(), both.tolist()):
                if common < needed(sizes[a], sizes[b]):
                    continue
                connect(a, b)
                if b in counted and len(others):  # |a & c| lies within |b & c| - |b - a| and |b & c| + |a - b|
                    known, shared = counted[b]
                    place = np.minimum(np.searchsorted(known, others), len(known) - 1)
                    hit = known[place] == others
                    least = needed(sizes[a], sizes[others])
                    for c in others[hit & (shared[place] - (sizes[b] - common) >= least)].tolist():
                        connect(a, c)
                    others = others[~hit | (shared[place] + (sizes[a] - common) >= least)]
            step *= 4
        marked[own] = False
        if done:
            compared, overlap = np.concatenate(done), np.concatenate(overlaps)
            sort = np.argsort(compared)
            counted[a] = compared[sort], overlap[sort]
    return links


def _candidate_sets(docs: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """(doc_id, shingles) of the documents in ``wanted``; shingles are distinct and rise."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches):
            hashes, offsets = shingle_sets(TextBlock(part.column("text")), n)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes.view(np.int64)))],
                names=["doc_id", "shingles"])

    return docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").mapInArrow(build, f"doc_id {kind}, shingles array<long>")


def _share_rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all sets of which any two might be similar.

    Two similar sets share one of their first shingles when the rarest come first, so every set is
    linked to the smallest id that has such a shingle.
    """
    elements = sets.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = elements.groupBy("shingle").agg(F.count("*").alias("times")).where("times > 1")
    rare = (elements.join(common, "shingle").groupBy("id", "n")
            .agg(F.array_sort(F.collect_list(F.struct("times", "shingle"))).alias("found")))
    first = F.expr(f"greatest(0, n - ceil({percent} * n / 100) + 1 - (n - size(found)))").cast("int")
    listed = _written(sets.sparkSession, rare.select("id", F.explode(F.slice("found", F.lit(1), first)).alias("f"))
                      .select("id", "f.shingle"), "rare-shingles")  # read twice
    heads = listed.groupBy("shingle").agg(F.min("id").alias("head"))
    return listed.join(heads, "shingle").select(F.col("id").alias("a"), F.col("head").alias("b")).distinct()


def _compare(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between similar sets, found group by group.

    Small groups share tasks. A group of more than ``GROUP_SETS`` sets is cut into parts, and each
    pair of parts is compared in a task of its own, so no task grows with a group.
    """
    kind = sets.schema["id"].dataType.simpleString()
    parts = groups.groupBy("component").agg(F.ceil(F.count("*") / GROUP_SETS).alias("parts"))
    bins = 1 + groups.count() // (GROUP_SETS // 2)
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    placed = (sets.join(groups.join(parts, "component").withColumnRenamed("node", "id"), "id")
              .withColumn("part", part)
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
              .withColumn("task", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("component"), F.lit(bins)).cast("string"))
                          .otherwise(F.concat_ws("/", "component", F.least("part", "other"), F.greatest("part", "other")))))

    def compare(table: pa.Table) -> pa.Table:
        ids = table["id"].combine_chunks()
        lists = table["shingles"].combine_chunks()
        bounds, values = np.asarray(lists.offsets), np.asarray(lists.values)
        links = np.array(find_links([values[a:b] for a, b in zip(bounds[:-1], bounds[1:])], percent), np.int64).reshape(-1, 2)
        return pa.table({"a": ids.take(pa.array(links[:, 0])), "b": ids.take(pa.array(links[:, 1]))})

    return placed.select("task", "id", "shingles").groupBy("task").applyInArrow(compare, f"a {kind}, b {kind}")


def near_duplicate_groups(docs: DataFrame, n: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs`` (doc_id, text).

    Two documents are linked when their sets of ``n``-word shingles have a Jaccard similarity of at
    least ``percent`` in a hundred; a component is all that links connect, named by its smallest
    doc_id. Words are split at ASCII white space and compared without regard to the case of A-Z.
    Documents without words, or with a null id, are linked with nothing. Rows with the same id are
    one document in links and stay separate rows in the result.
    """
    spark: SparkSession = docs.sparkSession
    stored = lambda df, job: _written(spark, df, job)
    sizes = stored(shared_shingles(docs, n), "shingle-counts")
    wanted = stored(sizes.where(f"n_shingles > 0 and 100 * n_shared >= {percent} * n_shingles and doc_id is not null")
                    .select("doc_id").distinct(), "candidates")
    sets = stored(_candidate_sets(docs, wanted, n).withColumn("digest", F.md5(F.to_json("shingles"))), "shingle-sets")
    # Equal sets are compared once, under their smallest id.
    unlike = stored(sets.groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("shingles").alias("shingles")), "unlike-sets")
    copies = (sets.select("doc_id", "digest").join(unlike.select("digest", "id"), "digest")
              .select(F.col("doc_id").alias("a"), F.col("id").alias("b")))
    groups = stored(connected_components(_share_rare_shingles(unlike, percent)), "groups")
    links = _compare(unlike.select("id", "shingles"), groups, percent).union(copies)
    found = connected_components(links).withColumnRenamed("node", "doc_id")
    return (sizes.join(found, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def _written(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keep_one_of_each_group(docs: DataFrame, n: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with only the smallest doc_id of each near-duplicate group.

    Of rows with the same doc_id one stays. Rows with a null doc_id all stay. Columns are kept.
    """
    groups = near_duplicate_groups(docs.select("doc_id", "text"), n, percent)
    dropped = _written(docs.sparkSession, groups.where("doc_id <> component_id").select("doc_id").distinct(), "near-duplicates")
    kept = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    repeated = _written(docs.sparkSession, docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null")
                        .select("doc_id"), "repeated-ids")
    return (kept.join(repeated, "doc_id", "left_anti")
            .unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns))
