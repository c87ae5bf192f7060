"""Exact search for the largest inner products with ball trees.

Vectors lie in shards, and each shard has a ball tree of its own, which is built once and stored. Queries
come in blocks, descend from the root into the balls that can hold an answer, and visit the leaves in the
order of their upper bounds. The scores found in every shard's most promising leaves give each query a
score to beat, which all shards share before the full search.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffline.session import new_run_dir

SHARD_ROWS = 16_384
BLOCK_ROWS = 4_096
LEAF_ROWS = 64
_FIRST_LEAVES = 4
_EXACT = float(1 << 53)


def whole_numbers(vector: str, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null if a component is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def levels(n: int) -> list[np.ndarray]:
    """First and past-the-last row of every ball of a tree over ``n`` rows, root first; the halves of ball i are 2i+1 and 2i+2."""
    out = [np.array([[0, n]])]
    while np.diff(out[-1]).max() > LEAF_ROWS:
        low, high = out[-1].T
        out.append(np.column_stack([low, (low + high) // 2, (low + high) // 2, high]).reshape(-1, 2))
    return out


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Halve the rows along their widest direction down to leaves: row order, and each ball's centre and radius."""
    order, tree = np.arange(len(vectors)), levels(len(vectors))
    for low, high in np.concatenate([np.zeros((0, 2), int), *tree[:-1]]):
        part = vectors[order[low:high]].astype(np.float64)
        far = part[np.argmax(((part - part[0]) ** 2).sum(axis=1))]
        along = part @ (far - part[np.argmax(((part - far) ** 2).sum(axis=1))])
        order[low:high] = order[low:high][np.argpartition(along, (low + high) // 2 - low)]
    rows, centres, radii = vectors[order].astype(np.float64), [], []
    for level in tree:
        sizes = np.diff(level)
        centres.append(np.add.reduceat(rows, level[:, 0], axis=0) / sizes)
        distance = np.sqrt(((rows - np.repeat(centres[-1], sizes[:, 0], axis=0)) ** 2).sum(axis=1))
        radii.append(np.maximum.reduceat(distance, level[:, 0]))
    return order, np.concatenate(centres), np.concatenate(radii)


def upper_bounds(queries: np.ndarray, to_beat: np.ndarray, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """The largest product each query can have in each ball; -inf below a ball that can't reach its score to beat."""
    wide = queries.astype(np.float64)
    lengths = np.sqrt((wide**2).sum(axis=1))
    upper = np.full((len(queries), len(radii)), -np.inf)
    for ball in range(len(radii)):  # a ball comes after the one it is a half of
        open_ = np.flatnonzero(upper[:, (ball - 1) // 2] >= to_beat) if ball else np.arange(len(queries))
        bound = wide[open_] @ centres[ball] + lengths[open_] * radii[ball]
        upper[open_, ball] = bound + np.abs(bound) * 1e-9 + 1e-6
    return upper


def search_shard(queries: np.ndarray, query_ids: np.ndarray, to_beat: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 centres: np.ndarray, radii: np.ndarray, k: int, visits: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, id, score) of each query's best ``k`` rows of a shard that reach its score to beat.

    The shard's rows are in the order of its tree. ``visits`` stops after so many leaves. Ties go to
    smaller ids. A row never answers its own id.
    """
    leaves = levels(len(vectors))[-1]
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, queries.shape[1])
    kind = np.float64 if largest < _EXACT else np.int64  # floats are exact up to 2**53, and much faster
    asked, rows = queries.astype(kind), vectors.astype(kind)
    upper = upper_bounds(queries, to_beat, centres, radii)[:, -len(leaves):]
    turn = np.argsort(-upper, axis=1)
    best = np.full((len(queries), k), np.iinfo(np.int64).min)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for visit in range(min(len(leaves), visits or len(leaves))):
        ball = turn[active, visit]
        # Balls come by falling bounds, so a query is done at the first that can't reach its k-th score.
        going = upper[active, ball] >= np.maximum(to_beat[active], best[active, -1])
        active, ball = active[going], ball[going]
        if not len(active):
            break
        for b in np.unique(ball):
            own = active[ball == b]
            low, high = leaves[b]
            scores = (asked[own] @ rows[low:high].T).astype(np.int64)
            found = np.broadcast_to(ids[low:high], scores.shape)
            scores = np.where(found == query_ids[own, None], np.iinfo(np.int64).min, scores)
            scores, found = np.hstack([best[own], scores]), np.hstack([best_ids[own], found])
            top = np.lexsort((found, -scores.astype(object) if kind is np.int64 else -scores.astype(np.float64)), axis=1)[:, :k]
            best[own], best_ids[own] = np.take_along_axis(scores, top, 1), np.take_along_axis(found, top, 1)
    row, place = np.nonzero((best > np.iinfo(np.int64).min) & (best >= to_beat[:, None]))
    return row, best_ids[row, place], best[row, place]


def _packed(rows: DataFrame, groups: int, name: str, tree: bool = False) -> DataFrame:
    """Rows (id, vector) of equal dimension in groups: (dimension, group, ids, values), with ``tree`` in its order and with its balls."""
    keyed = rows.select("id", "vector", F.size("vector").alias("dimension"), F.pmod(F.xxhash64("id"), F.lit(groups)).alias(name))

    def pack(table: pa.Table) -> pa.Table:
        order = np.argsort(np.asarray(table["id"]), kind="stable")
        values, balls = np.asarray(table["vector"].combine_chunks().flatten()).reshape(len(table), -1)[order], []
        if tree:
            turn, *balls = build_tree(values)
            order, values = order[turn], values[turn]
        arrays = [np.asarray(table["id"])[order], values, *balls]
        return pa.table([table["dimension"][:1], table[name][:1], *(pa.array([x.tobytes()], pa.binary()) for x in arrays)],
                        names=["dimension", name, *columns])

    columns = ["own_ids", "own_values", "centres", "radii"] if tree else ["ids", "values"]
    return keyed.groupBy("dimension", name).applyInArrow(
        pack, f"dimension int, {name} long, " + ", ".join(f"{c} binary" for c in columns))


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = SHARD_ROWS,
                     block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` rows of ``vectors`` with the largest inner product for every query.

    Both tables hold (id long, vector array<long>). Null ids and vectors take no part, nor do pairs of
    different dimension; repeated rows count once. A row isn't an answer to its own id. Ties go to
    the smaller id. Fewer candidates than ``k`` give fewer rows.
    """
    clean = lambda df: df.where("id is not null and size(vector) > 0").select("id", "vector").distinct()
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "ball-trees")
    n_blocks, n_shards = (1 + df.count() // size for df, size in ((queries, block_rows), (vectors, shard_rows)))
    _packed(clean(vectors), n_shards, "shard", tree=True).write.parquet(folder)  # each tree is built once
    shards, blocks = spark.read.parquet(folder), _packed(clean(queries), n_blocks, "block")

    def meet(blocks: DataFrame) -> DataFrame:
        """Each block with every shard, in the task that holds the shard."""
        return blocks.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))).join(shards, ["shard", "dimension"])

    def answers(visits: int | None, pairs: DataFrame) -> DataFrame:
        def search(batches):
            for batch in batches:
                for pair in batch.to_pylist():
                    read = lambda c, kind=np.int64: np.frombuffer(pair[c], kind)
                    query_ids, ids = read("ids"), read("own_ids")
                    bar = read("bars") if pair.get("bars") else np.full(len(query_ids), np.iinfo(np.int64).min)
                    row, found, score = search_shard(read("values").reshape(len(query_ids), -1), query_ids, bar,
                                                     read("own_values").reshape(len(ids), -1), ids,
                                                     read("centres", float).reshape(-1, pair["dimension"]), read("radii", float), k, visits)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(row), pair["dimension"]), pa.int32()), pa.array(np.full(len(row), pair["block"]), pa.int64()),
                         pa.array(query_ids[row]), pa.array(found), pa.array(score)],
                        names=["dimension", "block", "query_id", "id", "score"])

        return pairs.mapInArrow(search, "dimension int, block long, query_id long, id long, score long")

    ranked = Window.partitionBy("query_id", "dimension").orderBy(F.desc("score"), "id")
    first = answers(_FIRST_LEAVES, meet(blocks)).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") == k)

    def bars(key: tuple, block: pa.Table, found: pa.Table) -> pa.Table:
        ids = np.frombuffer(block["ids"][0].as_py(), np.int64) if len(block) else np.zeros(0, np.int64)
        bar = np.full(len(ids), np.iinfo(np.int64).min)
        bar[np.searchsorted(ids, np.asarray(found["query_id"]))] = np.asarray(found["score"])
        return block.append_column("bars", pa.array([bar.tobytes()] * len(block), pa.binary()))

    informed = (blocks.groupBy("dimension", "block").cogroup(
        first.select("dimension", "block", "query_id", "score").groupBy("dimension", "block"))
        .applyInArrow(bars, "dimension int, block long, ids binary, values binary, bars binary"))
    return (answers(None, meet(informed)).withColumn("rank", F.row_number().over(ranked))
            .where(F.col("rank") <= k).select("query_id", "rank", "id", "score"))
