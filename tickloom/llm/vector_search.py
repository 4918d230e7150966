"""Nearest vectors by inner product with a vantage-point tree in every shard.

Vectors are dealt into shards, and a shard's tree is built once: the task that
holds it lets all queries stream past. Each shard adds one coordinate that brings all
its vectors to equal length; the largest inner product then belongs to the
smallest distance, and the triangle inequality holds. A tree node halves its
vectors by their distance from one of them, the vantage point. Queries go down
the tree in groups and skip a half that lies farther than their worst match so
far times ``reach``: at one the search is exact, below one it skips more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Components in a full shard (32 MB), vectors below which a shard is not split to occupy more cores, and vectors in a leaf.
SHARD_VALUES, LEAST_ROWS, LEAF_ROWS = 1 << 22, 2048, 256
#: Rounding error of distances, as a share of the vectors' length: roots of differences keep half the digits.
ROUNDING = 1e-6


class VantageTree:
    """A tree over the rows of ``vectors``, for queries by inner product."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        squares = (vectors**2).sum(axis=1)
        self.square = squares.max()
        self.level = np.hstack([vectors, np.sqrt(np.maximum(0, self.square - squares))[:, None]])
        self.root = self._grow(np.arange(len(ids)))

    def _grow(self, rows: np.ndarray) -> tuple:
        """A leaf holds its rows; a node its vantage point and, per half, the range of distances."""
        if len(rows) <= LEAF_ROWS:
            return (rows,)
        point = self.level[rows[len(rows) // 2]]
        far = np.sqrt(((self.level[rows] - point) ** 2).sum(axis=1))
        order = np.argsort(far, kind="stable")
        halves = []
        for part in (order[: len(order) // 2], order[len(order) // 2 :]):
            halves.append((far[part[0]], far[part[-1]], self._grow(rows[part])))
        return point, halves

    def search(self, own: np.ndarray, queries: np.ndarray, most: int, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """For each query the best ids (-1: none) and inner products; rows with the query's id are left out."""
        ids, scores = np.full((len(queries), most), -1), np.full((len(queries), most), -np.inf)
        lengths = (queries**2).sum(axis=1)
        flat = np.hstack([queries, np.zeros((len(queries), 1))])

        def visit(node: tuple, who: np.ndarray) -> None:
            if len(node) == 1:
                rows = node[0]
                found = np.einsum("qd,nd->qn", queries[who], self.vectors[rows])  # the same sum for equal vectors
                found[own[who][:, None] == self.ids[rows]] = -np.inf
                every = np.hstack([scores[who], found])
                names = np.hstack([ids[who], np.broadcast_to(self.ids[rows], found.shape)])
                order = np.lexsort((names, -every), axis=1)[:, :most]
                scores[who], ids[who] = np.take_along_axis(every, order, 1), np.take_along_axis(names, order, 1)
                return
            point, halves = node
            far = np.sqrt(((flat[who] - point) ** 2).sum(axis=1))
            middle = (halves[0][1] + halves[1][0]) / 2
            for half in halves if (far < middle).mean() >= 0.5 else halves[::-1]:
                low, high, child = half
                gap = np.maximum(low - far, far - high)
                worst = np.sqrt(np.maximum(0, self.square + lengths[who] - 2 * scores[who, -1]))
                near = who[gap <= reach * worst + ROUNDING * np.sqrt(self.square + lengths[who])]
                if len(near):
                    visit(child, near)

        visit(self.root, np.arange(len(queries)))
        return ids, scores


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(flat.reshape(len(column), -1), np.float64)


def usable(vector: str) -> F.Column:
    """Whether a vector takes part: no null or non-finite component, and not zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    vectors: DataFrame, queries: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", most: int = 20, reach: float = 1.0
) -> DataFrame:
    """The ``most`` vectors with the largest inner product for every query.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` in double
    precision; equal scores rank by the smaller id. Rows with the query's own
    id are no candidates. Vectors that are null, zero or hold null or
    non-finite components take no part, and only vectors of the same length are
    compared. Of queries that repeat an id, the smallest vector counts. An empty
    table on either side gives an empty result. Every query meets every shard of
    vectors; no pair of rows is joined.
    """
    spark = vectors.sparkSession
    fit = [F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")]
    rows = vectors.select(*fit).where(usable("v") & F.col("id").isNotNull())
    asked = queries.select(*fit).where(usable("v") & F.col("id").isNotNull()).groupBy("id").agg(F.min("v").alias("v"))
    count, longest = rows.agg(F.count("*"), F.max(F.size("v"))).first()
    spread = min(spark.sparkContext.defaultParallelism, -(-count // LEAST_ROWS))
    shards = max(1, spread, -(-count * (longest or 0) // SHARD_VALUES))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, tree = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)])
            edges = np.flatnonzero((np.diff(keys) != 0).any(axis=0)) + 1
            for start, end in zip([0, *edges], [*edges, batch.num_rows]):
                if start == end:
                    continue
                part, (*own, is_query) = batch.slice(start, end - start), keys[:, start].tolist()
                if own != shard:
                    shard, held, tree = own, [], None
                if not is_query:
                    held.append((part.column(3).to_numpy(), _matrix(part.column(4))))
                    continue
                if held:
                    tree, held = VantageTree(*(np.concatenate(side) for side in zip(*held))), []
                if tree is not None:
                    who = part.column(3).to_numpy()
                    ids, scores = tree.search(who, _matrix(part.column(4)), most, reach)
                    found = np.isfinite(scores)
                    columns = [np.repeat(who, found.sum(axis=1)), ids[found], scores[found]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    dealt = rows.select(F.size("v").alias("size"), F.pmod(F.xxhash64("id", "v"), F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("asked"), "id", "v")
    every = asked.select(F.size("v").alias("size"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(1).alias("asked"), "id", "v")
    placed = dealt.unionByName(every).repartitionById(shards, F.col("shard")).sortWithinPartitions("size", "shard", "asked")
    found = placed.mapInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")
