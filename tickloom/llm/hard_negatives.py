"""Hard negatives for contrastive training, from exact integer inner products.

For each anchor, the positives are the nearest rows of its own label, and the hard
negatives of a positive are the nearest rows of other labels whose score lies in a
window below the positive's. Vectors are scaled to integers, so scores are exact
and ties are real ones.

Anchors go out in blocks of bounded size; every task multiplies them with its own
rows, tile by tile, by Strassen's method. Per anchor it keeps the best rows only,
and these short lists are merged. Windows need the final positives, so a block
takes two passes; the table of vectors itself is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Components of the anchors in one block (32 MB), and rows of anchors and of candidates in a tile.
BLOCK_VALUES, TILE_ANCHORS, TILE_ROWS = 1 << 22, 512, 4096
#: A side of a product up to which it is computed directly.
LEAF = 32
NONE = -np.iinfo(np.int64).max


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two integer matrices, exact wherever the result fits 64 bits.

    Each matrix is cut into quarters, after a zero row or column where a side is
    odd; seven products of their sums replace the usual eight. Sums that pass 64
    bits on the way wrap around and cancel out again.
    """
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return np.einsum("ri,ic->rc", a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    r, i, c = (side // 2 for side in (*a.shape, b.shape[1]))
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    m1 = strassen(a11 + a22, b11 + b22)
    m2 = strassen(a21 + a22, b11)
    m3 = strassen(a11, b12 - b22)
    m4 = strassen(a22, b21 - b11)
    m5 = strassen(a11 + a12, b22)
    m6 = strassen(a21 - a11, b11 + b12)
    m7 = strassen(a12 - a22, b21 + b22)
    product = np.empty((2 * r, 2 * c), np.int64)
    product[:r, :c], product[:r, c:] = m1 + m4 - m5 + m7, m3 + m5
    product[r:, :c], product[r:, c:] = m2 + m4, m1 - m2 + m3 + m6
    return product[:rows, :columns]


class Heaps:
    """The highest scores of every anchor and the rows they belong to; equal scores by the smaller id."""

    def __init__(self, anchors: int, most: int) -> None:
        self.scores = np.full((anchors, most), NONE)
        self.ids = np.full((anchors, most), np.iinfo(np.int64).max)

    def push(self, anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray, least: np.ndarray | None = None) -> None:
        """Offer rows, in the order of their ids, to some anchors; :data:`NONE` and scores below ``least`` are no offer."""
        scores, every = scores.copy(), np.arange(len(anchors))
        for _ in range(self.scores.shape[1]):
            at = scores.argmax(axis=1)  # the first of equal scores
            best = scores[every, at]
            better = (best > NONE) & (best >= self.scores[anchors, -1])
            if least is not None:
                better &= best >= least
            if not better.any():
                break
            scores[every, at] = NONE
            to = anchors[better]
            merged = np.column_stack([self.scores[to], best[better]])
            names = np.column_stack([self.ids[to], ids[at[better]]])
            order = np.lexsort((names, -merged), axis=1)[:, :-1]
            self.scores[to], self.ids[to] = np.take_along_axis(merged, order, 1), np.take_along_axis(names, order, 1)


class Anchors:
    """The anchors of one block, with their vectors by length."""

    def __init__(self, rows: list) -> None:
        self.ids = np.array([r["id"] for r in rows], np.int64)
        self.labels = np.array([r["label"] for r in rows], np.int64)
        lengths = np.array([len(r["vector"]) for r in rows], np.int64)
        self.by_length = {
            int(n): (at, np.array([rows[i]["vector"] for i in at], np.int64).reshape(len(at), n))
            for n in np.unique(lengths)
            for at in [np.flatnonzero(lengths == n)]
        }


def _tiles(anchors: Anchors, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The scores of anchors with rows, tile by tile: anchors, row ids in order, row labels and the scores."""
    for batch in batches:
        batch = batch.sort_by("id")
        ids, labels, vectors = batch["id"].to_numpy(), batch["label"].to_numpy(), batch["vector"]
        lengths = vectors.value_lengths().to_numpy()
        for length, (which, matrix) in anchors.by_length.items():
            same = np.flatnonzero(lengths == length)
            for start in range(0, len(same), TILE_ROWS):
                rows = same[start : start + TILE_ROWS]
                tile = vectors.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), length)
                for first in range(0, len(which), TILE_ANCHORS):
                    part = slice(first, first + TILE_ANCHORS)
                    yield which[part], ids[rows], labels[rows], strassen(matrix[part], tile.T)


def _emit(heaps: list[Heaps], anchors: Anchors) -> pa.RecordBatch:
    """What the heaps hold: anchor, number of the heap, row and score."""
    parts = []
    for number, heap in enumerate(heaps):
        anchor, place = np.nonzero(heap.scores > NONE)
        parts.append((anchors.ids[anchor], np.full(len(anchor), number), heap.ids[anchor, place], heap.scores[anchor, place]))
    names = ["anchor_id", "slot", "other_id", "score"]
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*parts)], names)


def _merged(rows: DataFrame, search: Callable, most: int) -> DataFrame:
    """The best rows of every anchor and slot over all tasks, ranked."""
    found = rows.mapInArrow(search, "anchor_id long, slot long, other_id long, score long")
    best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def _positives(rows: DataFrame, anchors: Anchors, most: int) -> DataFrame:
    """The nearest other rows of each anchor's own label."""
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = shared.value
        heap = Heaps(len(anchors.ids), most)
        for which, ids, labels, scores in _tiles(anchors, batches):
            positive = (labels == anchors.labels[which, None]) & (ids != anchors.ids[which, None])
            heap.push(which, np.where(positive, scores, NONE), ids)
        yield _emit([heap], anchors)

    return _merged(rows, search, most)


def _negatives(rows: DataFrame, anchors: Anchors, positives: list, most: int, window: tuple[int, int]) -> DataFrame:
    """The nearest rows of other labels in the window below each positive, which comes along."""
    place = {int(anchor): i for i, anchor in enumerate(anchors.ids)}
    slots = max((p["rank"] for p in positives), default=0)
    low, high = np.full((2, slots, len(place)), NONE)
    low[:] = -NONE
    for p in positives:
        at = p["rank"] - 1, place[p["anchor_id"]]
        low[at], high[at] = -(-window[0] * p["score"] // 100), window[1] * p["score"] // 100
    shared = rows.sparkSession.sparkContext.broadcast((anchors, low, high))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, low, high = shared.value
        heaps = [Heaps(len(anchors.ids), most) for _ in low]
        for which, ids, labels, scores in _tiles(anchors, batches):
            negative = np.where(labels != anchors.labels[which, None], scores, NONE)
            for heap, least, highest in zip(heaps, low[:, which], high[:, which]):
                heap.push(which, np.where(negative <= highest[:, None], negative, NONE), ids, least)
        if heaps:
            yield _emit(heaps, anchors)

    known = [(p["anchor_id"], p["rank"] - 1, p["other_id"], p["score"]) for p in positives]
    of = rows.sparkSession.createDataFrame(known, "anchor_id long, slot long, positive_id long, positive_score long")
    return _merged(rows, search, most).join(of, ["anchor_id", "slot"])


def mine(
    vectors: DataFrame,
    is_anchor: str,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: int = 256,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """The hard negatives of every anchor and each of its positives.

    ``is_anchor`` is a condition on ``vectors``. Components count as
    ``floor(scale * x)`` in 64 bits. Scores between the two per cents of the
    positive's score, both included, lie in the window. Returns ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``; equal scores rank by the smaller id.

    Rows with a null id, label or vector, or a null or non-finite component,
    take no part. Only vectors of the same length are compared. Of anchors that
    repeat an id the smallest counts, and rows with its id are not its
    positives; other repeated rows each take part. Empty tables give an empty
    result.
    """
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    named = vectors.select(
        F.col(vec_id).cast("long").alias("id"),
        F.col(label).cast("long").alias("label"),
        F.col(vector).cast("array<double>").alias("vector"),
        F.expr(is_anchor).alias("is_anchor"),
    )
    whole = named.where("id is not null and label is not null and vector is not null").where(~bad)
    scaled = whole.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))
    rows = scaled.select("id", "label", "vector")
    asked = scaled.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    values = asked.agg(F.sum(F.size("vector") + 1)).first()[0] or 0
    blocks = -(-values // BLOCK_VALUES) or 1
    found = None
    for block in range(blocks):
        anchors = Anchors(asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect())
        nearest = _positives(rows, anchors, positives).collect()
        mined = _negatives(rows, anchors, nearest, negatives, window)
        found = mined if found is None else found.unionAll(mined)
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
