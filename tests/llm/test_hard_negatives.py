"""Hard negatives against the scores of all rows, and made-up odd rows."""

import math

import numpy as np

from tickloom.llm import hard_negatives
from tickloom.llm.hard_negatives import mine, strassen


def plain(rows: list[tuple], anchors: set[int]) -> list[tuple]:
    """For ids, labels and vectors of one length."""
    rows = [
        (i, label, [math.floor(256 * x) for x in vector])
        for i, label, vector in rows
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector)
    ]
    found = []
    for anchor, own, vector in rows:
        if anchor not in anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, label) for i, label, v in rows)
        for minus, positive, _ in [s for s in scored if s[2] == own and s[1] != anchor][:5]:
            window = [s for s in scored if s[2] != own and 50 * -minus <= 100 * -s[0] <= 95 * -minus]
            found += [(anchor, positive, rank, i, -minus, -score) for rank, (score, i, _) in enumerate(window[:3], 1)]
    return sorted(found)


def test_product_by_quarters_is_exact():
    rng = np.random.default_rng(2)
    for shape in ((1, 1, 1), (33, 64, 70), (65, 33, 129), (100, 300, 41), (256, 64, 257)):
        a, b = (rng.integers(-(2**27), 2**27, side) for side in (shape[:2], shape[1:]))
        assert (strassen(a, b) == a @ b).all()


def test_negatives_equal_those_of_a_full_comparison(spark, sf0001, monkeypatch):
    vectors = spark.read.parquet(f"{sf0001}/embeddings.parquet").selectExpr("vec_id", "embedding", "pmod(label + int(vec_id % 7 = 0), 10) label")
    expected = plain([(r.vec_id, r.label, r.embedding) for r in vectors.collect()], set(range(0, 10**6, 10)))
    assert expected and sorted(map(tuple, mine(vectors, "vec_id % 10 = 0").collect())) == expected
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", 700)  # several blocks, small tiles
    monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", 4)
    assert sorted(map(tuple, mine(vectors.repartition(3), "vec_id % 10 = 0").collect())) == expected


def test_odd_rows(spark):
    rng = np.random.default_rng(4)
    usual = [(i, int(rng.integers(3)), [float(x) for x in rng.integers(0, 3, 4) / 2]) for i in range(60)]
    copies = [(i, i % 2, [1.0, 1.0, 0.5, 0.5]) for i in range(100, 140)]
    odd = [
        (200, None, [1.0] * 4), (201, 1, None), (202, 1, [1.0, None, 0.0, 0.0]), (203, 2, [float("nan")] * 4),
        (None, 1, [1.0] * 4), (204, 0, [0.0] * 4), (205, 0, [1e300, 0.0, 0.0, float("inf")]),
    ]
    rows = usual + copies + odd
    vectors = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, label int, embedding array<double>, rank int")
    expected = plain(rows, {0, 5, 100, 101, 200, 204})
    assert expected and sorted(map(tuple, mine(vectors, "vec_id in (0, 5, 100, 101, 200, 204)").collect())) == expected
    longer = spark.createDataFrame([(300, 1, [9.0] * 5, 0), (301, 1, [], 0)], vectors.schema)
    assert sorted(map(tuple, mine(vectors.union(longer), "vec_id in (0, 5, 100, 101, 200, 204, 300, 301)").collect())) == expected
    assert mine(vectors.limit(0), "true").collect() == mine(vectors, "false").collect() == []
