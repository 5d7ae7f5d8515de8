import numpy as np
from pyspark.sql import functions as F

from claimwright.llm.neighbours import hilbert_keys, nearest_neighbours

VECTORS = "vec_id bigint, embedding array<float>, label int, point string"


def search(spark, vectors: list, k: int):
    df = spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 0, "clash") for i, v in vectors], VECTORS).repartition(3)
    out: dict = {}
    for r in sorted(nearest_neighbours(df, F.col("vec_id") % 5 == 0, k=k).collect(), key=lambda r: (r.query_id, r.rank)):
        own = out.setdefault(r.query_id, [])
        assert r.rank == len(own) + 1
        own.append((r.vec_id, r.score))
    return out


def exact(vectors: dict, k: int) -> dict:
    points = {i: np.float32(v).astype(float) for i, v in vectors.items()}
    return {q: sorted(((i, float((v * points[q]).sum())) for i, v in points.items() if i != q), key=lambda x: (-x[1], x[0]))[:k] for q in points if q % 5 == 0}


def test_curve_visits_neighbouring_cells():
    grid = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(1)
    vectors = {i: v for i, v in enumerate(rng.normal(size=(6_000, 12)))}
    got, want = search(spark, list(vectors.items()), 10), exact(vectors, 10)
    assert got.keys() == want.keys()
    scores = {q: dict(own) for q, own in want.items()}
    hits = [i in scores[q] for q, own in got.items() for i, _ in own]
    assert len(hits) == 10 * len(want) and np.mean(hits) >= 0.9
    assert all(abs(s - scores[q][i]) < 1e-12 for q, own in got.items() for i, s in own if i in scores[q])


def test_copies_ties_and_unusable_vectors(spark):
    copies = {i: [1.0, 2.0] for i in range(60)}
    others = {100: [1.0, 0.0], 101: [0.0, 0.5], 105: [-1.0, 0.0]}
    bad = [(200, None), (201, [0.0, 0.0]), (205, [None, 1.0]), (206, [float("nan"), 1.0]), (207, [float("inf"), 1.0]), (208, [1.0]), (None, [1.0, 1.0]), (7, [1.0, 2.0])]
    got, want = search(spark, [*copies.items(), *others.items(), *bad], 8), exact(copies | others, 8)
    assert {q: [i for i, _ in own] for q, own in got.items()} == {q: [i for i, _ in own] for q, own in want.items()}


def test_fewer_vectors_than_asked_for(spark):
    assert search(spark, [], 3) == {}
    assert search(spark, [(5, [1, 0]), (6, [1, 1])], 3) == {5: [(6, 1.0)]}
