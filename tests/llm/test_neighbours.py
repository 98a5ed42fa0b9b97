"""The forest search against exact cosines with all vectors."""

import os

import numpy as np
import pytest

from delaymart.llm import neighbours


def exact(ids, vectors, query, k=5):
    rows = [i for i in range(len(ids)) if ids[i] != ids[query]]
    norm = np.linalg.norm
    scores = {int(ids[i]): float((vectors[query] * vectors[i]).sum() / (norm(vectors[query]) * norm(vectors[i]))) for i in rows}
    return sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:k]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_recall(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = spark.read.parquet(f"{root}/embeddings.parquet").collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], np.float64)
    got = {}
    for r in neighbours.embedding_neighbours(spark, root).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    asked = np.flatnonzero(ids % 50 == 0)
    assert got.keys() == set(ids[asked].tolist())
    found = total = 0
    for i in asked:
        want, have = dict(exact(ids, vectors, i)), got[ids[i]]
        assert sorted(have) == [1, 2, 3, 4, 5]
        assert all(abs(want[v] - s) < 1e-12 for v, s in have.values() if v in want)
        found, total = found + len(want.keys() & {v for v, _ in have.values()}), total + len(want)
    assert found / total >= 0.95


def test_odd_vectors_and_ties(spark):
    rng = np.random.default_rng(4)
    one = rng.normal(size=4).tolist()
    rows = [(i, one) for i in range(100, 60, -1)]
    rows += [(i, rng.normal(size=4).tolist()) for i in range(200, 230)]
    odd = [(1, None), (2, [0.0] * 4), (3, [1.0, None, 0.0, 0.0]), (4, [float("nan")] * 4), (5, [float("inf"), 1.0, 1.0, 1.0]),
           (6, [1.0]), (7, []), (None, one), (100, one)]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows + odd], "vec_id long, embedding array<double>, rank int")
    got = {}
    for r in neighbours.nearest_neighbours(table, table).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    assert got.keys() == set(ids.tolist())
    for n, i in enumerate(ids.tolist()):
        assert [v for v, _ in got[i]] == [v for v, _ in exact(ids, vectors, n)]


def test_repeated_rows_change_nothing(spark):
    rng = np.random.default_rng(8)
    one = rng.normal(size=4).tolist()
    rows = [(i, one) for i in range(20)] + [(i, rng.normal(size=4).tolist()) for i in range(20, 300)]
    table = spark.createDataFrame(rows * 2, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest_neighbours(table, table).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    assert got == {i: [v for v, _ in exact(ids, vectors, i)] for i in range(300)}


def test_an_id_with_several_vectors_takes_one_place(spark):
    rows = [(0, [1.0, 0.0])] + [(1, [1.0, n / 100]) for n in range(1, 10)] + [(i, [1.0, float(i)]) for i in range(2, 9)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table.where("vec_id = 0"), table).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [1, 2, 3, 4, 5] and got[0].score == pytest.approx(1 / np.hypot(1, 0.01))


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<double>")
    assert [(r.query_id, r.vec_id) for r in neighbours.nearest_neighbours(table, table).orderBy("query_id").collect()] == [(0, 1), (1, 0)]
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0)).collect() == []
    assert neighbours.nearest_neighbours(table.limit(0), table).collect() == []
