"""Approximate nearest neighbours by cosine with a forest of random-projection trees.

Each tree halves the vectors again and again by a random direction, at the
median of a bounded sample.  A query walks all trees at once: one priority
queue holds the unvisited branches of every tree, ordered by how far the query
lies from them, and leaves are taken from it until enough of the table is
covered.  The vectors in these leaves are then ranked by their exact cosine.

Every vector is in one leaf of each tree, and queries meet vectors only in the
leaves that they visit.  Large leaves and large query sets are dealt in parts,
so no task holds more than PART_ROWS of either.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

K = 5
TREES, DEPTH = 4, 6
# Vectors used to place the splits.
SAMPLE_ROWS = 20_000
LEAF_ROWS = 100
# A query visits this share of all leaves, and leaves with about MIN_ROWS vectors at least.
SHARE, MIN_ROWS = 0.35, 4000
PART_ROWS = 10_000
SCHEMA = "query_id long, rank int, vec_id long, score double"


class Forest:
    """Random directions and thresholds of all trees; node i of a level has the children 2i and 2i + 1."""

    def __init__(self, sample: np.ndarray, trees: int, depth: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.depth = depth
        self.directions, self.thresholds = [], []
        for _ in range(trees):
            directions, thresholds = [], []
            node = np.zeros(len(sample), np.int64)
            for level in range(depth):
                direction = rng.normal(size=(1 << level, sample.shape[1]))
                direction /= np.linalg.norm(direction, axis=1, keepdims=True)
                side = np.einsum("nd,nd->n", sample, direction[node])
                threshold = np.array([np.median(side[node == i]) if (node == i).any() else 0.0 for i in range(1 << level)])
                node = 2 * node + (side > threshold[node])
                directions.append(direction)
                thresholds.append(threshold)
            self.directions.append(directions)
            self.thresholds.append(thresholds)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree."""
        out = []
        for directions, thresholds in zip(self.directions, self.thresholds, strict=True):
            node = np.zeros(len(vectors), np.int64)
            for direction, threshold in zip(directions, thresholds, strict=True):
                node = 2 * node + (np.einsum("nd,nd->n", vectors, direction[node]) > threshold[node])
            out.append(node)
        return np.array(out)

    def visit(self, query: np.ndarray, leaves: int) -> list[tuple[int, int]]:
        """The first ``leaves`` leaves (tree, leaf) in the order of the shared priority queue.

        A branch's priority is the sum of squared distances between the query
        and the splits that part them.
        """
        sides = [[d @ query - t for d, t in zip(*tree, strict=True)] for tree in zip(self.directions, self.thresholds, strict=True)]
        queue = [(0.0, tree, 0, 0) for tree in range(len(sides))]
        found = []
        while queue and len(found) < leaves:
            far, tree, level, node = heapq.heappop(queue)
            if level == self.depth:
                found.append((tree, node))
                continue
            side = sides[tree][level][node]
            near = 2 * node + (side > 0)
            heapq.heappush(queue, (far, tree, level + 1, near))
            heapq.heappush(queue, (far + side * side, tree, level + 1, near ^ 1))
        return found


def _unit(batch: pa.RecordBatch) -> np.ndarray:
    vectors = np.array(batch["vector"].flatten(), np.float64).reshape(batch.num_rows, -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _nearest(queries: pa.Table, members: pa.Table, k: int) -> pa.Table:
    """Each query's k nearest members of one cell, by exact cosine; an id with several vectors counts by its nearest."""
    columns = ["query_id", "vec_id", "score"]
    if not queries.num_rows or not members.num_rows:
        return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], columns)
    members = members.sort_by("vec_id")
    q, m = (np.array(t["vector"].combine_chunks().flatten(), np.float64).reshape(t.num_rows, -1) for t in (queries, members))
    q_ids, m_ids = queries["vec_id"].to_numpy(), members["vec_id"].to_numpy()
    q_norm, m_norm = np.linalg.norm(q, axis=1), np.linalg.norm(m, axis=1)
    own = np.flatnonzero(np.diff(m_ids, prepend=m_ids[0] - 1))  # where each id starts
    out = []
    for at in range(0, len(q), 256):
        part = slice(at, at + 256)
        rough = (q[part] @ m.T) / (q_norm[part, None] * m_norm)
        rough[q_ids[part, None] == m_ids] = -np.inf
        nearest = rough if len(own) == len(m) else np.maximum.reduceat(rough, own, axis=1)
        least = np.partition(nearest, -k, axis=1)[:, -k] if len(own) > k else np.full(len(rough), -2.0)
        # Sums of a matrix product depend on its shape, so what may be among the
        # nearest is summed again one pair at a time: equal vectors then tie.
        i, j = np.nonzero(rough >= np.maximum(least, -2.0)[:, None] - 1e-9)
        score = np.clip((q[at + i] * m[j]).sum(axis=1) / (q_norm[at + i] * m_norm[j]), -1, 1)
        order = np.lexsort((m_ids[j], -score, i))
        i, j, score = i[order], j[order], score[order]
        if len(own) < len(m):
            once = np.sort(np.unique(np.stack([i, m_ids[j]]), axis=1, return_index=True)[1])
            i, j, score = i[once], j[once], score[once]
        first = np.searchsorted(i, i)
        kept = np.arange(len(i)) - first < k
        out.append((q_ids[at + i[kept]], m_ids[j[kept]], score[kept]))
    return pa.table([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], columns)


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = K) -> DataFrame:
    """The k nearest vectors of every query: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding.  ``score`` is the cosine in double
    precision; ties go to the smaller vec_id.  A query never finds rows with its own
    vec_id.  Rows whose vec_id or vector is NULL, whose vector is zero or holds a NULL
    or a non-finite number, or has another length than most, take no part;
    nor do repeats of a vec_id with the same vector.  If there are fewer than k
    others, all are returned, as far as they lie in visited leaves.
    """
    spark = vectors.sparkSession
    # Repeats would take the places of other vectors below.
    members = _usable(vectors).dropDuplicates(["vec_id", "vector"])
    sizes = members.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).first()
    if sizes is None:
        return spark.createDataFrame([], SCHEMA)
    members = members.where(F.size("vector") == sizes["size"])
    queries = _usable(queries).where(F.size("vector") == sizes["size"])
    # Of equal vectors only the k + 1 smallest ids can be among anyone's nearest.
    equal = Window.partitionBy("vector").orderBy("vec_id")
    members = members.withColumn("nth", F.row_number().over(equal)).where(F.col("nth") <= k + 1).drop("nth")
    sample = members.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow().combine_chunks()
    points = np.concatenate([_unit(b) for b in sample.to_batches()])
    rows, asked = members.count(), queries.count()
    depth = max(0, min(DEPTH, int(np.log2(max(1, rows / LEAF_ROWS)))))
    forest = spark.sparkContext.broadcast(Forest(points, TREES, depth))
    visited = int(np.ceil(max(SHARE, MIN_ROWS / TREES / rows) * TREES * (1 << depth)))
    member_parts = 1 + rows // (PART_ROWS << depth)
    query_parts = 1 + asked // PART_ROWS

    def dealt(table: DataFrame, places, own: str, parts: int, other: str, others: int) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    row, tree, leaf = places(_unit(batch))
                    picked = batch.take(pa.array(row))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(tree, pa.int32()), pa.array(leaf, pa.int32()), picked["vec_id"], picked["vector"]],
                        ["tree", "leaf", "vec_id", "vector"],
                    )

        placed = table.mapInArrow(run, f"tree int, leaf int, vec_id long, vector {dict(table.dtypes)['vector']}")
        part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
        return placed.withColumn(own, part).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def all_leaves(points: np.ndarray):
        leaves = forest.value.leaves(points)
        return np.tile(np.arange(len(points)), len(leaves)), np.repeat(np.arange(len(leaves)), len(points)), leaves.ravel()

    def visited_leaves(points: np.ndarray):
        found = [(i, *at) for i, p in enumerate(points) for at in forest.value.visit(p, visited)]
        return tuple(np.array(found, np.int64).T)

    cell = ["tree", "leaf", "m", "q"]
    in_leaves = dealt(members, all_leaves, "m", member_parts, "q", query_parts)
    asking = dealt(queries.dropDuplicates(["vec_id"]), visited_leaves, "q", query_parts, "m", member_parts)
    found = asking.groupBy(*cell).cogroup(in_leaves.groupBy(*cell)).applyInArrow(
        lambda q, m: _nearest(q, m, k), "query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _usable(vectors: DataFrame) -> DataFrame:
    kind = "array<float>" if dict(vectors.dtypes)["embedding"] == "array<float>" else "array<double>"
    vector = F.col("embedding").cast(kind)
    finite = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).where(
        F.col("vec_id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)
    )


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_neighbours(vectors.where("vec_id % 50 = 0"), vectors)
