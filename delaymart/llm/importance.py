"""Draw the documents that look most like a target collection.

A document's features are runs of its words, hashed into a fixed number of
buckets.  A bucket's gain is the logarithm of how much more frequent it is in
the target texts than in all documents.  The sum of a document's gains, plus
noise that depends on its doc_id only, is its score, and the highest scores
are drawn.  That equals drawing without replacement by importance weight.

Words repeat, so each batch of texts interns its features first: an
open-addressed table of NumPy arrays keeps one slot per distinct feature, found
by its XXH64 and verified byte by byte.  A slot's bucket is computed once;
counts and sums then only follow slot numbers.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from delaymart.workspace import run_folder, store

BUCKETS = 10_000
LONGEST_RUN = 1  # words in a feature
PERCENT = 10
MIN_WORDS = 20
SEED = "2024"
# Bytes of text whose features are interned together.
PART_BYTES = 4 << 20

# Words are runs of 0-9, letters and all characters beyond ASCII; A-Z are lower-cased.
_WORD_BYTES = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))


class FeatureTable:
    """Distinct byte strings of one buffer, in an open-addressed table.

    After construction, ``slots`` names each occurrence's slot, and ``first``
    maps each slot to the occurrence that took it (-1: free).
    """

    def __init__(self, buffer: bytes, starts: np.ndarray, lengths: np.ndarray, keys: np.ndarray):
        self._words = np.ndarray((len(buffer) + 1,), "<u8", buffer + bytes(8), strides=(1,))
        self._starts, self._lengths, self._keys = starts, lengths, keys
        size = 1 << max(4, (2 * len(keys)).bit_length())
        self.first = np.full(size, -1, np.int64)
        self.slots = (keys & np.uint64(size - 1)).astype(np.int64)
        waiting = np.arange(len(keys))
        while len(waiting):
            at = self.slots[waiting]
            free = self.first[at] < 0
            self.first[at[free]] = waiting[free]
            waiting = waiting[~self._same(waiting, self.first[at])]
            self.slots[waiting] = (self.slots[waiting] + 1) & (size - 1)

    def _same(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether occurrences hold the same bytes; keys alone never decide it."""
        same = (self._keys[a] == self._keys[b]) & (self._lengths[a] == self._lengths[b])
        check = np.flatnonzero(same & (a != b))
        at = 0
        while len(check):
            left = self._lengths[a[check]] - at
            check, left = check[left > 0], left[left > 0]
            differ = self._words[self._starts[a[check]] + at] ^ self._words[self._starts[b[check]] + at]
            spare = (np.maximum(8 - left, 0) * 8).astype(np.uint64)
            wrong = (differ << spare) != 0
            same[check[wrong]] = False
            check = check[~wrong]
            at += 8
        return same


def _pieces(texts: list[str | None], longest: int, most: int) -> Iterator[list[tuple[int, list[bytes], int]]]:
    """Groups of (row, words, repeated) of about ``most`` bytes.

    A longer text is cut between words; its later pieces repeat the last words
    of the piece before, so that runs across the cut are found.
    """
    group, held = [], 0
    for row, text in enumerate(texts):
        data = (text or "").encode().translate(_WORD_BYTES)
        start, carry = 0, []
        while start < len(data):
            end = len(data)
            if end - start > most:
                end = data.find(b" ", start + most)
                end = len(data) if end < 0 else end
            words = data[start:end].split()
            group.append((row, carry + words, len(carry)))
            held += end - start
            carry = (carry + words)[-(longest - 1) :] if longest > 1 else []
            start = end
            if held >= most:
                yield group
                group, held = [], 0
    if group:
        yield group


def _features(group: list[tuple[int, list[bytes], int]], longest: int) -> tuple[FeatureTable, np.ndarray, np.ndarray, bytes]:
    """The interned features of a group of texts: table, row of each occurrence, and each slot's bytes' place."""
    words = list(chain.from_iterable(w for _, w, _ in group))
    sizes = np.array([len(w) for _, w, _ in group])
    piece = np.repeat(np.arange(len(group)), sizes)
    repeated = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < np.repeat([r for *_, r in group], sizes)
    buffer = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    found = []
    for run in range(1, longest + 1):
        last = len(words) - run + 1
        if last <= 0:
            break
        keep = np.flatnonzero((piece[:last] == piece[run - 1 :]) & ~repeated[run - 1 :])
        low, high = starts[keep], ends[keep + run - 1]
        pieces = words if run == 1 and len(keep) == len(words) else map(buffer.__getitem__, map(slice, low.tolist(), high.tolist()))
        found.append((low, high - low, np.fromiter(map(xxhash.xxh64_intdigest, pieces), np.uint64, len(keep)), piece[keep]))
    if not found:
        none = np.zeros(0, np.int64)
        found = [(none, none, none.astype(np.uint64), none)]
    low, length, keys, of_piece = (np.concatenate(x) for x in zip(*found, strict=True))
    rows = np.array([row for row, *_ in group])[of_piece]
    return FeatureTable(buffer, low, length, keys), rows, np.stack([low, low + length]), buffer


def _slot_buckets(table: FeatureTable, places: np.ndarray, buffer: bytes, buckets: int) -> np.ndarray:
    """Each taken slot's bucket, by the CRC-32 of its bytes."""
    out = np.zeros(len(table.first), np.int64)
    taken = np.flatnonzero(table.first >= 0)
    low, high = places[:, table.first[taken]].tolist() if len(taken) else ([], [])
    out[taken] = [zlib.crc32(buffer[a:b]) % buckets for a, b in zip(low, high, strict=True)]
    return out


def bucket_counts(texts: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for group in _pieces(batch["text"].to_pylist(), longest, PART_BYTES):
                table, _, places, buffer = _features(group, longest)
                counts = np.bincount(table.slots, minlength=len(table.first))
                np.add.at(total, _slot_buckets(table, places, buffer, buckets), counts)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():  # at most one row per bucket
        out[bucket] = n
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of log odds of each bucket, target against documents, each count raised by one."""
    buckets = len(documents)
    all_documents, all_target = int(documents.sum()), int(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1) * (all_documents + buckets) / ((s + 1) * (all_target + buckets))))
        for s, t in zip(documents.tolist(), target.tolist(), strict=True)
    ], np.int64)


def noise(doc_id: int | None, seed: str = SEED) -> int:
    """Thousandths of a Gumbel variate that depends on the seed and the doc_id only."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def scores(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST_RUN, seed: str = SEED) -> DataFrame:
    """Rows (doc_id, n_words, n_features, weight, score), one per document row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_features, weight = np.zeros((3, batch.num_rows), np.int64)
            for group in _pieces(batch["text"].to_pylist(), longest, PART_BYTES):
                table, rows, places, buffer = _features(group, longest)
                of_slot = gains[_slot_buckets(table, places, buffer, len(gains))]
                np.add.at(weight, rows, of_slot[table.slots])
                n_features += np.bincount(rows, minlength=batch.num_rows)
                for row, words, repeated in group:
                    n_words[row] += len(words) - repeated
            ids = batch["doc_id"]
            score = weight + np.array([noise(i, seed) for i in ids.to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays(
                [ids, *map(pa.array, (n_words, n_features, weight, score))], ["doc_id", "n_words", "n_features", "weight", "score"]
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long, score long")


def importance_ranks(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    longest: int = LONGEST_RUN,
    buckets: int = BUCKETS,
    min_words: int = MIN_WORDS,
    seed: str = SEED,
) -> DataFrame:
    """Every document's doc_id, n_features, weight, score, and its rank if it is drawn.

    Of the documents with ``min_words`` words or more, the ``percent`` % with
    the highest scores are drawn, ties to the smaller doc_id.  Other columns
    are ignored.  NULL and empty texts have no features and weight 0.  Rows
    that repeat a doc_id are ranked one by one; rows without a doc_id share
    one noise value and come last among ties.  Empty tables are fine: without target
    texts, rare features count most.
    """
    spark = docs.sparkSession
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.desc("fits"), F.desc("score"), F.asc_nulls_last("doc_id")]
    work = run_folder(spark, "importance")
    # Written first: finding the ranges reads the scores twice.
    scored = store(scores(docs, gains, longest, seed).withColumn("fits", F.col("n_words") >= min_words), f"{work}/scores")
    # Ranges of scores are numbered apart, so no task sees all documents.  They
    # are written too, so that a row's range never changes.
    ranges = store(scored.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()), f"{work}/ranges")
    sizes = ranges.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), F.count_if("fits").alias("fits")).orderBy("part").collect()
    drawn = sum(s["fits"] for s in sizes) * percent // 100
    before, starts = 0, []
    for s in sizes:
        starts += [F.lit(s["part"]), F.lit(before)]
        before += s["rows"]
    start = F.create_map(*starts)[F.col("part")] if starts else F.lit(0)
    rank = F.row_number().over(Window.partitionBy("part").orderBy(*order)) + start
    return ranges.withColumn("rank", rank.cast("long")).select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    )


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, **options) -> DataFrame:
    """The drawn documents with all their columns.  Takes the options of :func:`importance_ranks`."""
    drawn = importance_ranks(docs, target, percent, **options).where("rank is not null").select(F.col("doc_id").alias("drawn")).distinct()
    return docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["drawn"]), "left_semi")


def document_importance(spark: SparkSession, root: str) -> DataFrame:
    """Rank all documents by how much they look like the benchmark's texts."""
    return importance_ranks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
