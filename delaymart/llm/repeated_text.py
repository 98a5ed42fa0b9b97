"""Remove passages that an earlier document already holds, exactly to the byte.

A byte goes if it lies in a 50-byte string that also starts in a document with
a smaller doc_id.  Comparing all suffixes would need many times the corpus in
shuffled data, so sparse suffix arrays are used:

* Every 50-byte window has an anchor, the q-gram in it with the smallest hash.
  Neighbouring windows with the same anchor form a run, and equal windows have
  equal anchors, so only runs with the same anchor can hold equal windows.
* A batch of documents gets a suffix array of its runs, sorted by the hash of
  the anchor and then of the run's text.  Arrays are dealt by anchor and join a
  logarithmic family of levels: two levels of like size are merged, and the
  merge scan finds runs that an earlier document has too.
* Runs that share their anchor and the text on one side of it, as at both ends
  of a repeated passage, go through the same index again, window by window, but
  only with the windows that reach to that side.

Within a batch only the earliest document's copy of a run is passed on, so a
passage that very many documents share reaches a task once per batch.  Suffix
arrays are the bulk of the shuffled data; all but their hashes is compressed
column by column.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaymart.workspace import run_folder, store

LENGTH = 50
Q = 24
SIDE = (LENGTH - Q) // 2
# Bytes of text in one batch, and in one piece of a long text.
BATCH_BYTES, PIECE = 8 << 20, 1 << 18
SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"

_BLOB = "bucket int, n int, key binary, rest binary"
_FOUND = "doc_id long, place long, repeated boolean"
_LOW = np.uint64(PIECE * 2 - 1)
# A place is a row's mark, the first window (31 bits), a side of the anchor (1 bit) and the number of windows (5 bits).
_MARK, _RIGHT, _COUNT = 37, 32, 31


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


# Strings are hashed as polynomials modulo 2**64 with an odd base, whose inverse moves any part to the front.
_BASE = 0x9E3779B97F4A7C15
_UP, _DOWN = _powers(_BASE, 2 * PIECE), _powers(pow(_BASE, -1, 1 << 64), 2 * PIECE)
_BYTE = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _hashes(piece: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the given parts of a piece."""
    sums = np.zeros(len(piece) + 1, np.uint64)
    np.cumsum(_BYTE[piece] * _UP[: len(piece)], out=sums[1:])
    return _mixed((sums[ends] - sums[starts]) * _DOWN[starts])


def _grams(part: bytes) -> np.ndarray:
    """Hashes of all q-grams."""
    a, b, c = (np.ndarray(len(part) - Q + 1, "<u8", part, i, (1,)) for i in (0, 8, 16))
    return _mixed(a * np.uint64(0xC2B2AE3D27D4EB4F) + b * np.uint64(0x165667B19E3779F9) + c * np.uint64(0x27D4EB2F165667C5))


def runs(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The runs of a text, piece by piece: anchor hash, text hash, sides, first window, number of windows.

    A window holds SIDE bytes before its anchor or as many after it.  ``sides``
    has a byte of hash for each of the two, or 0 where no window of the run
    reaches that far.  Runs that differ on both sides have no window in common.
    """
    for at in range(0, max(0, len(text) - LENGTH + 1), PIECE):
        part = text[at : at + PIECE + LENGTH - 1]
        hashes = _grams(part)
        # The smallest hash of each window, with its place in the low bits.
        least = (hashes & ~_LOW) | np.arange(len(hashes), dtype=np.uint64)
        width, reach = LENGTH - Q + 1, 1
        while reach < width:
            step = min(reach, width - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        anchor = (least & _LOW).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1])
        count = np.diff(np.append(first, len(anchor)))
        at_anchor, last = anchor[first], first + count - 1
        left, right = first <= at_anchor - SIDE, last >= at_anchor - SIDE
        parts = (
            (first, last + LENGTH),
            (np.where(left, at_anchor - SIDE, 0), np.where(left, at_anchor, 0)),
            (np.where(right, at_anchor + Q, 0), np.where(right, at_anchor + Q + SIDE, 0)),
        )
        own, before, after = np.split(_hashes(np.frombuffer(part, np.uint8), *map(np.concatenate, zip(*parts, strict=True))), 3)
        sides = np.where(left, 1 + before % np.uint64(255), 0) << 8 | np.where(right, 1 + after % np.uint64(255), 0)
        yield hashes[at_anchor], own, sides.astype(np.uint16), first + at, count


def windows_beside(part: bytes, first: np.ndarray, count: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Of each run in a piece, the windows that hold SIDE bytes before the anchor, or after it where ``right`` is set."""
    grams = first[:, None] + np.arange(LENGTH - Q + 1)
    middle = first + np.argmin(_grams(part)[grams] & ~_LOW, axis=1) - SIDE
    start = np.where(right, np.maximum(first, middle), first)
    count = np.where(right, first + count, np.minimum(first + count, middle + 1)) - start
    return np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())


def scan(key: np.ndarray, tail: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort rows by key and compare neighbours.

    Returns the order, and for each row in that order whether an earlier
    document has the same text, and the sides (1 before the anchor, 2 after it)
    that are equal in another document with the same anchor, but another text.
    """
    order = np.argsort(key)
    key, tail, doc = key[order], tail[order], doc[order]
    fresh = np.append(True, key[1:] != key[:-1])
    starts = np.flatnonzero(fresh)
    sizes = np.diff(np.append(starts, len(key)))
    repeated = doc > np.repeat(np.minimum.reduceat(doc, starts), sizes)
    # Different texts may share a key, but hardly ever: then their sides tell them apart.
    for group in np.flatnonzero(np.minimum.reduceat(tail, starts) != np.maximum.reduceat(tail, starts)):
        rows = np.arange(starts[group], starts[group] + sizes[group])
        for value in np.unique(tail[rows]):
            own = rows[tail[rows] == value]
            repeated[own] = doc[own] > doc[own].min()
    anchor = key >> np.uint64(32)
    starts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    several = (np.add.reduceat(fresh.astype(np.int32), starts) > 1) & (np.minimum.reduceat(doc, starts) != np.maximum.reduceat(doc, starts))
    rows = np.flatnonzero(np.repeat(several, np.diff(np.append(starts, len(key)))))
    shared = np.zeros(len(key), np.uint8)
    for bit, side in ((1, tail >> 8), (2, tail & 255)):
        own = rows[side[rows] > 0]
        if not len(own):
            continue
        group = anchor[own] << np.uint64(8) | side[own]
        own = own[np.argsort(group, kind="stable")]
        group = np.sort(group)
        starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        differ = [np.minimum.reduceat(x[own], starts) != np.maximum.reduceat(x[own], starts) for x in (key, doc)]
        shared[own[np.repeat(differ[0] & differ[1], np.diff(np.append(starts, len(own))))]] |= bit
    return order, repeated, shared


class Level:
    """A suffix array: rows of key (anchor, then text), sides, document, place and the sides that are shared."""

    def __init__(self, key: np.ndarray, tail: np.ndarray, doc: np.ndarray, place: np.ndarray, shared: np.ndarray | None = None):
        self.columns = key, tail, doc, place, np.zeros(len(key), np.uint8) if shared is None else shared

    def __len__(self) -> int:
        return len(self.columns[0])

    def scanned(self) -> tuple[Level, np.ndarray, np.ndarray]:
        """The level, sorted, without rows whose text an earlier document has; and those rows' documents and places."""
        key, tail, doc, place, shared = self.columns
        if not len(key):
            return self, doc, place
        order, repeated, several = scan(key, tail, doc)
        left, gone = order[~repeated], order[repeated]
        return Level(key[left], tail[left], doc[left], place[left], shared[left] | several[~repeated]), doc[gone], place[gone]


class Levels:
    """A logarithmic family of suffix arrays: sizes at least double from each level to the one before."""

    def __init__(self, found: Callable[[np.ndarray, np.ndarray], None]):
        self.levels: list[Level] = []
        self.found = found

    def add(self, level: Level) -> None:
        self.levels.append(level)
        while len(self.levels) > 1 and len(self.levels[-2]) < 2 * len(self.levels[-1]):
            self._merge()

    def _merge(self) -> None:
        b, a = self.levels.pop(), self.levels.pop()
        merged, doc, place = Level(*map(np.concatenate, zip(a.columns, b.columns, strict=True))).scanned()
        self.found(doc, place)
        self.levels.append(merged)

    def finish(self) -> Level | None:
        if len(self.levels) == 1:  # perhaps a batch that has met no other
            self.add(Level(*(c[:0] for c in self.levels[0].columns)))
        while len(self.levels) > 1:
            self._merge()
        return self.levels[0] if self.levels else None


def _packed(tail: np.ndarray, doc: np.ndarray, place: np.ndarray) -> bytes:
    """Columns of small or slowly changing numbers, byte by byte, compressed."""
    columns = np.diff(doc, prepend=0), place >> 6, (place & 63).astype(np.uint8), tail
    planes = b"".join(np.ascontiguousarray(c.view(np.uint8).reshape(len(c), -1).T).tobytes() for c in columns)
    return pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(data: bytes, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    planes = np.frombuffer(pa.decompress(data, 19 * n, codec="zstd", asbytes=True), np.uint8).reshape(19, n)
    doc, first, count, tail = (np.ascontiguousarray(planes[i:j].T).view(t)[:, 0] for i, j, t in ((0, 8, np.int64), (8, 16, np.int64), (16, 17, np.uint8), (17, 19, np.uint16)))
    return tail, np.cumsum(doc), first << 6 | count


def _blobs(key: np.ndarray, tail: np.ndarray, doc: np.ndarray, place: np.ndarray, buckets: int) -> Iterator[dict]:
    """A batch's suffix array, scanned within itself and dealt by anchor; repeats found already have no key."""
    if not len(key):
        return
    order, repeated, _ = scan(key, tail, doc)
    gone = np.sort(order[repeated])
    if len(gone):
        yield {"bucket": int(doc[gone[0]] % buckets), "n": len(gone), "key": b"", "rest": _packed(tail[gone] * 0, doc[gone], place[gone])}
    # Within a bucket rows stay in the order of the texts, which compresses well.
    left = np.sort(order[~repeated])
    bucket = (_mixed(key[left] >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
    left = left[np.argsort(bucket, kind="stable")]
    borders = np.append(0, np.cumsum(np.bincount(bucket, minlength=buckets)))
    for i in range(buckets):
        own = left[borders[i] : borders[i + 1]]
        if len(own):
            yield {"bucket": i, "n": len(own), "key": key[own].tobytes(), "rest": _packed(tail[own], doc[own], place[own])}


def _batched(rows: Iterator[tuple[int, int, list]], buckets: int) -> Iterator[pa.RecordBatch]:
    """Gather (doc_id, bytes of text, [(key, tail, place)]) to batches and write out their suffix arrays."""
    schema = pa.schema([("bucket", pa.int32()), ("n", pa.int32()), ("key", pa.binary()), ("rest", pa.binary())])
    gathered, size = [], 0

    def written() -> pa.RecordBatch:
        columns = map(np.concatenate, zip(*gathered, strict=True))
        return pa.RecordBatch.from_pylist(list(_blobs(*columns, buckets)), schema)

    for doc, length, parts in rows:
        gathered += [(key, tail, np.full(len(key), doc, np.int64), place) for key, tail, place in parts]
        size += length
        if size >= BATCH_BYTES and gathered:
            yield written()
            gathered, size = [], 0
    if gathered:
        yield written()


def _repeats(blobs: DataFrame, buckets: int) -> DataFrame:
    """Rows (doc_id, place, repeated): what an earlier document has too, and what shares only an anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple[np.ndarray, np.ndarray, bool]] = []
        levels = Levels(lambda doc, place: out.append((doc, place, True)))

        def written() -> Iterator[pa.RecordBatch]:
            for doc, place, repeated in out:
                yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(place), pa.array(np.full(len(doc), repeated))], ["doc_id", "place", "repeated"])
            out.clear()

        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                tail, doc, place = _unpacked(row["rest"], row["n"])
                if row["key"]:
                    levels.add(Level(np.frombuffer(row["key"], np.uint64), tail, doc, place))
                else:
                    out.append((doc, place, True))
                yield from written()
        last = levels.finish()
        if last:
            _, _, doc, place, shared = last.columns
            for bit, side in ((1, 0), (2, _RIGHT)):
                own = shared & bit > 0
                out.append((doc[own], place[own] | side, False))
        yield from written()

    return blobs.repartition(buckets, "bucket").mapInArrow(run, _FOUND)


def _mark(text: bytes) -> int:
    """Tells the texts of one doc_id apart, in 26 bits, so that each gets its own places."""
    return (zlib.crc32(text) >> 6) << _MARK


def _texts(batches: Iterator[pa.RecordBatch], marked: bool) -> Iterator[tuple[int, bytes, np.ndarray, np.ndarray]]:
    """Each document's id and bytes, with the places found in it so far and whether they are repeated."""
    for batch in batches:
        for i in range(batch.num_rows):
            text = (batch["text"][i].as_py() or "").encode()
            mark, found = _mark(text) * marked, []
            for column in ("repeated", "shared"):
                places = np.array(batch[column][i].values if batch[column][i].is_valid else [], np.int64) - mark
                found.append(places[(places >= 0) & (places < 1 << _MARK)])
            yield batch["doc_id"][i].as_py(), text, *found


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of every document: doc_id, n_bytes, n_removed, n_spans, kept_sha256.

    Texts are compared as UTF-8 and as they came in; a NULL text is empty, and
    texts under 50 bytes lose nothing.  ``n_spans`` counts the removed runs of
    bytes, ``kept_sha256`` is taken over the remaining bytes.  Rows without a
    doc_id are left out; rows that repeat a doc_id are judged each on its own,
    against smaller ids.  Other columns are ignored.

    Strings are compared by hashes of 64 bits or more.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = 2 * parts  # a task holds its bucket's suffix arrays in memory
    folder = run_folder(spark, "repeats")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")

    marked = not texts.groupBy("doc_id").count().where("count > 1").isEmpty()  # marks hardly compress

    def by_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[int, int, list]]:
            for batch in batches:
                for doc, value in zip(batch["doc_id"], batch["text"], strict=True):
                    text = (value.as_py() or "").encode()
                    mark = _mark(text) * marked
                    yield doc.as_py(), len(text), [
                        ((anchor & ~np.uint64(0xFFFFFFFF)) | (own >> np.uint64(32)), sides, mark | first << 6 | count)
                        for anchor, own, sides, first, count in runs(text)
                    ]

        yield from _batched(rows(), buckets)

    found = store(_repeats(texts.mapInArrow(by_run, _BLOB), buckets), f"{folder}/runs")
    # The texts are dealt by doc_id once.  What does not fit into memory is read again from that shuffle.
    dealt = texts.repartition(parts, "doc_id").persist(StorageLevel.MEMORY_ONLY)

    def with_places(found: DataFrame, how: str) -> DataFrame:
        places = found.repartition(parts, "doc_id").groupBy("doc_id").agg(
            F.collect_list(F.when(F.col("repeated"), F.col("place"))).alias("repeated"),
            F.collect_list(F.when(~F.col("repeated"), F.col("place"))).alias("shared"),
        )
        return dealt.join(places, "doc_id", how).select("doc_id", "text", "repeated", "shared")

    def by_window(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[int, int, list]]:
            for doc, text, _, shared in _texts(batches, marked):
                parts = []
                first, mark = np.sort(shared) >> 6, _mark(text) * marked
                count, right = np.sort(shared) & _COUNT, np.sort(shared) & _RIGHT > 0
                for piece in np.unique(first // PIECE).tolist():
                    own, at = first // PIECE == piece, piece * PIECE
                    part = text[at : at + PIECE + LENGTH - 1]
                    start = np.unique(windows_beside(part, first[own] - at, count[own], right[own]))
                    key = _hashes(np.frombuffer(part, np.uint8), start, start + LENGTH)
                    parts.append((key, np.zeros(len(key), np.uint16), mark | start + at << 6 | 1))
                yield doc, 8 * sum(len(p[0]) for p in parts), parts

        yield from _batched(rows(), buckets)

    windows = _repeats(with_places(found.where("not repeated"), "inner").mapInArrow(by_window, _BLOB), buckets).where("repeated")
    everything = found.where("repeated").unionByName(store(windows, f"{folder}/windows"))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = []
        for doc, text, repeated, _ in _texts(batches, marked):
            border = np.zeros(len(text) + 1, np.int32)
            np.add.at(border, repeated >> 6, 1)
            np.add.at(border, (repeated >> 6) + (repeated & _COUNT) - 1 + LENGTH, -1)
            gone = np.cumsum(border[:-1]) > 0
            left = np.frombuffer(text, np.uint8)[~gone].tobytes() if len(repeated) else text
            spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
            results.append((doc, len(text), len(text) - len(left), spans, hashlib.sha256(left).hexdigest()))
            if len(results) == 1000:
                yield _rows(results)
                results = []
        if results:
            yield _rows(results)

    # The cached texts go when the session cleans up after the result; they are only a shortcut.
    return with_places(everything, "left").mapInArrow(kept, SCHEMA)


def _rows(results: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string())
    columns = [pa.array(list(c), t) for c, t in zip(zip(*results, strict=True), types, strict=True)]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of all documents without passages from earlier ones."""
    return remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
