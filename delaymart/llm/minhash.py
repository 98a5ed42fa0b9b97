"""Near-duplicate documents by shingle overlap, found with fast similarity sketches.

1. Every document becomes the set of its word shingles.  Equal sets are one
   node from here on, however many documents have them.
2. A sketch places a set's shingles into bins, round after round, until every
   bin holds one: each round throws every shingle into one random bin, and the
   rounds after those throw all shingles into one bin each.  A bin keeps its
   smallest value of the earliest round.  Two sketches agree in a share of the
   bins that is closely concentrated around the overlap of the sets.
3. Bands of bins put similar sets into common buckets.  Within a bucket, pairs
   whose sketches agree enough are candidates.
4. Candidates are confirmed on the full sets.

A large group of near copies has far more links than are needed to connect it.
So each set first looks only at its closest candidates, and what these links
connect is merged.  The last round takes every pair of sets that are still
apart, so no group is left split.
Buckets too large for one task are dealt into parts that meet in cells.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaymart.operators.graph import components
from delaymart.workspace import run_folder, store

SHINGLE_WORDS = 3
PERCENT = 85  # size of the intersection against that of the union
BANDS, BAND_BINS = 40, 6
BINS = BANDS * BAND_BINS
# A pair at the threshold agrees in fewer bins than this with a chance below 1 in 10,000.
SLACK = 4.0
# Closest candidates per set and bucket in each round; the last round takes all.
ROUNDS = (4, None)
# Sets, and shingles in them, of one part of a large bucket.
PART_SETS, PART_SHINGLES = 1024, 1 << 21

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64)
_EMPTY = np.uint32(0xFFFFFFFF)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: list[str | None], words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """For each text, the sorted 64-bit hashes of its distinct shingles.

    A-Z are lower-cased and words are runs of characters other than ASCII
    white space.  A text with fewer words than a shingle is one shingle as a
    whole; a text without words (or NULL) has none.
    """
    found = [(t or "").encode().lower().split() for t in texts]
    counts = np.array([len(f) for f in found], np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(found)), np.uint64, counts.sum())
    hashes = np.concatenate([hashes, np.zeros(words, np.uint64)])
    ends = np.cumsum(counts)
    joined = _mix(hashes[: ends[-1]] if len(ends) else hashes[:0])
    for i in range(1, words):
        joined = _mix(joined * _ODD[0] + hashes[i : i + len(joined)] * _ODD[1])
    out = []
    for start, end in zip(ends - counts, ends, strict=True):
        if end - start >= words:
            out.append(_distinct(joined[start : end - words + 1]))
        elif end > start:
            out.append(np.array([xxhash.xxh3_64_intdigest(hashes[start:end].tobytes())], np.uint64))
        else:
            out.append(hashes[:0])
    return out


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    fresh = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=fresh[1:])
    return values[fresh]


def sketches(sets: list[np.ndarray], bins: int = BINS) -> np.ndarray:
    """One row of ``bins`` bytes per set; every bin is filled.  Empty sets give zeros."""
    sizes = np.array([len(s) for s in sets], np.int64)
    out = np.full(len(sets) * bins, _EMPTY, np.uint32)
    live = np.concatenate(sets) if len(sets) else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    turn_seeds = np.arange(1, 2 * bins + 1, dtype=np.uint64) * _ODD[2]
    for turn in range(2 * bins):
        if not len(live):
            break
        hashed = _mix(live + turn_seeds[turn])
        if turn < bins:
            place = owner * bins + ((hashed >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
        else:
            place = owner * bins + (turn - bins)
        free = out[place] == _EMPTY
        fresh = np.minimum((hashed[free] & np.uint64(0xFFFFFFFF)).astype(np.uint32), _EMPTY - np.uint32(1))
        np.minimum.at(out, place[free], fresh)
        open_sets = (out.reshape(-1, bins) == _EMPTY).any(axis=1)
        stay = open_sets[owner]
        live, owner = live[stay], owner[stay]
    out[out == _EMPTY] = 0
    return out.astype(np.uint8).reshape(-1, bins)


def _buckets(sketch: np.ndarray) -> np.ndarray:
    """Per row, the band number and the band's bytes as one 64-bit number each."""
    padded = np.zeros((len(sketch), BANDS, 8), np.uint8)
    padded[:, :, :BAND_BINS] = sketch.reshape(-1, BANDS, BAND_BINS)
    padded[:, :, BAND_BINS] = np.arange(BANDS)
    return padded.reshape(len(sketch), -1).view("<i8")


def _parts(batch: pa.RecordBatch, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``most`` bytes of text, at least one row each."""
    start, held = 0, 0
    for i, size in enumerate(pc.binary_length(batch["text"]).fill_null(0).to_pylist()):
        if i > start and held + size > most:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)


def sketched(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Rows (doc_id, n, key, sketch): number of shingles, digest of the set, and its sketch (NULL for no shingles)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                sets = shingle_sets(part["text"].to_pylist(), words)
                sketch = sketches(sets)
                keys = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
                rows = [s.tobytes() if k else None for s, k in zip(sketch, keys, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()), pa.array(rows, pa.binary())],
                    ["doc_id", "n", "key", "sketch"],
                )

    return _texts(docs).mapInArrow(run, "doc_id long, n long, key binary, sketch binary")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def _members(nodes: DataFrame) -> DataFrame:
    """Rows (bucket, node) of the buckets that hold two sets or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sketch = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint8).reshape(-1, BINS)
                node = np.repeat(batch["node"].to_numpy(), BANDS)
                yield pa.RecordBatch.from_arrays([pa.array(_buckets(sketch).ravel()), pa.array(node)], ["bucket", "node"])

    rows = nodes.select("node", "sketch").mapInArrow(run, "bucket long, node long")
    shared = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("held")).where("held > 1").select("bucket")
    return rows.join(shared, "bucket")


def _cells(members: DataFrame, first: bool) -> DataFrame:
    """Deal bucket rows (bucket, node, n, comp, sketch) to cells (bucket, x, y).

    A bucket that fits one task is one cell.  In larger ones the first round
    compares sets of equal part only.  Later, most sets belong to one
    component; its parts meet those of all other sets, which also meet each other.
    """
    by_component = members.groupBy("bucket", "comp").agg(F.count(F.lit(1)).alias("c"), F.sum("n").alias("s"))
    stats = by_component.groupBy("bucket").agg(
        F.max(F.struct("c", "s", "comp")).alias("main"), F.sum("c").alias("c"), F.sum("s").alias("s"), F.count(F.lit(1)).alias("apart")
    ).where("apart > 1")
    parts = lambda c, s: F.greatest(F.lit(1), F.ceil(c / PART_SETS), F.ceil(s / PART_SHINGLES)).cast("int")
    rows = members.join(
        stats.select(
            "bucket", F.col("main.comp").alias("main"), parts(F.col("c"), F.col("s")).alias("all_parts"),
            parts(F.col("main.c"), F.col("main.s")).alias("p"),
            parts(F.col("c") - F.col("main.c"), F.col("s") - F.col("main.s")).alias("q"),
        ),
        "bucket",
    )
    dealt = lambda n: F.pmod(F.xxhash64("node"), n).cast("int")
    cell = lambda x, y, side: F.struct(x.cast("int").alias("x"), y.cast("int").alias("y"), F.lit(side).alias("side"))
    if first:
        cells = F.array(cell(dealt(F.col("all_parts")), F.lit(0), -1))
    else:
        own = dealt(F.col("q"))
        meets_main = F.transform(F.sequence(F.lit(0), F.col("p") - 1), lambda x: cell(x, own, 1))
        meets_rest = F.transform(F.sequence(F.lit(0), F.col("q") - 1), lambda y: cell(-1 - F.least(own, y), F.greatest(own, y), -1))
        as_main = F.transform(F.sequence(F.lit(0), F.col("q") - 1), lambda y: cell(dealt(F.col("p")), y, 0))
        cells = (
            F.when(F.col("all_parts") == 1, F.array(cell(F.lit(0), F.lit(0), -1)))
            .when(F.col("comp") == F.col("main"), as_main)
            .otherwise(F.concat(meets_main, meets_rest))
        )
    return rows.select("bucket", "node", "comp", "sketch", F.inline(cells))


def _pairs_of_cell(sketch: np.ndarray, comp: np.ndarray, side: np.ndarray, band: int, least: int, most: int | None):
    """Pairs of rows of different components that agree in at least ``least`` bins.

    A pair counts in the first band in which it agrees, and in no other.  With
    ``most``, only each row's closest so many.
    """
    left, right = [], []
    for at in range(0, len(sketch), step := max(1, (8 << 20) // (len(sketch) * BINS))):
        rows = slice(at, at + step)
        same = sketch[rows, None] == sketch[None]
        agree = np.count_nonzero(same, axis=2)
        near = (agree >= least) & (comp[rows, None] != comp[None]) & ((side[rows, None] < 0) | (side[rows, None] != side[None]))
        i, j = np.nonzero(near)
        shared = same[i, j].reshape(len(i), BANDS, BAND_BINS).all(axis=2)
        keep = shared.argmax(axis=1) == band
        i, j = i[keep], j[keep]
        if most is not None and len(i):
            order = np.lexsort((j, -agree[i, j], i))
            i, j = i[order], j[order]
            starts = np.flatnonzero(np.r_[True, i[1:] != i[:-1]])
            rank = np.arange(len(i)) - np.repeat(starts, np.diff(np.r_[starts, len(i)]))
            i, j = i[rank < most], j[rank < most]
        left.append(i + at)
        right.append(j)
    i, j = np.concatenate(left), np.concatenate(right)
    pairs = np.unique(np.minimum(i, j) * len(sketch) + np.maximum(i, j))
    return pairs // len(sketch), pairs % len(sketch)


def _by_cell(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of one cell at a time, from rows sorted by cell."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch[k].to_numpy() for k in keys]
        fresh = np.zeros(batch.num_rows, bool)
        for c in columns:
            fresh[1:] |= c[1:] != c[:-1]
        starts = [0, *np.flatnonzero(fresh), batch.num_rows]
        for lo, hi in zip(starts, starts[1:], strict=False):
            cell = tuple(c[lo] for c in columns)
            if held and cell != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(lo, hi - lo))
            last = cell
    if held:
        yield pa.Table.from_batches(held)


CELL = ["bucket", "x", "y"]


def _candidates(cells: DataFrame, least: int, most: int | None) -> DataFrame:
    """Rows (bucket, x, y, node, partners): the sets of a cell that have candidates there, each pair listed once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _by_cell(batches, CELL):
            if cell.num_rows < 2:
                continue
            sketch = np.frombuffer(b"".join(cell["sketch"].to_pylist()), np.uint8).reshape(-1, BINS)
            node, comp, side = (cell[c].to_numpy() for c in ("node", "comp", "side"))
            i, j = _pairs_of_cell(sketch, comp, side, (cell["bucket"][0].as_py() >> (8 * BAND_BINS)) & 0xFF, least, most)
            if len(i):
                rows = np.union1d(i, j)
                ends = np.searchsorted(i, rows, "right").astype(np.int32)  # pairs are sorted by their first row
                lists = pa.ListArray.from_arrays(pa.array(np.r_[np.int32(0), ends]), pa.array(node[j]))
                columns = [cell[c].take(pa.array(rows)).combine_chunks() for c in (*CELL, "node")]
                yield pa.RecordBatch.from_arrays([*columns, lists], [*CELL, "node", "partners"])

    return cells.repartition(*CELL).sortWithinPartitions(*CELL).mapInArrow(
        run, "bucket long, x int, y int, node long, partners array<long>"
    )


def _confirmed(candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets overlap enough.

    Each set travels to the cells of its candidates once, not once per pair.
    """

    def overlap(one: np.ndarray, two: np.ndarray) -> bool:
        if len(one) > len(two):
            one, two = two, one
        if 100 * len(one) < percent * len(two):
            return False
        at = np.searchsorted(two, one)
        common = int(np.count_nonzero(two[np.minimum(at, len(two) - 1)] == one))
        return 100 * common >= percent * (len(one) + len(two) - common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _by_cell(batches, CELL):
            node, partners = cell["node"].to_pylist(), cell["partners"].to_pylist()
            held = {n: np.frombuffer(h.as_py(), "<u8") for n, h in zip(node, cell["hashes"], strict=True)}
            found = [(a, b) for a, others in zip(node, partners, strict=True) for b in others if overlap(held[a], held[b])]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], ["a", "b"])

    rows = candidates.join(sets, "node").select(*CELL, "node", "partners", "hashes")
    return rows.repartition(*CELL).sortWithinPartitions(*CELL).mapInArrow(run, "a long, b long")


def _full_sets(docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """Rows (node, hashes): the whole shingle sets of ``nodes``, taken again from one document each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                sets = [s.tobytes() for s in shingle_sets(part["text"].to_pylist(), words)]
                keys = [xxhash.xxh3_128_digest(s) for s in sets]
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(sets, pa.binary())], ["key", "hashes"])

    texts, holders = _texts(docs), nodes.select("doc").distinct()
    taken = texts.join(holders, texts["doc_id"].eqNullSafe(holders["doc"]), "left_semi").mapInArrow(run, "key binary, hashes binary")
    return taken.join(nodes.select("key", "node"), "key").select("node", "hashes")


def overlap_groups(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Every document with its near-duplicate group by shingle overlap.

    Two documents are linked if their sets' intersection has at least
    ``percent`` % of the union's size.  Returns doc_id, n_shingles,
    component_id (the smallest doc_id that can be reached over links) and kept
    (whether that is the document's own).  Other columns of ``docs`` are
    ignored.  NULL, empty and blank texts have no shingles and are linked with
    nothing.  Rows that repeat a doc_id are one document: each gives a row, and
    their texts are linked.  Rows without a doc_id link like others; a group
    without any doc_id has a NULL component_id, and kept is false.  An empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    work = run_folder(spark, "minhash")
    marked = store(sketched(docs, words), f"{work}/sketches")
    nodes = store(
        marked.where("key is not null").groupBy("key")
        .agg(F.min("doc_id").alias("doc"), F.min("n").alias("n"), F.min("sketch").alias("sketch"))
        .withColumn("node", F.monotonically_increasing_id()),
        f"{work}/nodes",
    )
    share = percent / 100
    least = int(BINS * share - SLACK * (BINS * share * (1 - share)) ** 0.5)
    members = store(_members(nodes), f"{work}/members")
    shared = nodes.join(members.select("node").distinct(), "node")
    sets = store(_full_sets(docs, shared, words), f"{work}/sets")

    # Texts of one doc_id are linked without a comparison.
    own = marked.where("doc_id is not null and key is not null").select("doc_id", "key").distinct()
    several = own.groupBy("doc_id").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("texts")).where("texts > 1")
    name = nodes.select("key", "node")
    links = store(
        own.join(several, "doc_id").join(name, "key").select(F.col("node").alias("a"), F.col("first").alias("key"))
        .join(name, "key").select("a", F.col("node").alias("b")),
        f"{work}/links-0",
    )
    groups = None
    for turn, most in enumerate(ROUNDS, 1):
        at = nodes.select("node", "n", "sketch")
        rows = members.join(at, "node")
        if groups is None:
            rows = rows.withColumn("comp", F.col("node"))
        else:
            rows = rows.join(groups, "node", "left").withColumn("comp", F.coalesce("comp", "node"))
        pairs = store(_candidates(_cells(rows, first=turn == 1), least, most), f"{work}/pairs-{turn}")
        found = store(_confirmed(pairs, sets, percent), f"{work}/links-{turn}")
        links = links.unionByName(found)
        if groups is None or not found.isEmpty():
            groups = components(links).select(F.col("id").alias("node"), F.col("component").alias("comp"))

    named = nodes.join(groups, "node", "left").select("key", "doc", F.coalesce("comp", "node").alias("comp"))
    smallest = named.groupBy("comp").agg(F.min("doc").alias("component_id"))
    of_key = named.join(smallest, "comp").select("key", "component_id")
    component = F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (
        marked.join(of_key, "key", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
    )


def document_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents by word overlap."""
    return overlap_groups(spark.read.parquet(f"{root}/documents.parquet"))
