"""Near-duplicate documents by SimHash fingerprints and a trie self-join.

1. Every document gets a 64-bit fingerprint of its word shingles.
2. Equal fingerprints are reduced to one row before anything is compared.
3. Fingerprints that differ in at most ``max_bits`` bits are found by
   walking pairs of nodes of a binary trie together, dropping a pair as soon
   as its differing bits exceed the budget.
4. Connected components of these links are the near-duplicate groups.

To spread the trie over tasks, each fingerprint is cut into
``max_bits + 1`` blocks: two fingerprints within the budget agree on at least
one block, so it is enough to join tries whose first levels are one whole
block.  A block value that many fingerprints share is dealt in parts, and
every pair of parts meets in one cell.  Tasks report a spanning forest of the
links they find, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaymart.operators.graph import components
from delaymart.workspace import run_folder, store

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# Fingerprints of one block value that meet in one cell.
CELL_ROWS = 4096
# Trie node pairs expanded at once, which bounds a task's memory.
FRONTIER = 1 << 19


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a whole text: a bit is set if over half of the shingle hashes set it.

    A-Z are lower-cased and words are runs of characters other than ASCII
    white space.  Repeated shingles count each time; a text shorter than one
    shingle is hashed as a whole; a text without words (or NULL) gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shift = max(1, min(shingle_words, len(words)))
    digest, seed = xxhash.xxh64_intdigest, SEED
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shift)), strict=False))
    hashes = np.fromiter((digest(s, seed) for s in shingles), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Rows (doc_id, fp): fp holds the fingerprint's 64 bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch["text"]), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id long, fp long")


class Forest:
    """Merges linked rows; ``root`` maps every row to the smallest row of its tree."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        root = self.root
        while len(a):
            ra, rb = root[a], root[b]
            apart = ra != rb
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while not np.array_equal(up := root[root], root):
                root[:] = up


def trie_links(keys: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_bits: int) -> Forest:
    """Link rows of the same trie whose keys differ in at most ``max_bits`` bits.

    ``keys`` are sorted within each trie, which is the row range [start, end).
    A trie node is a range of rows with a common prefix.  A count of ones
    gives the border between a node's two children, so all node pairs of a
    level are expanded together.
    """
    forest = Forest(len(keys))
    ones: dict[int, np.ndarray] = {}

    def border(bit: int, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        if bit not in ones:
            ones[bit] = np.concatenate([[0], np.cumsum((keys >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        return hi - (ones[bit][hi] - ones[bit][lo])

    stack = [(BITS - 1, starts, ends, starts, ends, np.zeros(len(starts), np.int8))]
    while stack:
        bit, alo, ahi, blo, bhi, spent = stack.pop()
        # Two single rows are compared at once; a single row has no partner in itself.
        single = (ahi - alo == 1) & (bhi - blo == 1)
        if single.any():
            a, b = alo[single], blo[single]
            near = np.bitwise_count(keys[a] ^ keys[b]) <= max_bits
            forest.link(a[near], b[near])
            alo, ahi, blo, bhi, spent = (x[~single] for x in (alo, ahi, blo, bhi, spent))
        if not len(alo):
            continue
        if bit < 0:  # equal keys
            for lo, hi, other in zip(alo, ahi, blo, strict=True):
                forest.link(np.arange(lo, hi), np.full(hi - lo, other))
            forest.link(blo, bhi - 1)
            continue
        if len(alo) > FRONTIER:
            half = len(alo) // 2
            stack += [(bit, *(x[part] for x in (alo, ahi, blo, bhi, spent))) for part in (slice(half), slice(half, None))]
            continue
        amid, bmid = border(bit, alo, ahi), border(bit, blo, bhi)
        itself = alo == blo
        pairs = [
            (alo, amid, blo, bmid, spent),
            (amid, ahi, bmid, bhi, spent),
            (alo, amid, bmid, bhi, spent + 1),
            tuple(x[~itself] for x in (amid, ahi, blo, bmid, spent + 1)),
        ]
        new = [np.concatenate(x) for x in zip(*pairs, strict=True)]
        keep = (new[0] < new[1]) & (new[2] < new[3]) & (new[4] <= max_bits)
        stack.append((bit - 1, *(x[keep] for x in new)))
    return forest


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` bits of each other.

    ``distinct`` has one row (fp, node) per fingerprint.  The links are
    spanning forests: they connect the same nodes as all pairs would.
    """
    blocks = max_bits + 1
    width = BITS // blocks

    def rotated(block: int) -> F.Column:
        shift = width * block
        turned = F.col("fp") if not shift else F.shiftleft("fp", shift).bitwiseOR(F.shiftrightunsigned("fp", BITS - shift))
        return F.struct(F.lit(block).alias("block"), turned.alias("key"))

    rows = distinct.select("node", F.inline(F.array(*map(rotated, range(blocks))))).withColumn(
        "value", F.shiftrightunsigned("key", BITS - width)
    )
    parts = (
        rows.groupBy("block", "value").count().where(F.col("count") > cell_rows)
        .select("block", "value", F.ceil(F.col("count") / cell_rows).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("key"), F.col("parts")).cast("int")
    cells = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.least(F.col("part"), other) * F.col("parts") + F.greatest(F.col("part"), other),
    )
    dealt = (
        rows.join(parts, ["block", "value"], "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", part)
        .select("block", "value", F.explode(cells).alias("cell"), "key", "node")
        .repartition("block", "value", "cell")
        .sortWithinPartitions("block", "value", "cell", F.shiftrightunsigned("key", 1), "key")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        block, value, cell, key, node = (table[c].to_numpy() for c in table.column_names)
        fresh = np.ones(len(key), bool)
        fresh[1:] = (np.diff(block) != 0) | (np.diff(value) != 0) | (np.diff(cell) != 0)
        starts = np.flatnonzero(fresh)
        root = trie_links(key.view(np.uint64), starts, np.append(starts[1:], len(key)), max_bits).root
        linked = root != np.arange(len(root))
        yield pa.RecordBatch.from_arrays([pa.array(node[root[linked]]), pa.array(node[linked])], ["a", "b"])

    return dealt.mapInArrow(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group.

    Returns doc_id, fingerprint (16 lower-case hex digits) and component_id,
    the smallest doc_id that can be reached over links of at most
    ``max_bits`` differing bits.  Other columns of ``docs`` are ignored.
    NULL, empty and blank texts share the fingerprint zero and link like any
    other.  Rows that repeat a doc_id give one row each; rows without a
    doc_id are returned with the group of their fingerprint.  An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    work = run_folder(spark, "simhash")
    marked = store(fingerprints(docs, shingle_words), f"{work}/fingerprints")
    # A node is a distinct fingerprint, named by its smallest doc_id.
    distinct = store(marked.groupBy("fp").agg(F.min("doc_id").alias("node")), f"{work}/distinct")
    # The fingerprints of a doc_id that has several texts are linked as well.
    several = marked.where("doc_id is not null").groupBy("doc_id").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low <> high")
    own = several.select("doc_id").join(marked, "doc_id").join(distinct, "fp").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    groups = components(near_links(distinct.where("node is not null"), max_bits).union(own))
    named = distinct.join(groups, F.col("node") == F.col("id"), "left").select(
        "fp", F.coalesce("component", "node").alias("component_id")
    )
    return marked.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest doc_id.

    All columns are kept.  Rows that repeat a doc_id are one document, and
    rows without a doc_id stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    dropped = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("dropped")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["dropped"], "left_anti")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
