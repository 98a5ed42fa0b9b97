"""Align the tokens that two tokenizers give the same text.

Both token sequences cover the same bytes.  Where a token of each ends at the
same byte, the text can be cut; the tokens between two neighbouring cuts form
a group, the smallest pieces that both tokenizers agree on.  Two tokens whose
bytes overlap are linked, and how often a pair of ids is linked in the whole
corpus tells which tokens stand for each other.

A text is aligned in byte ranges.  The tokens that end in a range make a
fragment: an open head up to the first cut, closed groups, and an open tail
after the last cut.  Joining neighbouring fragments closes one group, from the
tail of the one and the head of the other, and it does not matter in which order
fragments are joined.  So the ranges of a very long text are encoded in different tasks
and joined in a tree.
"""

from __future__ import annotations

import hashlib
import json
import os
import pickle
import re
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from delaymart.workspace import run_folder, store

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
RANGE_BYTES = 1 << 16  # longer texts are aligned in several tasks
JOINED = 16  # fragments joined by one task
BATCH_BYTES = 2 << 20  # text whose id pairs are looked up together

# How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Both tokenizers start a new token at a single space between other characters
# ("▁" stands for a space in piece vocabularies).
BREAK = re.compile(r" (?<=[^\s▁] )(?=[^\s▁])")
KNOWN_WORDS, KNOWN_LENGTH = 300_000, 64  # words that a task remembers, and the longest of them
ROWS_TOGETHER = 8  # a batch's row takes megabytes

DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, groups string"
PART = f"docs array<struct<{DOCUMENT.replace(' ', ':').replace(',:', ',')}>>, keys array<long>, totals array<long>, pairs array<int>, times array<int>, ends array<int>"


def byte_tokens(path: str) -> list[bytes]:
    """The bytes of every token of a byte-level vocabulary file, without special tokens."""
    with open(path, encoding="utf-8") as f:
        model = json.load(f)["model"]
    vocabulary = model["vocab"]
    # Printable bytes stand for themselves, the others for characters from 256 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(other)}
    tokens = sorted((i, t) for t, i in vocabulary.items() if all(c in byte_of for c in t))
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged) or [i for i, _ in tokens] != list(range(len(tokens))):
        raise ValueError(f"{path}: ids do not follow the order of the merges")
    return [bytes(byte_of[c] for c in t) for _, t in tokens]


class Tokenizers:
    """Both tokenizers with the bytes of their tokens; special tokens in a text are plain text."""

    def __init__(self, tokens: list[bytes], piece_model: bytes):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        ranks = {t: i for i, t in enumerate(tokens)}
        self.a = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_a = tokens
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.length_a, self.length_b = ([len(t) for t in x] for x in (self.bytes_a, self.bytes_b))

        self.known: dict[str, Groups | None] = {}

    def align(self, texts: list[str]) -> list[Groups | None]:
        """The groups of whole texts.  Words start and end with a cut, so each is aligned once and remembered."""
        words = [BREAK.split(t) if t else [] for t in texts]
        known = self.known
        if len(known) > KNOWN_WORDS:
            for old in list(known)[: KNOWN_WORDS // 2]:
                del known[old]
        fresh = list({w for ws in words for w in ws if w not in known})
        known.update((w, e and close(e)) for w, e in zip(fresh, self.encode(fresh), strict=True))
        out = []
        for ws in words:
            found = [known[w] for w in ws]
            out.append(Groups.joined(found) if all(found) else None)
        for w in fresh:
            if len(w) > KNOWN_LENGTH:  # perhaps a whole text in a script without spaces
                del known[w]
        return out

    def encode(self, texts: list[str]) -> list[Tokens | None]:
        """Tokens of a space and each text, or None where either tokenizer does not keep its bytes."""
        out = []
        for text, b in zip(texts, self.b.encode(texts, num_threads=1), strict=True):
            text = " " + text
            a = self.a.encode_ordinary(text)
            tokens = Tokens(a, list(accumulate(map(self.length_a.__getitem__, a))), b, list(accumulate(map(self.length_b.__getitem__, b))))
            # A byte-level vocabulary keeps all bytes; pieces may not.
            out.append(tokens if b"".join(map(self.bytes_b.__getitem__, b)) == text.encode() else None)
        return out


class Tokens(NamedTuple):
    """Ids of both tokenizers with the byte where each token ends."""

    a: list[int]
    a_ends: list[int]
    b: list[int]
    b_ends: list[int]

    def within(self, low: int, high: int) -> Tokens:
        """The tokens that end after ``low`` and not after ``high``."""
        a, b = (slice(bisect_right(ends, low), bisect_right(ends, high)) for ends in (self.a_ends, self.b_ends))
        return Tokens(self.a[a], self.a_ends[a], self.b[b], self.b_ends[b])

    def moved(self, by: int) -> Tokens:
        return Tokens(self.a, [e + by for e in self.a_ends], self.b, [e + by for e in self.b_ends])

    def followed_by(self, other: Tokens) -> Tokens:
        return Tokens(*(x + y for x, y in zip(self, other, strict=True)))

    def cuts(self) -> list[int]:
        """Where a token of each tokenizer ends."""
        return sorted(set(self.a_ends).intersection(self.b_ends))


class Groups(NamedTuple):
    """Closed groups as text, and the id pairs that they link: one 64-bit number per link."""

    text: str
    n_a: int
    n_b: int
    n_groups: int
    links: bytes

    @classmethod
    def joined(cls, parts: list[Groups]) -> Groups:
        text, n_a, n_b, n_groups, links = zip(*parts, strict=True) if parts else ((),) * 5
        return cls(";".join(filter(None, text)), sum(n_a), sum(n_b), sum(n_groups), b"".join(links))


NO_GROUPS = Groups("", 0, 0, 0, b"")


def close(tokens: Tokens) -> Groups:
    """The groups of tokens that start at a cut and end with one."""
    a, a_ends, b, b_ends = tokens
    text, links, left, right, i, j = [], array("q"), [], [], 0, 0
    while i < len(a):
        links.append(a[i] << 32 | b[j])
        a_end, b_end = a_ends[i], b_ends[j]
        if a_end <= b_end:
            left.append(str(a[i]))
            i += 1
        if b_end <= a_end:
            right.append(str(b[j]))
            j += 1
        if a_end == b_end:
            text.append(f"{','.join(left)}|{','.join(right)}")
            left, right = [], []
    return Groups(";".join(text), len(a), len(b), len(text), links.tobytes())


@dataclass
class Fragment:
    """The tokens that end in a byte range.  Without a cut in it, all are in ``head`` and ``closed`` is None."""

    head: Tokens
    closed: Groups | None = None
    tail: Tokens | None = None

    @classmethod
    def of(cls, tokens: Tokens) -> Fragment:
        cuts = tokens.cuts()
        if not cuts:
            return cls(tokens)
        first, last = cuts[0], cuts[-1]
        return cls(tokens.within(-1, first), close(tokens.within(first, last)), tokens.within(last, 1 << 62))

    def __add__(self, right: Fragment) -> Fragment:
        if self.closed is None:
            return Fragment(self.head.followed_by(right.head), right.closed, right.tail)
        if right.closed is None:
            return Fragment(self.head, self.closed, self.tail.followed_by(right.head))
        return Fragment(self.head, Groups.joined([self.closed, close(self.tail.followed_by(right.head)), right.closed]), right.tail)

    def finish(self) -> Groups:
        """All groups, of a fragment that covers a whole text: it starts and ends with a cut."""
        return Groups.joined([close(self.head), self.closed or NO_GROUPS])


def byte_ranges(text: str, size: int) -> Iterator[tuple[int, int, int, str]]:
    """For each byte range (low, high] of a space and the text: low, high, where its piece starts, and the piece.

    A piece reaches from the last break before the range to the first one after
    it, so that it is encoded as the whole text would be.  It is written
    without its first space, which both tokenizers add.
    """
    data = (" " + text).encode()
    breaks = np.cumsum([0, *(len(w.encode()) + 1 for w in BREAK.split(text))])
    for low in range(0, len(data), size):
        high = min(low + size, len(data))
        start = breaks[np.searchsorted(breaks, low, "right") - 1]
        end = breaks[np.searchsorted(breaks, high)]
        yield low, high, int(start), data[start + 1 : end].decode()


def _part(found: list[tuple[int | None, Groups | None]], keep_groups: bool) -> pa.RecordBatch:
    """One row for a batch of texts: their figures, and how often each links which of the batch's id pairs."""
    docs, keys, times = [], [], []
    for doc_id, groups in found:
        groups = groups or NO_GROUPS
        own, n = np.unique(np.frombuffer(groups.links, np.int64), return_counts=True)
        keys.append(own)
        times.append(n)
        text = groups.text
        docs.append({
            "doc_id": doc_id, "n_a": groups.n_a, "n_b": groups.n_b, "n_groups": groups.n_groups, "n_links": int(n.sum()),
            "groups_sha256": hashlib.sha256(text.encode()).hexdigest() if text else "", "groups": text if keep_groups else None,
        })
    all_keys, pairs = np.unique(np.concatenate(keys), return_inverse=True)
    all_times = np.concatenate(times)
    totals = np.zeros(len(all_keys), np.int64)
    np.add.at(totals, pairs, all_times)
    fields = [tuple(f.split(" ")) for f in DOCUMENT.split(", ")]
    struct = pa.struct([(n, pa.int64() if t == "long" else pa.string()) for n, t in fields])
    columns = {
        "docs": pa.array([docs], pa.list_(struct)),
        "keys": pa.array([all_keys], pa.list_(pa.int64())),
        "totals": pa.array([totals], pa.list_(pa.int64())),
        "pairs": pa.array([pairs.astype(np.int32)], pa.list_(pa.int32())),
        "times": pa.array([all_times.astype(np.int32)], pa.list_(pa.int32())),
        "ends": pa.array([np.cumsum([len(k) for k in keys]).astype(np.int32)], pa.list_(pa.int32())),
    }
    return pa.RecordBatch.from_pydict(columns)


def _short(docs: DataFrame, shared: Broadcast, keep_groups: bool) -> DataFrame:
    """Texts that fit one range, aligned in batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = Tokenizers(*shared.value)
        ids, texts, held = [], [], 0

        def aligned() -> pa.RecordBatch:
            return _part(list(zip(ids, tokenizers.align(texts), strict=True)), keep_groups)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids.append(doc_id)
                texts.append(text or "")
                held += len(texts[-1]) + 100
                if held >= BATCH_BYTES:
                    yield aligned()
                    ids, texts, held = [], [], 0
        if ids:
            yield aligned()

    return docs.mapInArrow(run, PART)


def _long(docs: DataFrame, shared: Broadcast, keep_groups: bool, size: int) -> DataFrame:
    """Longer texts: ranges encoded in different tasks, their fragments joined in a tree."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, text in zip(*(batch[c].to_pylist() for c in ("row", "doc_id", "text")), strict=True):
                pieces = [{"row": row, "doc_id": doc_id, "low": lo, "high": hi, "start": s, "piece": p} for lo, hi, s, p in byte_ranges(text, size)]
                yield pa.RecordBatch.from_pylist(pieces, schema)

    names = ("row", "doc_id", "low", "high", "start")
    schema = pa.schema([*((n, pa.int64()) for n in names), ("piece", pa.string())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = Tokenizers(*shared.value)
        for batch in batches:
            for row in batch.to_pylist():
                tokens = tokenizers.encode([row["piece"]])[0]
                made = tokens and Fragment.of(tokens.moved(row["start"]).within(row["low"], row["high"]))
                yield fragment(row["row"], row["doc_id"], row["low"] // size, made)

    def fragment(row: int, doc_id: int | None, at: int, made: Fragment | None) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "row": pa.array([row], pa.int64()), "doc_id": pa.array([doc_id], pa.int64()), "at": pa.array([at], pa.int64()),
            "fragment": pa.array([pickle.dumps(made)], pa.binary()),
        })

    def join(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["at"])
        total, *others = [pickle.loads(r["fragment"]) for r in rows]
        for right in others:
            total = total + right if total and right else None
        return pa.Table.from_batches([fragment(rows[0]["row"], rows[0]["doc_id"], rows[0]["at"] // JOINED, total)])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, made in zip(batch["doc_id"].to_pylist(), batch["fragment"], strict=True):
                whole = pickle.loads(made.as_py())
                yield _part([(doc_id, whole and whole.finish())], keep_groups)

    types = "row long, doc_id long, at long, fragment binary"
    ranges = docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(cut, "row long, doc_id long, low long, high long, start long, piece string")
    work = run_folder(docs.sparkSession, "fragments")
    level, turn = store(ranges.repartition("row", "low").mapInArrow(encode, types), f"{work}/0", ROWS_TOGETHER), 0
    while (level.agg(F.max("at")).first()[0] or 0) > 0:
        turn += 1
        level = store(level.groupBy("row", F.floor(F.col("at") / JOINED).alias("next")).applyInArrow(join, types), f"{work}/{turn}", ROWS_TOGETHER)
    return level.mapInArrow(finish, PART)


def align_documents(docs: DataFrame, byte_file: str, piece_file: str, keep_groups: bool = False, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Align every whole text's tokens of a byte-level (a) and a SentencePiece (b) vocabulary.

    Returns doc_id, n_a, n_b (tokens), n_groups, n_links, n_best (links whose
    id pair is the most frequent one of its b id in all documents, ties
    included), count_sum (how often the linked pairs occur in all documents,
    added up over the links), groups_sha256, and with ``keep_groups`` the
    groups themselves, as ``a1,a2|b1;a3|b2,b3``.  NULL and empty texts, and
    texts whose bytes a tokenizer changes, have no tokens: zeros and ''.
    Repeated rows count and return each time; rows without a doc_id are
    treated alike; other columns are ignored.  An empty table gives an empty
    result.  The files are paths on the driver.
    """
    spark = docs.sparkSession
    with open(piece_file, "rb") as f:
        shared = spark.sparkContext.broadcast((byte_tokens(byte_file), f.read()))
    work = run_folder(spark, "alignment")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    is_long = F.coalesce(F.octet_length("text") >= range_bytes, F.lit(False))
    parts = store(
        _short(texts.where(~is_long), shared, keep_groups)
        .unionByName(_long(texts.where(is_long), shared, keep_groups, range_bytes))
        .withColumn("part", F.monotonically_increasing_id()),
        f"{work}/parts",
        ROWS_TOGETHER,
    )
    counted = (
        parts.select(F.explode(F.arrays_zip("keys", "totals")).alias("k")).groupBy(F.col("k.keys").alias("key")).agg(F.sum("k.totals").alias("n"))
    )
    per_b = Window.partitionBy(F.col("key").bitwiseAND(0xFFFFFFFF))
    counts = store(counted.withColumn("best", F.col("n") == F.max("n").over(per_b)), f"{work}/counts")
    # Each batch gets the counts of its own pairs only.
    wanted = parts.select("part", F.posexplode("keys").alias("pos", "key")).join(counts, "key").select(F.col("part").alias("of"), "pos", "n", "best")

    def figures(rows: pa.Table, found: pa.Table) -> pa.Table:
        order = np.argsort(found["pos"].to_numpy())
        n, best = found["n"].to_numpy()[order], found["best"].to_numpy()[order]
        out = []
        for row in rows.to_batches():
            docs = pa.Table.from_struct_array(row["docs"].flatten())
            pairs, times, ends = (row[c].flatten().to_numpy() for c in ("pairs", "times", "ends"))
            until = lambda x: np.diff(np.r_[0, np.cumsum(x)][np.r_[0, ends]])
            n_best, count_sum = (until(times * x[pairs]) if len(pairs) else np.zeros(len(ends), np.int64) for x in (best, n))
            docs = docs.append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))
            out.append(docs.select(columns))
        return pa.concat_tables(out) if out else None

    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "groups"]
    schema = ", ".join(f"{c} {'string' if c.startswith('groups') else 'long'}" for c in columns)
    rows = parts.select("part", "docs", "pairs", "times", "ends")
    out = rows.groupBy("part").cogroup(wanted.groupBy("of")).applyInArrow(figures, schema)
    return out if keep_groups else out.drop("groups")


def document_alignment(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Align the tokens of all documents; the vocabularies are looked up in TOKENIZER_DIR unless a folder is given."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_documents(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE))
