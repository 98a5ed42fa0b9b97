"""Find benchmark items inside documents, allowing a few edits.

An item of m characters that occurs with at most k edits shares at least
``m - q + 1 - k * q`` of its q-grams with the text, all on neighbouring
diagonals (text position minus item position).  So each document is searched
in three steps, each on fewer places than the one before:

1. look up every character q-gram of the document among those of the items,
2. count the hits per item in overlapping diagonal bands and keep the bands
   that reach the item's bound,
3. align the item within the band and keep it if the edits fit the budget.

Items under MIN_CHARS characters are looked up by whole pieces instead: with one
edit, either their head or their tail is still there word for word.

Documents are read once and not shuffled.  The items are the query set: they
are sent to the tasks in blocks of bounded size, however many there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from unicodedata import category

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Q = 12
# Edits allowed per character of an item.
EDIT_RATE = 0.05
# Items from this length on are found by counting q-grams, shorter ones by their pieces.
MIN_CHARS = 40
# Shorter items may have one edit if both pieces fit in; others must occur verbatim between word borders.
PIECE = 10
# Still shorter items match nothing; letters of scripts without spaces count twice.  Of phrases with about
# 4, 6, 8 and 12 characters from Python docstrings, 92, 85, 76 and 46 % also occur in some of 7,000 others.
MIN_SIZE, HEAD = 8, 4
# Characters of benchmark items that one pass over the documents looks for.
BLOCK_CHARS = 4_000_000
# Shared q-grams of a text and the items that are counted at once.
SHARED = 1_000_000
SCHEMA = "doc_id long, item_id long, edits int, start int, end int"

_SLOT_BITS = 22
_HEAD, _TAIL = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_COST = 1 << 32
# Thai to Lao, Burmese, Khmer, Chinese and Japanese.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")


def normalized(text: str | None) -> str:
    """Lower case, with every run of white space as one space."""
    text = text or ""
    low = text.lower()
    if len(low) != len(text):  # a few letters grow when lower-cased
        low = "".join(c if len(c.lower()) > 1 else c.lower() for c in text)
    return " ".join(low.split())


def _characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _grams(characters: np.ndarray) -> np.ndarray:
    """A 64-bit code for the q-gram that starts at each position.

    Codes use the low byte of each character: different q-grams may share a
    code, which can add candidates but never hides one.
    """
    n = len(characters) - Q + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    low = characters.astype(np.uint8)
    head = np.ndarray(n, "<u8", low, 0, (1,))
    tail = np.ndarray(n, "<u8", low, Q - 8, (1,))
    return head * _HEAD + tail * _TAIL


def _heads(characters: np.ndarray) -> np.ndarray:
    """A slot for the HEAD characters that start at each position."""
    low = characters.astype(np.uint8)
    codes = np.ndarray(max(0, len(low) - HEAD + 1), "<u4", low, 0, (1,)) if len(low) >= HEAD else np.empty(0, np.uint32)
    return (codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - _SLOT_BITS)


def _is_border(text: str, at: int) -> bool:
    """Whether a word can start or end at a place; scripts without spaces have such borders everywhere."""
    around = text[max(0, at - 1) : at + 1]
    if at == 0 or len(around) < 2 or _UNSPACED.search(around):
        return True
    return not all(c.isalnum() or category(c)[0] == "M" for c in around)


def one_edit(item: str, text: str) -> tuple[int, int] | None:
    """Edits, at most one, between ``item`` and a beginning of ``text``, and the length of that beginning."""
    size = len(item)
    same = next((i for i, (a, b) in enumerate(zip(item, text, strict=False)) if a != b), min(size, len(text)))
    if same == size:
        return 0, size
    if text[same : size - 1] == item[same + 1 :]:
        return 1, size - 1
    if text[same + 1 : size] == item[same + 1 :]:
        return 1, size
    return (1, size + 1) if text[same + 1 : size + 1] == item[same:] else None


def _slots(grams: np.ndarray) -> np.ndarray:
    return grams >> np.uint64(64 - _SLOT_BITS)


class ItemIndex:
    """The q-grams of a block of benchmark items, and the search for them."""

    def __init__(self, items: list[tuple[int, str | None]], edit_rate: float = EDIT_RATE):
        texts = [(i, normalized(t)) for i, t in items]
        kept = [(i, _characters(t)) for i, t in texts if len(t) >= MIN_CHARS]
        short = [(i, t) for i, t in texts if HEAD <= len(t) < MIN_CHARS and len(t) + len(_UNSPACED.findall(t)) >= MIN_SIZE]
        self.ids = [i for i, _ in kept + short]
        # Piece: the short items that have it, and whether it is their head, their tail or all of them.
        self.pieces: dict[str, list[tuple[int, str, str]]] = {}
        for i, (_, t) in enumerate(short, len(kept)):
            edited = len(t) >= 2 * PIECE and len(t) * edit_rate >= 1
            for piece, part in ((t[:PIECE], "head"), (t[-PIECE:], "tail")) if edited else ((t, "all"),):
                self.pieces.setdefault(piece, []).append((i, t, part))
        self.sizes = sorted({len(p) for p in self.pieces})
        self.heads = np.zeros(1 << _SLOT_BITS if short else 0, bool)
        for piece in self.pieces:
            self.heads[_heads(_characters(piece[:HEAD]))] = True
        self.texts = [c for _, c in kept]
        self.verbatim = [c.tobytes().decode("utf-32-le", "surrogatepass") for c in self.texts]
        lengths = np.array([len(c) for c in self.texts], np.int64)
        # No more edits than leave at least one shared q-gram.
        self.budget = np.minimum((lengths * edit_rate).astype(np.int64), (lengths - Q) // Q)
        self.least = lengths - Q + 1 - self.budget * Q
        grams = [_grams(c) for c in self.texts]
        codes = np.concatenate(grams) if grams else np.empty(0, np.uint64)
        order = np.argsort(codes, kind="stable")
        self.codes = codes[order]
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.at = np.concatenate([np.arange(len(g)) for g in grams])[order] if grams else np.empty(0, np.int64)
        self.known = np.zeros(1 << _SLOT_BITS, bool)
        self.known[_slots(codes)] = True

    def search(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """Occurrences (item_id, edits, start, end) in code points of ``text``."""
        norm = normalized(text)
        if not self.ids or not norm:
            return []
        characters = _characters(norm)
        found = self._short(norm, characters) | self._long(norm, characters)
        return self._in_original(text, characters, found) if found else []

    def _short(self, norm: str, characters: np.ndarray) -> set[tuple[int, int, int, int]]:
        """Occurrences (edits, start, end, item) of the items under MIN_CHARS characters."""
        found = set()
        if not self.pieces:
            return found
        for at in np.flatnonzero(self.heads[_heads(characters)]).tolist():
            for size in self.sizes:
                for i, item, part in self.pieces.get(norm[at : at + size], ()):
                    end = at + size
                    if part == "all":
                        if _is_border(norm, at) and _is_border(norm, end):
                            found.add((0, at, end, i))
                    elif part == "head":
                        if hit := one_edit(item, norm[at : at + len(item) + 1]):
                            found.add((hit[0], at, at + hit[1], i))
                    elif hit := one_edit(item[::-1], norm[max(0, end - len(item) - 1) : end][::-1]):
                        found.add((hit[0], end - hit[1], end, i))
        return found

    def _long(self, norm: str, characters: np.ndarray) -> set[tuple[int, int, int, int]]:
        """Occurrences (edits, start, end, item) of the other items."""
        if not self.texts or len(norm) < MIN_CHARS // 2:
            return set()
        grams = _grams(characters)
        places = np.flatnonzero(self.known[_slots(grams)])
        if len(places) < self.least.min():
            return set()
        first = np.searchsorted(self.codes, grams[places], "left")
        count = np.searchsorted(self.codes, grams[places], "right") - first
        if count.sum() < self.least.min():
            return set()
        found = set()
        for i, low in self._bands(places[count > 0], first[count > 0], count[count > 0]):
            budget, size = int(self.budget[i]), len(self.texts[i])
            first, last = low - budget, low + 2 * (budget + 1) + budget
            same = norm.find(self.verbatim[i], max(0, first), max(0, last + size))
            hit = (0, same, same + size) if same >= 0 else align(self.texts[i], characters, first, last, budget)
            if hit:
                found.add((*hit, i))
        return found

    def _bands(self, places: np.ndarray, first: np.ndarray, count: np.ndarray) -> list[tuple[int, int]]:
        """(item, first diagonal) of the bands that share enough q-grams.

        Each place of the text shares ``count`` q-grams with items, listed from
        ``first`` on.  Bands are two budgets wide and overlap by half, so any run of
        diagonals within one budget lies wholly inside some band.  Shared q-grams are
        counted in parts, since a repetitive text has very many of them.
        """
        base = -max(map(len, self.texts)) - 2
        span = int(places[-1]) - base + 2
        keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        ends, start = np.cumsum(count), 0
        while start < len(places):
            before = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + SHARED, "right")))
            own = count[start:stop]
            posting = np.repeat(first[start:stop] - ends[start:stop] + own, own) + np.arange(before, ends[stop - 1])
            item = self.item[posting]
            band = item * span + (np.repeat(places[start:stop], own) - self.at[posting]) // (self.budget[item] + 1) - base
            more, times = np.unique(np.concatenate([band, band - 1]), return_counts=True)
            if len(keys):
                more, at = np.unique(np.concatenate([keys, more]), return_inverse=True)
                times = np.bincount(at, np.concatenate([counts, times])).astype(np.int64)
            keys, counts, start = more, times, stop
        keys = keys[counts >= self.least[keys // span]]
        return [(int(i), int((b + base) * (self.budget[i] + 1))) for i, b in zip(keys // span, keys % span, strict=True)]

    def _in_original(self, text: str, characters: np.ndarray, found: set) -> list[tuple[int, int, int, int]]:
        """Move spans of the normalized text to the original text, best first, without overlaps of one item."""
        solid = np.flatnonzero(~np.fromiter(map(str.isspace, text), bool, len(text)))
        before = np.concatenate([[0], np.cumsum(characters != ord(" "))])
        taken, out = {}, []
        for edits, start, end, i in sorted(found):
            own = taken.setdefault(i, [])
            if all(end <= s or start >= e for s, e in own):
                own.append((start, end))
                out.append((self.ids[i], edits, int(solid[before[start]]), int(solid[before[end] - 1]) + 1))
        return sorted(out, key=lambda x: (x[2], x[0]))


def align(item: np.ndarray, text: np.ndarray, low: int, high: int, budget: int) -> tuple[int, int, int] | None:
    """Best place of the whole ``item`` in ``text`` on diagonals low..high: (edits, start, end).

    Row i holds, for each diagonal, the fewest edits that turn the first i
    characters of the item into text that ends there, with the place where
    that text starts.  None if every place needs more than ``budget`` edits.
    """
    diagonals = np.arange(low, high + 1)
    inside = (diagonals >= 0) & (diagonals <= len(text))
    never = np.int64(1) << 60
    # Edits in the high bits, the start in the low ones: a minimum keeps both.
    best = np.where(inside, diagonals, never)
    steps = np.arange(len(diagonals)) * _COST
    padded = np.concatenate([text, [0]]).astype(np.int64)
    for i, character in enumerate(item, 1):
        at = diagonals + i - 1
        valid = (at >= 0) & (at < len(text))
        same = padded[np.where(valid, at, len(text))] == character
        new = np.where(valid, best + np.where(same, 0, _COST), never)
        new[:-1] = np.minimum(new[:-1], best[1:] + _COST)
        new = np.minimum.accumulate(new - steps) + steps
        best = np.where((at + 1 >= 0) & (at + 1 <= len(text)), new, never)
        if best.min() >= (budget + 1) * _COST:
            return None
    end = int(np.argmin(best))
    edits, start = divmod(int(best[end]), _COST)
    return (edits, start, int(diagonals[end]) + len(item)) if edits <= budget else None


def item_indexes(benchmark: DataFrame, edit_rate: float) -> Iterator[Broadcast]:
    """The benchmark's items as search indexes of about BLOCK_CHARS characters each, sent to all tasks."""
    spark = benchmark.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where(
        F.length("text") >= HEAD
    ).distinct()
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield spark.sparkContext.broadcast(ItemIndex([(r.item_id, r.text) for r in rows], edit_rate))


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """Every place where a benchmark item occurs in a document: doc_id, item_id, edits, start, end.

    Case and white space do not count.  ``start`` and ``end`` are code points
    of the document's text.  An item that occurs several times gives several
    rows.  NULL and empty texts, on either side, match nothing, and neither do
    items under ``MIN_SIZE`` characters (half of that in scripts without
    spaces).  Items under twice ``PIECE`` characters must occur verbatim
    between word borders.  Repeated rows give repeated
    results, except that items repeated as a whole count once.  Other columns
    are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = docs.sparkSession.createDataFrame([], SCHEMA)
    for index in item_indexes(benchmark, edit_rate):

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [
                    (doc.as_py(), *hit)
                    for doc, text in zip(batch["doc_id"], batch["text"], strict=True)
                    for hit in index.value.search(text.as_py())
                ]
                types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32())
                columns = zip(*hits, strict=True) if hits else ([] for _ in types)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], ["doc_id", "item_id", "edits", "start", "end"]
                )

        found = found.unionByName(texts.mapInArrow(run, SCHEMA))
    return found


def without_contaminated(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    for index in item_indexes(benchmark, edit_rate):
        docs = docs.where(_holds_none(index)(F.coalesce(F.col("text"), F.lit(""))))
    return docs


def _holds_none(index: Broadcast):
    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([not index.value.search(t) for t in texts], dtype=bool)

    return clean


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return contaminated_passages(
        spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet")
    )
