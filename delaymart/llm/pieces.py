"""N-best SentencePiece segmentation, encoding and decoding.

A text's piece lattice has an edge for every piece of the vocabulary that
occurs in it.  A forward Viterbi pass gives the best score from the start of
the text to every place.  These scores are an exact heuristic for an A* search
that runs backwards from the end, so it visits little more than the N best
segmentations themselves.

No piece crosses a line break or has a space after another character, and few
have a full stop or comma after a letter, so the lattice falls apart at these
places into words, which are searched once each and remembered.
"""

from __future__ import annotations

import gc
import heapq
import math
import os
import re
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

N_BEST = 4
MODEL_FILE = "piece_bpe_32k.model"
SCHEMA = (
    "doc_id long, ids array<int>, n_tokens int, losses array<long>, round_trip boolean, "
    "changes array<array<struct<place: int, length: int, ids: array<int>>>>"
)
_CHANGES = pa.list_(pa.list_(pa.struct([("place", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))])))

SPACE = "▁"  # stands for a space in the vocabulary
_UNIT = 1000  # scores are whole thousandths, so equal sums compare equal
_MEMORY = 400_000  # words a task remembers


# Where a stretch of the best segmentation's ids starts, its length, and the ids that replace it.
Change = tuple[int, int, list[int]]


class Vocabulary:
    """Pieces with scores, and the segmentations that they allow.

    A vocabulary of merges has ranks instead of probabilities; by Zipf's law
    the logarithm of a piece's rank stands in for its negative log
    probability.  Characters that no piece covers cost more than any piece
    and are written as the bytes of their UTF-8 form.
    """

    def __init__(self, pieces: list[tuple[str, float]], first_byte: int, special: int = 3):
        self.first_byte = first_byte
        normal = {i: (p, s) for i, (p, s) in enumerate(pieces) if i >= special and not first_byte <= i < first_byte + 256}
        ranked = all(float(s).is_integer() for _, s in normal.values())
        cost = {i: math.log(i + 1) if ranked else -s for i, (_, s) in normal.items()}
        self.edges = {p: (min(-1, round(-cost[i] * _UNIT)), i) for i, (p, _) in normal.items()}
        self.longest = max(map(len, self.edges))
        # The same pieces as a trie: character -> [score or 0 where no piece ends, next characters].
        self.trie: dict = {}
        for piece, (score, _) in self.edges.items():
            below = self.trie
            for character in piece:
                node = below.setdefault(character, [0, {}])
                below = node[1]
            node[0] = score
        self.singles: dict[str, tuple[int, dict]] = {}  # filled as characters occur
        # A word also ends between a letter and a sentence mark, if no piece has the two side by side.
        letter = "[a-zß-öø-ÿ]"
        joined = {m for p in self.edges for m in re.findall(f"(?<={letter})[^a-z]", p)}
        marks = "".join(m for m in ".,;:!?" if m not in joined)
        self.words = re.compile(f"{SPACE}|\n|" + (rf" *[^ \n{SPACE}]*{letter}(?=[{marks}])|" if marks else "") + f" *[^ \n{SPACE}]+| +")
        self.unknown = min(score for score, _ in self.edges.values()) - 10 * _UNIT
        self.bytes = [p.replace(SPACE, " ").encode() if i in normal else b"" for i, (p, _) in enumerate(pieces)]
        self.bytes[first_byte : first_byte + 256] = [bytes([b]) for b in range(256)]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        return cls([(model.id_to_piece(i), model.get_score(i)) for i in range(size)], model.piece_to_id("<0x00>"))

    def lattice(self, word: str) -> tuple[list[list[tuple[int, int]]], list[int]]:
        """For each place of the word, the edges (start, score) that end there and the best score from the start."""
        size, longest, singles = len(word), self.longest, self.singles
        edges: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]
        forward = [0]
        for start in range(size):
            end, character = start + 1, word[start]
            if character not in singles:
                singles[character] = self._single(character)
            score, below = singles[character]
            edges[end].append((start, score))
            for character in word[end : start + longest] if below else ():
                if character not in below:
                    break
                end += 1
                score, below = below[character]
                if score:
                    edges[end].append((start, score))
            forward.append(max([forward[s] + score for s, score in edges[start + 1]]))
        return edges, forward

    def n_best(self, word: str, n: int, limit: int = 1 << 60) -> list[tuple[int, list[int]]]:
        """The n best segmentations of one word, best first: (loss against the best, piece ids).

        Segmentations that lose more than ``limit`` are left out.  ``word`` writes
        spaces as the vocabulary does.  Equal scores are resolved towards the piece
        order found first, which is fixed.
        """
        edges, forward = self.lattice(word)
        # A queue entry is a path from some place to the end.  Its priority, the loss
        # of its best completion, is exact; on ties longer paths go first.
        queue, made, out = [(0, len(word), 0, 0, None)], 0, []
        while queue and len(out) < n:
            loss, at, _, behind, path = heapq.heappop(queue)
            if at == 0:
                out.append((loss, self._ids(word, path)))
                continue
            for start, score in edges[at]:
                loss = forward[-1] - forward[start] - score - behind
                if loss <= limit:
                    made += 1
                    piece = self.edges.get(word[start:at], (0, -1))[1]
                    heapq.heappush(queue, (loss, start, made, score + behind, (start, piece, path)))
        return out

    def _ids(self, word: str, path: tuple | None) -> list[int]:
        ids = []
        while path:
            start, piece, path = path
            ids += [piece] if piece >= 0 else [self.first_byte + b for b in word[start].encode()]
        return ids

    def _single(self, character: str) -> tuple[int, dict]:
        """A character's score by itself, and what follows it in longer pieces."""
        score, below = self.trie.get(character, (0, {}))
        return score if character in self.edges else self.unknown, below

    def best(self, word: str) -> tuple[list[int], int]:
        """The best segmentation's ids, and how much worse the second best scores (-1: there is none).

        Seen from the end, the second best leaves the best path at some place
        and goes on in the best way from there.
        """
        size, never, longest, singles = len(word), -(1 << 60), self.longest, self.singles
        best, second, back = [never] * (size + 1), [never] * (size + 1), [0] * (size + 1)
        best[0] = 0
        for start in range(size):
            so_far, end = best[start], start + 1
            if word[start] not in singles:
                singles[word[start]] = self._single(word[start])
            score, below = singles[word[start]]
            total = so_far + score
            if total > best[end]:
                second[end], best[end], back[end] = best[end], total, start
            elif total > second[end]:
                second[end] = total
            for character in word[end : start + longest] if below else ():
                if character not in below:
                    break
                end += 1
                score, below = below[character]
                if score:
                    total = so_far + score
                    if total > best[end]:
                        second[end], best[end], back[end] = best[end], total, start
                    elif total > second[end]:
                        second[end] = total
        at, path, loss = size, None, 1 << 60
        while at:
            start = back[at]
            loss = min(loss, best[at] - second[at])
            path = (start, self.edges.get(word[start:at], (0, -1))[1], path)
            at = start
        return self._ids(word, path), loss if loss < 1 << 59 else -1


class Encoder:
    """Segments whole texts, remembering the words it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, tuple[Sequence[int], int]] = {}

    def _word(self, word: str) -> tuple[Sequence[int], int]:
        if word == SPACE:  # the sign itself, not a space
            found = [self.vocabulary.first_byte + b for b in SPACE.encode()], -1
        else:
            ids, loss = self.vocabulary.best(word.replace(" ", SPACE))
            found = tuple(ids), loss  # garbage collection passes over tuples of numbers
        if len(self.known) >= _MEMORY:
            for old in list(self.known)[: _MEMORY // 2]:
                del self.known[old]
        self.known[word] = found
        return found

    def words(self, text: str | None) -> list[str]:
        """The text's words; a text starts with an added space, as the vocabulary expects."""
        return self.vocabulary.words.findall(" " + text) if text else []

    def encode(self, text: str | None, n: int = N_BEST) -> tuple[list[int], list[tuple[int, list[Change]]]]:
        """Ids of the best segmentation, and the n best as (loss against the best, changes to its ids)."""
        known, words = self.known, self.words(text)
        found = [known.get(w) or self._word(w) for w in words]
        ids = list(chain.from_iterable([f[0] for f in found]))
        best = self._alternatives(words, found, n)
        places = {i: sum([len(f[0]) for f in found[:i]]) for i in {i for _, changes in best for i in changes}}
        return ids, [(loss, [(places[i], len(found[i][0]), changes[i]) for i in sorted(changes)]) for loss, changes in best]

    def _alternatives(self, words: list[str], found: list, n: int) -> list[tuple[int, dict[int, list[int]]]]:
        """The n best choices over all words: (loss, ids of the words that are not at their best).

        Only the n - 1 words whose second best segmentation costs least can be
        changed in them, so only these are searched, and no further than the
        costliest of these changes.
        """
        best: list[tuple[int, dict]] = [(0, {})]
        losses = np.fromiter([loss for _, loss in found], np.int64, len(found))
        choice = np.flatnonzero(losses >= 0)
        if len(choice) >= n:
            choice = choice[losses[choice] <= np.partition(losses[choice], n - 2)[n - 2]] if n > 1 else choice[:0]
        nearest = sorted(zip(losses[choice].tolist(), choice.tolist(), strict=True))[: n - 1]
        limit = nearest[-1][0] if nearest and len(nearest) == n - 1 else 1 << 60
        for loss, i in nearest:
            if len(best) == n:
                limit = min(limit, best[-1][0])
                if loss >= limit:
                    break
            _, *others = self.vocabulary.n_best(words[i].replace(" ", SPACE), n, limit)
            more = [(have + lost, {**changes, i: ids}) for have, changes in best for lost, ids in others]
            best = sorted(best + more, key=lambda x: x[0])[:n]
        return best


def changed(ids: list[int], changes: list[Change]) -> list[int]:
    """Another segmentation of the same text: the best one's ids with some stretches replaced."""
    out, at = [], 0
    for place, length, new in changes:
        out += [*ids[at:place], *new]
        at = place + length
    return out + list(ids[at:])


def decode(vocabulary: Vocabulary, ids: list[int]) -> str:
    """The text that was encoded."""
    return b"".join(map(vocabulary.bytes.__getitem__, ids))[1:].decode("utf-8", "replace")


def encode_documents(docs: DataFrame, model_file: str, n: int = N_BEST) -> DataFrame:
    """Encode every whole text: doc_id, ids, n_tokens, losses, round_trip, changes.

    ``ids`` is the best segmentation; ``losses`` tells by how many thousandths
    of log probability each of the ``n`` best falls short of it, starting with
    0, and ``changes`` gives these segmentations themselves, as the stretches of
    ``ids`` that they replace (see :func:`changed`).  ``round_trip`` says whether decoding gives back the text.  NULL and
    empty texts have no ids.  Repeated rows give repeated results; other
    columns are ignored.  ``model_file`` is a path on the driver.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        gc.freeze()  # the vocabulary stays, so collections need not visit it
        encoder = Encoder(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids, best, same = [], [], []
                for value in part["text"]:
                    text = value.as_py() or ""
                    own, choices = encoder.encode(text, n)
                    ids.append(np.array(own, np.int32))
                    best.append(choices)
                    same.append(decode(vocabulary, own) == text)
                counts = np.array([len(x) for x in ids], np.int32)
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                losses = pa.array([[loss for loss, _ in b] for b in best], pa.list_(pa.int64()))
                changes = pa.array([[c for _, c in b] for b in best], _CHANGES)
                columns = [part["doc_id"], lists, pa.array(counts), losses, pa.array(same), changes]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "n_tokens", "losses", "round_trip", "changes"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, SCHEMA)


def document_pieces(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Token ids of all documents; the vocabulary is looked up in TOKENIZER_DIR unless a file is given."""
    return encode_documents(
        spark.read.parquet(f"{root}/documents.parquet"), model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    )
