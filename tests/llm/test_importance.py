"""Importance ranks against counting every word plainly."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from delaymart.llm import importance


def plain_ranks(docs, target, percent=10, longest=1, buckets=10_000, min_words=20):
    def features(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    found = [(i, *features(t)) for i, t in docs]
    s = Counter(b for *_, f in found for b in f)
    t = Counter(b for text in target for b in features(text)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows = []
    for i, n, f in found:
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, f))
        rows.append((i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n))
    best = sorted((r for r in rows if r[4] >= min_words), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k for k, r in enumerate(best[: len(best) * percent // 100], 1)}
    return {(*r[:4], rank.get(r[0])) for r in rows}


TEXTS = [f"Flight {i % 7} delayed {'again ' * (i % 30)} by É{i}-rain, fog/snow {i * i}" for i in range(200)]
ODD = ["", None, "...", "ONE", "a b " * 9, "a b " * 10, "x" * 5000, "long word " * 30_000, TEXTS[3]]


def test_ranks_match_plain_counting(spark, monkeypatch):
    docs, target = list(enumerate(TEXTS + ODD)), ["delayed by rain", None, "fog fog É5"]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    assert set(map(tuple, importance.importance_ranks(frame, wanted).collect())) == plain_ranks(docs, target)
    # Long texts cut into pieces, runs of several words.
    found = importance.importance_ranks(frame, wanted, percent=50, longest=3, buckets=97, min_words=2)
    assert set(map(tuple, found.collect())) == plain_ranks(docs, target, 50, 3, 97, 2)


def test_tables_of_the_library(spark, small_root):
    docs = [tuple(r) for r in spark.read.parquet(f"{small_root}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{small_root}/benchmark.parquet").collect()]
    assert set(map(tuple, importance.document_importance(spark, small_root).collect())) == plain_ranks(docs, target)


def test_equal_keys_never_merge_different_bytes():
    words = [b"same", b"other", b"same", b"long enough to need three reads", b"long enough to need three readz"]
    buffer, lengths = b"".join(words), np.array(list(map(len, words)))
    table = importance.FeatureTable(buffer, np.cumsum(lengths) - lengths, lengths, np.full(5, 7, np.uint64))
    a, b, c, d, e = table.slots.tolist()
    assert a == c and len({a, b, d, e}) == 4


def test_empty_tables_and_rows_without_id(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert importance.importance_ranks(empty, empty).count() == 0
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, None)], "doc_id long, text string")
    found = importance.importance_ranks(docs, empty, percent=100, min_words=2).collect()
    assert sorted(r.rank for r in found if r.rank) == [1, 2, 3] and len(found) == 4
    assert importance.resample(docs, empty, percent=100, min_words=2).count() == 4
