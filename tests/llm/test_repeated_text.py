"""Removed bytes against a look-up of every 50-byte string in a table of first documents."""

import hashlib
import os
import random

import pytest

from delaymart.llm import repeated_text


def plain(rows):
    first = {}
    texts = [(i, (t or "").encode()) for i, t in rows]
    for i, text in texts:
        for at in range(len(text) - 49):
            part = text[at : at + 50]
            first[part] = min(i, first.get(part, i))
    out = []
    for i, text in texts:
        gone = bytearray(len(text))
        for at in range(len(text) - 49):
            if first[text[at : at + 50]] < i:
                gone[at : at + 50] = b"\1" * 50
        left = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(1 for a, b in zip(b"\0" + bytes(gone), gone) if b > a)
        out.append((i, len(text), sum(gone), spans, hashlib.sha256(left).hexdigest()))
    return sorted(out)


@pytest.fixture()
def small_batches(monkeypatch):
    monkeypatch.setattr(repeated_text, "BATCH_BYTES", 5000)


def test_made_up_overlaps(spark, small_batches):
    rng = random.Random(6)
    pool = ["".join(rng.choices("abcdé  \n", k=rng.choice([30, 49, 50, 51, 60, 75, 120, 400]))) for _ in range(12)]
    rows = [(1, None), (2, ""), (3, "x" * 49), (4, "x" * 50), (5, "x" * 500), (6, "ab" * 300), (7, "ba" * 40)]
    for i in range(10, 110):
        parts = [rng.choice(pool) if rng.random() < 0.6 else "".join(rng.choices("abcdefgh", k=rng.randrange(90))) for _ in range(rng.randrange(1, 6))]
        rows.append((i, "".join(parts)))
    rows += [(200, rows[20][1]), (201, rows[20][1]), (-5, rows[30][1])]
    # Several texts under one id, some longer than others, and a repeated row.
    rows += [(50, rows[40][1] + "x" * 90), (50, "ab" * 20), (50, rows[60][1] * 3), rows[70], (4, "y" * 60), (201, None)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, place string").repartition(5)
    assert sorted(map(tuple, repeated_text.remove_repeats(docs).collect())) == plain(rows)


def test_small_tables(spark, small_root):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(small_root, "documents.parquet")).collect()]
    assert sorted(map(tuple, repeated_text.documents_without_repeats(spark, small_root).collect())) == plain(rows)


def test_text_longer_than_a_piece(spark):
    rng = random.Random(1)
    long = "".join(rng.choices("abcdefghij ", k=repeated_text.PIECE + 3000))
    edge = long[repeated_text.PIECE - 100 : repeated_text.PIECE + 100]
    docs = spark.createDataFrame([(1, edge), (2, long), (3, edge[20:90])], "doc_id long, text string")
    got = {r.doc_id: (r.n_removed, r.n_spans) for r in repeated_text.remove_repeats(docs).collect()}
    assert got == {1: (0, 0), 2: (200, 1), 3: (70, 1)}


def test_empty_table(spark):
    assert repeated_text.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_suffix_arrays_are_smaller_than_their_texts():
    rng = random.Random(3)
    texts = [bytes(rng.choices(b"abcdefghijklmnop ", k=3000)) for _ in range(200)]
    rows = [(i, len(t), [(a, sides, first << 6 | count) for a, _, sides, first, count in repeated_text.runs(t)]) for i, t in enumerate(texts)]
    written = sum(batch.nbytes for batch in repeated_text._batched(iter(rows), 100))
    assert written < sum(map(len, texts))
