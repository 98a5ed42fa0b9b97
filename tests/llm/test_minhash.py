"""Near-duplicate groups by shingle overlap against comparing all pairs of sets."""

import random
from itertools import combinations

import numpy as np

from delaymart.llm import minhash


def plain_groups(rows, percent=85):
    """doc_id -> (number of shingles, smallest doc_id reachable), by comparing all pairs."""
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        size = min(3, len(words))
        sets.setdefault(doc_id, frozenset(zip(*(words[i:] for i in range(size)))) if words else frozenset())
    group = {d: d for d in sets}
    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {d: low if g == high else g for d, g in group.items()}
    return {(d, len(s), group[d], group[d] == d) for d, s in sets.items()}


def made_up_documents():
    """Words drawn at random, with a large group of edited copies and odd texts."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(500)]
    base = [rng.choice(words) for _ in range(120)]
    rows = []
    for _ in range(150):
        text = list(base)
        for _ in range(rng.randrange(12)):
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append(" ".join(text))
    rows += [" ".join(rng.choices(words, k=rng.randrange(1, 90))) for _ in range(100)]
    rows += ["", None, " \n", "One", "one", "two words", "Two  WORDS", "É a b", "é a b", rows[0], "x y z " * 20000]
    return list(enumerate(rows, 1))


def test_groups_match_all_pairs(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string")
    assert set(map(tuple, minhash.overlap_groups(docs).collect())) == plain_groups(rows)


def test_large_buckets_dealt_in_parts_give_the_same_groups(spark, monkeypatch):
    monkeypatch.setattr(minhash, "PART_SETS", 20)
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert set(map(tuple, minhash.overlap_groups(docs).collect())) == plain_groups(rows)


def test_repeated_and_missing_ids_and_empty_tables(spark):
    rows = [(1, "a b c d"), (2, "a b c d"), (2, "e f g h"), (3, "e f g h"), (3, "e f g h"), (None, "e f g h"), (None, "i j k"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in minhash.overlap_groups(docs).collect())
    assert found == [(0, 0, False), (0, 0, False), (0, 1, False), (1, 1, True), (2, 1, False), (2, 1, False), (3, 1, False), (3, 1, False)]
    assert minhash.overlap_groups(docs.limit(0)).count() == 0


def test_sketches_are_full_and_agree_like_the_sets():
    rng = np.random.default_rng(1)
    shared = rng.integers(1 << 60, size=850).astype(np.uint64)
    one, two = (np.sort(np.r_[shared, rng.integers(1 << 60, size=75).astype(np.uint64)]) for _ in range(2))
    single = one[:1]
    a, b, c, d = minhash.sketches([one, two, single, one], bins=1200)
    assert (a == d).all() and abs((a == b).mean() - 0.85) < 0.04
    assert (c == minhash.sketches([single], bins=1200)[0]).all() and len(set(c.tolist())) > 100
