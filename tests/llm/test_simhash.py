"""SimHash fingerprints and groups against a plain comparison of all pairs."""

import random

import xxhash

from delaymart.llm import simhash


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(g.encode(), seed=42).intdigest() for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(fps):
    """Union-find over every pair of rows."""
    ids = sorted(fps)
    group = {i: i for i in ids}

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and (fps[a] ^ fps[b]).bit_count() <= 3:
                x, y = sorted((find(a), find(b)))
                group[y] = x
    return {i: find(i) for i in ids}


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"Wörd{i}" for i in range(300)]
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "ONE"), (6, "two words"), (7, "no break here"), (8, "x " * 5000)]
    for base in range(12):
        words = rng.choices(vocabulary, k=rng.choice([30, 200, 600]))
        for _ in range(8):
            rows.append((len(rows) + 10, " ".join(words)))
            words = list(words)
            words[rng.randrange(len(words))] = "changed"
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, fp string, node int")
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    fps = {i: plain_fingerprint(t) for i, t in rows}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{f:016x}" for i, f in fps.items()}
    assert {i: r.component_id for i, r in got.items()} == plain_groups(fps)


def test_links_in_crowded_cells_match_all_pairs(spark):
    rng = random.Random(8)
    centres = [rng.getrandbits(64) for _ in range(4)]
    fps = set()
    while len(fps) < 500:
        fp = rng.choice(centres)
        for _ in range(rng.randrange(9)):
            fp ^= 1 << rng.randrange(64)
        fps.add(fp)
    nodes = dict(enumerate(fps))
    rows = spark.createDataFrame([(f - (1 << 64) if f >> 63 else f, i) for i, f in nodes.items()], "fp long, node long")
    links = simhash.near_links(rows, cell_rows=40).collect()
    assert all(r.a != r.b for r in links)
    from delaymart.operators.graph import components

    found = components(spark.createDataFrame(links, "a long, b long"))
    got = dict.fromkeys(nodes) | {r.id: r.component for r in found.collect()}
    assert {i: i if c is None else c for i, c in got.items()} == plain_groups(nodes)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(docs).collect() == []


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, "q r s t")], "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.component_id or 0) for r in simhash.near_duplicate_groups(docs).collect()))
    assert got == [(0, 0), (0, 1), (1, 1), (1, 1)]


def test_texts_of_one_id_are_linked_and_empty_partitions_are_fine(spark):
    rows = [(1, "a b c d"), (2, "a b c d"), (2, "e f g h i j"), (3, "e f g h i j"), (4, "k l m n o p")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # partitions without rows are kept then
    try:
        found = {(r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert found == {(1, 1), (2, 1), (3, 1), (4, 4)}
