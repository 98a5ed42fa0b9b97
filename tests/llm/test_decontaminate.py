"""Benchmark items planted in documents, against a plain alignment of every item with every text."""

import random

from delaymart.llm import decontaminate


def plain_edits(item, text):
    """Fewest edits between the item and any part of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[j - 1] + 1))
        row = new
    return min(row)


def edited(rng, text, edits):
    for _ in range(edits):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "q", text[at] + "z"]) + text[at + 1 :]
    return text


def test_matches_equal_plain_alignment(spark):
    rng = random.Random(3)
    words = ["straße", "river", "stone", "of", "the", "green", "count", "é", "walked", "seven"]
    items = [(i, " ".join(rng.choices(words, k=n))) for i, n in enumerate([12, 15, 30, 60, 25])]
    items += [(90, None), (91, ""), (92, "too short"), (0, items[0][1])]
    docs = []
    for n in range(60):
        item = items[n % 5][1]
        middle = edited(rng, item, rng.choice([0, 1, 2, 4, 8, 16, 25]))
        middle = middle.upper() if n % 7 == 0 and "ß" not in middle else middle.replace(" ", "\n  ", 3)
        docs.append((n, " ".join(rng.choices(words, k=40)) + " " + middle + " " + " ".join(rng.choices(words, k=20))))
    docs += [(100, None), (101, ""), (102, " "), (103, items[1][1]), (104, "x" * 100_000 + items[2][1])]
    frame = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int")
    rows = decontaminate.contaminated_passages(frame, bench).collect()
    texts = dict(docs)
    want = {}
    for i, text in docs[:-1]:
        for j, item in items[:5]:
            a, b = decontaminate.normalized(item), decontaminate.normalized(text)
            budget = min(int(len(a) * decontaminate.EDIT_RATE), (len(a) - decontaminate.Q) // decontaminate.Q)
            edits = plain_edits(a, b)
            if edits <= budget:
                want[i, j] = edits
    want[104, 2] = 0
    got = {}
    for r in rows:
        got[r.doc_id, r.item_id] = min(got.get((r.doc_id, r.item_id), 99), r.edits)
        part = decontaminate.normalized(texts[r.doc_id][r.start : r.end])
        assert plain_edits(decontaminate.normalized(dict(items)[r.item_id]), part) <= r.edits
    assert got == want


def test_item_blocks_find_the_same(spark, monkeypatch):
    items = [(i, f"question {i} " + "asks about the number of stones in the river" * 2) for i in range(12)]
    docs = spark.createDataFrame([(i, "before " + t + " after") for i, t in items], "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    whole = sorted(decontaminate.contaminated_passages(docs, bench).collect())
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 300)
    assert sorted(decontaminate.contaminated_passages(docs, bench).collect()) == whole
    assert {(i, i) for i in range(12)} <= {(r.doc_id, r.item_id) for r in whole}


def test_short_items():
    items = [(1, "What is the capital city of Australia?"), (2, "澳大利亚的首都是哪里"), (3, "Who was Max?"), (4, "yes")]
    index = decontaminate.ItemIndex(items)
    for text, want in [
        ("Q: what is the  capital city of Australia? A", [(1, 0, 3, 42)]),
        ("Q: What is the capital city of Austria?", []),
        ("What is the capital city of Australia", [(1, 1, 0, 37)]),
        ("Whaat is the capital city of Australia?", [(1, 1, 0, 39)]),
        ("请问澳大利亚的首都是哪里呢", [(2, 0, 2, 12)]),
        ("So who was Max? yes", [(3, 0, 3, 15)]),
        ("awho was max?", []), ("yes", []), ("", []),
    ]:
        assert index.search(text) == want, text


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a text that is long enough to be searched for something")], "doc_id long, text string")
    assert decontaminate.contaminated_passages(none, some.withColumnRenamed("doc_id", "item_id")).collect() == []
    assert decontaminate.contaminated_passages(some, none.withColumnRenamed("doc_id", "item_id")).collect() == []


def test_repetitive_texts_counted_in_parts(monkeypatch):
    item = "so it goes and " * 5
    texts = ["-" * 3000, item * 30, "x" * 500 + item + "y" * 500 + item[:-9] + "-----", "-" * 299 + "x" + "-" * 299]
    index = decontaminate.ItemIndex([(1, "-" * 300), (2, item), (3, item + "further")])
    whole = [index.search(t) for t in texts]
    assert len(whole[0]) >= 9 and all(whole)
    for shared in (1, 700, 5000):
        monkeypatch.setattr(decontaminate, "SHARED", shared)
        assert [index.search(t) for t in texts] == whole
