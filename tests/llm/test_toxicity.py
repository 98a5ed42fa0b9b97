"""The text classifier on made-up labelled texts, judged on texts it has not seen."""

import random
from zlib import crc32

import numpy as np

from delaymart.llm import toxicity


def made_up(n, seed=1):
    """Texts in two invented languages; the toxic ones hold one or two marked words."""
    rng = random.Random(seed)
    parts = ["ba", "lo", "mi", "ter", "sun", "ka", "ro", "pel"]
    rows = []
    for i in range(n):
        frequent, mark = rng.choice([("the of and to", "grumblefoot"), ("der die das und", "schnark" + rng.choice(["en", "ung", "lich"]))])
        words = [rng.choice(frequent.split()) if rng.random() < 0.4 else "".join(rng.choices(parts, k=3)) for _ in range(rng.choice([20, 100, 400]))]
        toxic = int(rng.random() < 0.3)
        for _ in range(toxic * rng.choice([1, 2])):
            words[rng.randrange(len(words))] = mark + rng.choice(["", ".", ","])
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_accuracy(spark):
    rows = made_up(900)
    odd = [(10_000, None), (10_001, ""), (10_002, " \n"), (10_003, "the of " * 60_000)]
    docs = spark.createDataFrame([(i, t, 7) for i, t, _ in rows] + [(i, t, 7) for i, t in odd], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i, y, "x") for i, _, y in rows] + [(None, 1, "x"), (5, None, "x")], "doc_id long, toxic int, text string")
    got = {r.doc_id: r for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert len(got) == len(rows) + len(odd)
    assert all(r.held_out == (crc32(str(i).encode()) % 5 == 0) for i, r in got.items())
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    assert not any(got[i].predicted for i, _ in odd)
    held = [(y, got[i].predicted) for i, _, y in rows if got[i].held_out]
    assert np.mean([y == p for y, p in held]) >= 0.97


def test_long_texts_are_read_whole():
    model = toxicity.train(*map(list, zip(*[(t, y) for _, t, y in made_up(400)])))
    calm = "the of balomi " * (toxicity._PIECE // 2)
    low, high = model.probabilities([calm, calm + " grumblefoot"])
    assert low < 0.5 <= high


def test_without_two_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (1, "some text"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.predicted for r in toxicity.score(docs, toxicity.fit(docs, none)).collect()] == [0, 0, 0]
    assert toxicity.score(docs.limit(0), toxicity.fit(docs.limit(0), none)).collect() == []


def test_scores_match_a_plain_loop():
    rng, model = np.random.default_rng(3), toxicity.Model.fresh(3)
    model.embedding += rng.normal(0, 0.3, model.embedding.shape).astype(np.float32)
    model.embedding[0] = 0
    texts = ["", None, "one", "one two", "The end, of (the) line of the line", " ".join(t for _, t, _ in made_up(3))]
    for text, found in zip(texts, model.scores(texts)[0], strict=True):
        vectors = [sum(model.embedding[i].astype(float) for i in toxicity._features(w)) for w in (text or "").lower().split()]
        vectors = (vectors or [np.zeros(toxicity.DIMENSIONS)]) + [np.zeros(toxicity.DIMENSIONS)] * 2
        logit, column = model.offset, 0
        for number, width in enumerate(toxicity.WIDTHS):
            for f in range(toxicity.FILTERS):
                strongest = max(
                    sum(float(vectors[at + j] @ model.kernel[column + j, f]) for j in range(width)) for at in range(len(vectors) - 2)
                )
                i = number * toxicity.FILTERS + f
                logit += max(0.0, strongest + float(model.bias[i])) * float(model.weight[i])
            column += width
        assert abs(logit - found) < 1e-3


def test_thresholds_by_language():
    # Made up: language 1 separates at 2, language 2 at -1, and language 3 has too few texts of its own.
    logits = np.concatenate([np.linspace(1, 3, 40), np.linspace(-2, 0, 40), [5.0]])
    languages = np.repeat([1, 2, 3], [40, 40, 1])
    labels = np.concatenate([logits[:40] > 2, logits[40:80] > -1, [True]]).astype(float)
    found = toxicity.calibrated(logits, languages, labels)
    assert abs(found[1] - 2) < 0.06 and abs(found[2] + 1) < 0.06
    assert found[3] == found[0]
