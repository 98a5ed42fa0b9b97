"""Segmentations against an enumeration of all paths, and exact round trips."""

import os
import random

import pytest

from delaymart.llm import pieces


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)


def small_vocabulary():
    made = ["<unk>", "<s>", "</s>", *(f"<0x{b:02X}>" for b in range(256))]
    own = ["▁", "a", "b", "c", "ab", "bc", "abc", "▁a", "▁ab", "ca", "▁▁", "cab"]
    return pieces.Vocabulary([(p, 0.0) for p in made] + [(p, -1.5 - (7 * i) % 5 / 3) for i, p in enumerate(own)], 3)


def all_paths(vocabulary, word):
    """Scores of every segmentation of a word."""
    if not word:
        return [0]
    out = []
    for end in range(1, len(word) + 1):
        if word[:end] in vocabulary.edges:
            out += [vocabulary.edges[word[:end]][0] + rest for rest in all_paths(vocabulary, word[end:])]
    if word[0] not in vocabulary.edges:
        out += [vocabulary.unknown + rest for rest in all_paths(vocabulary, word[1:])]
    return out


def test_n_best_matches_enumeration():
    vocabulary, rng = small_vocabulary(), random.Random(2)
    encoder = pieces.Encoder(vocabulary)
    for _ in range(150):
        text = "".join(rng.choices("abc x\n", weights=[4, 4, 4, 2, 1, 1], k=rng.randrange(1, 11)))
        # Line breaks are in no piece, so they stand for themselves here too.
        want = sorted(all_paths(vocabulary, "▁" + text.replace(" ", "▁")), reverse=True)[:6]
        ids, best = encoder.encode(text, 6)
        found = [(loss, pieces.changed(ids, changes)) for loss, changes in best]
        assert [loss for loss, _ in found] == [want[0] - s for s in want]
        assert found[0][1] == ids
        assert len({tuple(ids) for _, ids in found}) == len(found)
        assert all(pieces.decode(vocabulary, ids) == text for _, ids in found)


def test_round_trips_and_whole_texts(spark, model_file):
    texts = ["plain words", "  two  spaces ", "", None, "\n\t\r", "▁ sign ▁▁", "漢字 and 🙂 é ﬁ", "<s> <0x0A>", "x" * 20_000,
             " " * 3000, "the end. " * 40_000, "plain words"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = {r.doc_id: r for r in pieces.encode_documents(docs, model_file).collect()}
    assert len(got) == len(texts)
    assert all(r.round_trip and r.n_tokens == len(r.ids) for r in got.values())
    assert got[2].ids == got[3].ids == [] and got[0].ids == got[11].ids
    assert all(r.losses == sorted(r.losses) and r.losses[0] == 0 for r in got.values())
    vocabulary = pieces.Vocabulary.load(model_file)
    for r in got.values():
        others = [pieces.changed(r.ids, changes) for changes in r.changes]
        assert others[0] == r.ids and len({tuple(ids) for ids in others}) == len(r.losses)
        assert all(pieces.decode(vocabulary, ids) == (texts[r.doc_id] or "") for ids in others)
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    assert all(model.decode(got[i].ids) == texts[i] for i in (0, 1, 6, 7))


def test_empty_table(spark, model_file):
    assert pieces.encode_documents(spark.createDataFrame([], "doc_id long, text string"), model_file).collect() == []
