"""Token alignment against a plain loop over all overlapping tokens."""

import glob
import hashlib
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from delaymart.llm import alignment
from delaymart.workspace import shared_root

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of vocabularies")


def files():
    return os.path.join(FOLDER, alignment.BYTE_FILE), os.path.join(FOLDER, alignment.PIECE_FILE)


def plain_alignment(rows):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_file, b_file = files()
    one, two = Tokenizer.from_file(a_file), SentencePieceProcessor(model_file=b_file)
    one.encode_special_tokens = True
    a_bytes = alignment.byte_tokens(a_file)
    piece = lambda i: bytes([int(two.id_to_piece(i)[3:5], 16)]) if two.is_byte(i) else two.id_to_piece(i).replace("▁", " ").encode()

    def spans(ids, data):
        at, out = 0, []
        for i, d in zip(ids, data, strict=True):
            out.append((at, at + len(d), i))
            at += len(d)
        return out

    found = []
    for doc_id, text in rows:
        a = one.encode(" " + (text or ""), add_special_tokens=False).ids
        b = two.encode(text or "")
        a_data, b_data = [a_bytes[i] for i in a], [piece(i) for i in b]
        if not text or b"".join(a_data) != (" " + text).encode() or b"".join(b_data) != (" " + text).encode():
            found.append((doc_id, [], [], [], []))
            continue
        a, b = spans(a, a_data), spans(b, b_data)
        links = [(i, j) for s, e, i in a for t, f, j in b if s < f and t < e]
        groups, left, right = [], [], []
        ends = {e for _, e, _ in a} & {e for _, e, _ in b}
        for end in sorted(ends):
            start = groups[-1][0] if groups else 0
            left, right = ([str(i) for s, e, i in x if start < e <= end] for x in (a, b))
            groups.append((end, f"{','.join(left)}|{','.join(right)}"))
        found.append((doc_id, a, b, [g for _, g in groups], links))
    count = Counter(link for *_, links in found for link in links)
    best = {}
    for (_, j), n in count.items():
        best[j] = max(best.get(j, 0), n)
    return [
        (i, len(a), len(b), len(g), len(links), sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links),
         hashlib.sha256(";".join(g).encode()).hexdigest() if g else "")
        for i, a, b, g, links in found
    ]


TEXTS = [
    "Delays spread through the network.", "", None, " ", "a", "  two  spaces\n\n\tand tabs ", "Überraschung: 東京 🫨 ﬁ", "<s> </s> <|endoftext|>",
    "a ▁ sign", "x" * 700, "same text", "same text", "line \n ends\n with  spaces ,and 's marks 12 3", "naïve café — déjà vu " * 9, "1234567890 " * 20, "internationalization misunderstanding " * 12,
]


def test_alignment_matches_a_plain_loop(spark):
    rows = list(enumerate(TEXTS)) + [(3, "again"), (None, "no id")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, part string")
    want = sorted(plain_alignment(rows), key=str)
    assert sorted(map(tuple, alignment.align_documents(docs, *files()).collect()), key=str) == want
    # The same in many small ranges, joined in a tree.
    assert sorted(map(tuple, alignment.align_documents(docs, *files(), range_bytes=7).collect()), key=str) == want


def test_fragments_join_in_any_order():
    tokenizers = alignment.Tokenizers(alignment.byte_tokens(files()[0]), open(files()[1], "rb").read())
    tokens = tokenizers.encode(["internationalization of misunderstandings, 東京 and so on"])[0]
    whole = alignment.Fragment.of(tokens).finish()
    parts = [alignment.Fragment.of(tokens.within(at, at + 5)) for at in range(0, 70, 5)]
    left = parts[0]
    for p in parts[1:]:
        left = left + p
    right = parts[-1]
    for p in reversed(parts[:-1]):
        right = p + right
    for joined in (left.finish(), right.finish()):
        assert joined == whole


def test_empty_table_and_kept_groups(spark):
    docs = spark.createDataFrame([(1, "a delay")], "doc_id long, text string")
    assert alignment.align_documents(docs.limit(0), *files()).count() == 0
    row = alignment.align_documents(docs, *files(), keep_groups=True).first()
    assert row.groups.count(";") == row.n_groups - 1 and hashlib.sha256(row.groups.encode()).hexdigest() == row.groups_sha256


def test_tasks_hold_few_batches_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BATCH_BYTES", 200)
    before = set(glob.glob(f"{shared_root(spark)}/delaymart/alignment-*"))
    docs = spark.createDataFrame([(i, f"delay number {i}") for i in range(200)], "doc_id long, text string").coalesce(1)
    assert alignment.align_documents(docs, *files()).count() == 200
    (work,) = set(glob.glob(f"{shared_root(spark)}/delaymart/alignment-*")) - before
    groups = [m.row_group(i).num_rows for f in glob.glob(f"{work}/parts/*.parquet") for m in [pq.read_metadata(f)] for i in range(m.num_row_groups)]
    assert sum(groups) > 50 and max(groups) <= alignment.ROWS_TOGETHER


def test_long_words_are_not_remembered():
    tokenizers = alignment.Tokenizers(alignment.byte_tokens(files()[0]), open(files()[1], "rb").read())
    tokenizers.align(["short words", "東京" * 5000])
    assert set(tokenizers.known) == {"short", "words"}
