"""Captures of the pages against digests taken directly."""

import base64
import hashlib

import pytest

from delaymart.llm import frequent_keys
from delaymart.llm.page_archives import page_captures


@pytest.mark.parametrize("table", ["small_root", "odd_root", "copies"])
def test_captures_match_the_pages(spark, table, request, scratch, monkeypatch):
    monkeypatch.setattr(frequent_keys, "FREQUENT", 2)
    if table == "copies":  # made up: one page many times, ids that clash, missing values
        rows = [(i, None if i % 7 else f"http://a/{i}", "<p>é</p>" if i % 3 else f"<p>{i % 30}</p>") for i in range(300)]
        rows += [(5, None, None), (300, "", ""), (301, None, None), (301, None, None), (None, "x", "y")]
        spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    root = scratch if table == "copies" else request.getfixturevalue(table)
    pages = [p for p in spark.read.parquet(f"{root}/pages.parquet").collect() if p.page_id is not None]
    payloads = [(p.page_id, (p.html or "").encode()) for p in pages]
    first = {}
    for i, payload in sorted(payloads):
        first.setdefault(payload, i)
    want = [
        (i, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), *(("response", None) if first[p] == i else ("revisit", first[p])), None)
        for i, p in payloads
    ]
    assert sorted(map(tuple, page_captures(spark, root).collect()), key=str) == sorted(want, key=str)
