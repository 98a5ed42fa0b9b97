"""The archive reader on archives built here record by record, some of them damaged on purpose."""

import base64
import hashlib

import pytest
import zstandard

from delaymart.llm import warc


def made_record(number, payload, kind="response", extra=(), length=None, http=True):
    block = (b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n" if http else b"") + payload
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:r:{number}>", "WARC-Date: 2024-01-01T00:00:00Z",
             f"Content-Length: {len(block) if length is None else length}", *extra]
    if http:
        lines.append("Content-Type: application/http; msgtype=response")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def sha(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write(path, records, packed=True, tail=b""):
    dictionary = zstandard.ZstdCompressionDict(b"".join(records)[:4096] + b"padding!", dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content = dictionary.as_bytes()
    content = zstandard.ZstdCompressor().compress(content) if packed else content
    compress = zstandard.ZstdCompressor(dict_data=dictionary).compress
    path.write_bytes(warc.DICTIONARY_FRAME + len(content).to_bytes(4, "little") + content + b"".join(map(compress, records)) + tail)


@pytest.mark.parametrize("packed", [True, False])
def test_round_trip_and_revisits(spark, tmp_path, packed):
    payloads = [b"", b"<p>caf\xc3\xa9</p>", b"\r\n\r\n inside", bytes(range(256)) * 9000, b"plain"]
    records = [made_record(i, p, http=i < 4) for i, p in enumerate(payloads)]
    records.append(made_record(10, b"", "revisit", ["WARC-Refers-To: <urn:r:1>", f"WARC-Payload-Digest: sha1:{sha(payloads[1])}"]))
    records.append(made_record(11, b"", "revisit", ["WARC-Refers-To: <urn:r:2>", f"WARC-Payload-Digest: sha1:{sha(payloads[1])}"]))
    records.append(made_record(12, b"", "revisit", ["WARC-Refers-To: <urn:r:99>"]))
    write(tmp_path / "a.warc.zst", records, packed)
    found = warc.read_archives(spark, str(tmp_path))
    rows = {r.record_id: r for r in found.collect()}
    assert [bytes(rows[f"<urn:r:{i}>"].payload) for i in range(5)] == payloads
    solved = {r.record_id: r for r in warc.resolve_revisits(found).collect()}
    assert len(solved) == len(records)
    assert all(solved[f"<urn:r:{i}>"].payload_digest == sha(p) and solved[f"<urn:r:{i}>"].payload_bytes == len(p) for i, p in enumerate(payloads))
    assert solved["<urn:r:10>"].payload_bytes == len(payloads[1]) and solved["<urn:r:10>"].problem is None
    assert solved["<urn:r:11>"].payload_bytes is None and "no response" in solved["<urn:r:11>"].problem
    assert "no response" in solved["<urn:r:12>"].problem


def test_bad_records_are_reported(spark, tmp_path):
    good = made_record(1, b"fine")
    bad = [made_record(2, b"x", length=500), made_record(3, b"x", extra=["WARC-Payload-Digest: sha1:AAAA"]), b"nonsense",
           good.replace(b"WARC-Date: 2024-01-01T00:00:00Z\r\n", b""), made_record(4, b"x", length="1x")]
    write(tmp_path / "a.warc.zst", [good, *bad, good])
    write(tmp_path / "b.warc.zst", [good], tail=zstandard.ZstdCompressor().compress(good)[:-9])
    (tmp_path / "c.warc.zst").write_bytes(b"")
    rows = warc.read_archives(spark, str(tmp_path)).collect()
    problems = [r.problem for r in sorted(rows, key=lambda r: (r.archive, r.offset)) if r.archive.endswith("a.warc.zst")]
    assert [p is None for p in problems] == [True, False, False, False, False, False, True]
    for said, part in zip(problems[1:], ["Content-Length", "digest", "no WARC header", "warc-date", "not a number"]):
        assert part in said
    assert sorted(r.problem is None for r in rows if r.archive.endswith("b.warc.zst")) == [False, True]
