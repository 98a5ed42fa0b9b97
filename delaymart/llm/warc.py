"""Read Zstandard-compressed WARC archives (``.warc.zst``).

Such an archive starts with a skippable frame that holds a compression
dictionary, plain or itself compressed; each following frame is one record.
The reader checks every record's headers and lengths and its payload digest.
A revisit record repeats an earlier payload without storing it;
``resolve_revisits`` looks up what it refers to.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaymart.llm.frequent_keys import look_up

DICTIONARY_FRAME = (0x184D2A5D).to_bytes(4, "little")
ZSTD_FRAME = (0xFD2FB528).to_bytes(4, "little")
# The format requires these headers in every record.
REQUIRED = ("warc-record-id", "content-length", "warc-date", "warc-type")
CHUNK = 1 << 15

SCHEMA = (
    "archive string, offset long, record_id string, record_type string, target_uri string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary, problem string"
)
_ARROW = pa.schema([
    ("archive", pa.string()), ("offset", pa.int64()), ("record_id", pa.string()), ("record_type", pa.string()),
    ("target_uri", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("payload", pa.binary()), ("problem", pa.string()),
])


class BadRecord(ValueError):
    """What is wrong with a record, in words for the ``problem`` column."""


def digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC headers write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def load_dictionary(archive: memoryview) -> tuple[zstandard.ZstdCompressionDict | None, int]:
    """The dictionary in the leading skippable frame, and where the records start."""
    if bytes(archive[:4]) != DICTIONARY_FRAME:
        return None, 0
    end = 8 + int.from_bytes(archive[4:8], "little")
    content = bytes(archive[8:end])
    if len(content) != end - 8:
        raise BadRecord("the dictionary frame is cut off")
    if content[:4] == ZSTD_FRAME:
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    return zstandard.ZstdCompressionDict(content), end


def frames(archive: memoryview) -> Iterator[tuple[int, bytes]]:
    """Every record frame's offset and content."""
    dictionary, at = load_dictionary(archive)
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    while at < len(archive):
        start, parts, frame = at, [], decompressor.decompressobj()
        while not frame.eof:
            chunk = archive[at : at + CHUNK]
            if not len(chunk):
                raise BadRecord(f"the frame at byte {start} is cut off")
            parts.append(frame.decompress(chunk))
            at += len(chunk)
        at -= len(frame.unused_data)
        yield start, b"".join(parts)


def parse_record(record: bytes) -> dict:
    """Check one record and return its fields."""
    head, separator, rest = record.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    if not separator or not lines[0].startswith("WARC/1."):
        raise BadRecord("no WARC header")
    headers = {}
    for line in lines[1:]:
        name, colon, value = line.partition(":")
        if not colon:
            raise BadRecord(f"header line without a colon: {line[:80]}")
        headers[name.strip().lower()] = value.strip()
    missing = [name for name in REQUIRED if name not in headers]
    if missing:
        raise BadRecord(f"missing headers: {', '.join(missing)}")
    if not headers["content-length"].isdecimal():
        raise BadRecord("Content-Length is not a number")
    length = int(headers["content-length"])
    block = rest[:length]
    if len(block) != length or rest[length:] != b"\r\n\r\n":
        raise BadRecord(f"Content-Length is {length}, but {max(0, len(rest) - 4)} bytes follow")
    payload = block
    if headers.get("content-type", "").startswith("application/http"):
        payload = block.partition(b"\r\n\r\n")[2]
    kind, said = headers["warc-type"], headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if kind == "revisit":
        found, size, payload = said, None, None
    else:
        found, size = digest(payload), len(payload)
        if said and said != found:
            raise BadRecord(f"payload digest is {found}, not {said}")
    return {
        "record_id": headers["warc-record-id"], "record_type": kind, "target_uri": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"), "payload_bytes": size, "payload_digest": found, "payload": payload,
    }


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives under ``path``, one row each.

    ``problem`` is NULL for a valid record and says otherwise what is wrong;
    the record's other fields are then NULL.  Reading goes on after a bad
    record, but not after a damaged frame, since nothing marks where the next
    one starts.  An empty archive has no rows.  A file is read by one task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"], strict=True):
                rows, size = [], 0
                for row in _rows(name.as_py(), memoryview(content.as_buffer())):
                    size += len(row.get("payload") or b"")
                    if not with_payload:
                        row["payload"] = None
                    rows.append(row)
                    if size > 1 << 24 or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, _ARROW)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, _ARROW)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, SCHEMA)


def _rows(name: str, content: memoryview) -> Iterator[dict]:
    offset = 0
    try:
        for offset, record in frames(content):
            try:
                fields = parse_record(record)
            except BadRecord as e:
                fields = {"problem": str(e)}
            yield {"archive": name, "offset": offset, **fields}
    except (BadRecord, zstandard.ZstdError) as e:
        yield {"archive": name, "offset": offset, "problem": f"damaged after this record: {e}"}


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give every revisit record the size of the payload that it refers to.

    A revisit whose response is missing, or has another digest, keeps a NULL
    size and says so in ``problem``.  Other records pass unchanged.  The
    ``payload`` column is dropped.  ``records`` is read more than once, so store
    it first if reading it is costly.
    """
    valid = F.col("problem").isNull()
    records = records.drop("payload")
    responses = records.where(valid & (F.col("record_type") != "revisit")).select(
        F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("size"), F.col("payload_digest").alias("digest")
    )
    revisits = records.where(valid & (F.col("record_type") == "revisit")).withColumn("refers_to", F.coalesce("refers_to", F.lit("")))
    revisits = look_up(revisits, responses.dropDuplicates(["refers_to"]), "refers_to").withColumn("refers_to", F.nullif("refers_to", F.lit("")))
    same = F.col("digest") == F.col("payload_digest")
    resolved = revisits.withColumn("payload_bytes", F.when(same, F.col("size"))).withColumn(
        "problem", F.when(~F.coalesce(same, F.lit(False)), F.lit("refers to no response with this payload"))
    )
    return records.where(~valid | (F.col("record_type") != "revisit")).unionByName(resolved.select(*records.columns))
