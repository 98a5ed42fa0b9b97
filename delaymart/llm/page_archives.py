"""Store web pages as WARC archives that hold every distinct payload once.

Of the pages with the same payload, the one with the smallest id is stored in
full, and the others refer to it.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaymart.llm import warc
from delaymart.llm.frequent_keys import look_up
from delaymart.workspace import run_folder, store

ARCHIVE_BYTES = 64 << 20
SAMPLES, DICTIONARY_BYTES = 200, 32 << 10


def record(page_id: int, url: str | None, html: bytes | None, digest: str, first: int) -> bytes:
    """A response with the page, or a revisit of the page ``first`` that has the same payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    revisit = page_id != first
    block = http if revisit else http + (html or b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        "WARC-Date: 2024-01-01T00:00:00Z",
        f"WARC-Target-URI: {' '.join((url or 'about:blank').split())}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{first}>",
        ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> int:
    """Write all pages below ``folder``; returns the number of archives.

    A NULL html is an empty payload.  Pages without a page_id are left out, as
    nothing could refer to them; repeated rows give repeated records.  Which page
    is stored in full is found from ids and digests alone, so the copies of a very
    frequent page never meet in one task.
    """
    html = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    rows = pages.where("page_id is not null").select("page_id", "url", html.alias("html"), F.sha1(html).alias("sha1"))
    digests = store(rows.select("page_id", "sha1").distinct(), f"{folder}-digests")
    firsts = digests.groupBy("sha1").agg(F.min("page_id").alias("first"))
    placed = rows.join(look_up(digests, firsts, "sha1"), ["page_id", "sha1"]).select(
        "page_id", "url", F.when(F.col("page_id") == F.col("first"), F.col("html")).alias("html"), F.unhex("sha1").alias("sha1"), "first"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder if "://" in folder else f"file://{folder}")
        files.create_dir(root, recursive=True)
        task = TaskContext.get()

        def records() -> Iterator[bytes]:
            for batch in batches:
                for row in batch.to_pylist():
                    yield record(row["page_id"], row["url"], row["html"], base64.b32encode(row["sha1"]).decode(), row["first"])

        names, left = [], records()
        while head := [r for _, r in zip(range(SAMPLES), left)]:
            try:
                dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, head)
            except zstandard.ZstdError:  # too few or too small records
                dictionary = zstandard.ZstdCompressionDict(b"".join(head)[:DICTIONARY_BYTES], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            compress = zstandard.ZstdCompressor(dict_data=dictionary).compress
            content = zstandard.ZstdCompressor().compress(dictionary.as_bytes())
            # A repeated attempt writes the same name again, and only whole files get it.
            name = f"{root}/pages-{task.partitionId():05d}-{len(names):03d}.warc.zst"
            draft = f"{root}/_{task.taskAttemptId()}-{len(names)}"
            with files.open_output_stream(draft) as out:
                size = out.write(warc.DICTIONARY_FRAME + len(content).to_bytes(4, "little") + content)
                for r in head:
                    size += out.write(compress(r))
                while size < ARCHIVE_BYTES and (r := next(left, None)) is not None:
                    size += out.write(compress(r))
            files.move(draft, name)
            names.append(name)
        yield pa.RecordBatch.from_pydict({"name": pa.array(names, pa.string())})

    return placed.mapInArrow(run, "name string").count()


def page_captures(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to WARC archives, read them back, and return each page's capture.

    ``problem`` is NULL unless a record could not be read.
    """
    folder = run_folder(spark, "page-archives")
    pages = spark.read.parquet(f"{root}/pages.parquet")
    if not write_archives(pages, folder):
        records = spark.createDataFrame([], warc.SCHEMA)
    else:
        records = store(warc.read_archives(spark, f"{folder}/*.warc.zst", with_payload=False), f"{folder}-records")
    page = lambda c: F.regexp_extract(c, r"(-?\d+)>$", 1).cast("long")
    return warc.resolve_revisits(records).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "problem",
    )
