"""Find and redact credentials in document texts.

Three patterns find credentials by their form.  A fourth search finds random
looking strings: it slides a window over each candidate, keeps the window's
Shannon entropy up to date from character counts, and reports the candidate
when the entropy passes the bound of its character class.  An allow-list
suppresses well-known harmless strings among the latter.

Each document is scanned once, on its own, so nothing is shuffled.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator
from math import log2

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
KEYWORDS = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# Matches of [0-9a-f]+ are whole runs, so the least length can be part of the pattern.
HEX = re.compile(r"[0-9a-f]{16,}")
MIN_VALUE, MIN_ACCESS = 12, 18
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Least entropy, in bits per character of a window, for each character class.
# A window of 20 characters has at most log2(20) = 4.32 bits.
BOUNDS = ((re.compile(r"[0-9A-Fa-f]+"), 3.0), (re.compile(r"[A-Za-z0-9]+"), 3.7), (re.compile(r".+"), 3.8))
# Harmless strings that look random: documented sample keys, identifiers of
# the form 8-4-4-4-12, and alphabets written out.
ALLOWED = re.compile(
    r"EXAMPLE|^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$|abcdefghij|ABCDEFGHIJ|0123456789"
)

SCHEMA = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_entropy long"
Span = tuple[int, int, str]


def window_entropy(candidate: str, window: int = WINDOW) -> float:
    """The largest Shannon entropy of any ``window`` neighbouring characters.

    Moving the window changes two counts, so each step costs the same
    whatever the window's length.
    """
    size = min(window, len(candidate))
    if not size:
        return 0.0
    weight = [n * log2(n) if n else 0.0 for n in range(size + 2)]
    counts: dict[str, int] = {}
    total = 0.0
    least = None
    for at, new in enumerate(candidate):
        n = counts.get(new, 0)
        total += weight[n + 1] - weight[n]
        counts[new] = n + 1
        if at >= size:
            old = candidate[at - size]
            n = counts[old]
            total += weight[n - 1] - weight[n]
            counts[old] = n - 1
        if at >= size - 1 and (least is None or total < least):
            least = total
    return log2(size) - least / size


def looks_random(candidate: str) -> bool:
    """Whether a candidate mixes letters and digits and passes its class's entropy bound."""
    if candidate.isalpha() or not any(c.isdigit() for c in candidate) or not any(c.isalpha() for c in candidate):
        return False
    bound = next(least for form, least in BOUNDS if form.fullmatch(candidate))
    return window_entropy(candidate) >= bound


def base_spans(text: str) -> list[Span]:
    """Credentials found by form: (start, end, kind), by start and then kind."""
    spans: list[Span] = []
    low = text.lower()
    if any(word in low for word in KEYWORDS):
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return _ordered(spans)


def entropy_spans(text: str, known: list[Span]) -> list[Span]:
    """Random looking strings that the spans of ``known`` do not cover as a whole.

    A string with a harmless part is left out, unless ``known`` covers that
    part: an identifier or sample key may be joined to a secret.
    """
    found = [m.span() for m in CANDIDATE.finditer(text) if looks_random(m[0])]
    if not found:
        return []
    covered: list[list[int]] = []  # known spans, joined where they touch
    for start, end, _ in sorted(known):
        if covered and start <= covered[-1][1]:
            covered[-1][1] = max(covered[-1][1], end)
        else:
            covered.append([start, end])

    def is_known(start: int, end: int) -> bool:
        at = bisect_right(covered, start, key=lambda c: c[0]) - 1
        return at >= 0 and end <= covered[at][1]

    return [
        (start, end, "entropy")
        for start, end in found
        if not is_known(start, end)
        and all(is_known(start + m.start(), start + m.end()) for m in ALLOWED.finditer(text[start:end]))
    ]


def _ordered(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def redacted(text: str | None) -> str | None:
    """The text with every credential replaced by ``[SECRET]``; NULL stays NULL."""
    if not text:
        return text
    base = base_spans(text)
    spans = _ordered(base + entropy_spans(text, base))
    if not spans:
        return text
    out, done = [], 0
    for start, end, _ in spans:
        if start >= done:
            out += [text[done:start], "[SECRET]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document with the credentials in its whole text.

    Returns doc_id, the number of matches per pattern (n_assign, n_access,
    n_hex), ``base_sha256`` over their spans, ``spans`` with all spans
    including those found by entropy, and n_entropy.  Spans are written
    ``kind:start:end`` in code points, end exclusive, joined by commas.  A
    NULL or empty text has no spans.  Repeated rows give repeated results;
    other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch["text"]:
                text = value.as_py() or ""
                base = base_spans(text)
                more = entropy_spans(text, base)
                kinds = [kind for _, _, kind in base]
                digest = hashlib.sha256(_written(base).encode()).hexdigest()
                rows.append((*map(kinds.count, KINDS[:3]), digest, _written(_ordered(base + more)), len(more)))
            columns = [list(c) for c in zip(*rows, strict=True)] or [[]] * 6
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_entropy"]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns, types)], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, SCHEMA)


def redact_column(docs: DataFrame, column: str = "text") -> DataFrame:
    """The same table with the credentials in one text column redacted."""

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        return texts.map(redacted, na_action="ignore")

    return docs.withColumn(column, redact(F.col(f"`{column}`")))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in all documents."""
    return find_secrets(spark.read.parquet(f"{root}/documents.parquet"))
