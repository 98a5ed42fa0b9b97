"""Extract a page's main text with a conditional random field over its text blocks.

A page is cut into the leaf blocks of its DOM: texts between the borders of
block elements.  A linear-chain conditional random field labels the blocks as
main text or not, from the tags and class names of their ancestors and from
the form of the text, and Viterbi decoding picks the best labels for the page
as a whole.  The model is trained in NumPy on labelled sample pages.

Each page is handled on its own, so nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaymart.llm.sample_pages import labelled_pages

TRAINING_PAGES = 600
SCHEMA = "page_id long, url string, text string, n_chars long"

# Elements whose content is never text of the page.
HIDDEN = "script|style|noscript|template|textarea|select|svg|iframe|object|title|canvas|audio|video"
# Elements that end a block.  All others, unknown ones included, stand within a line of text.
BLOCK = frozenset(
    "address article aside blockquote body caption center col colgroup dd details dialog dir div dl dt embed fieldset figcaption "
    "figure footer form frame frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li link main menu meta nav ol optgroup "
    "option p pre search section summary table tbody td tfoot th thead tr ul".split()
)
# Elements without content, and those that a new one of the same name ends.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ENDS_ITSELF = frozenset("p li dt dd tr td th option h1 h2 h3 h4 h5 h6".split())
SECTIONS = frozenset("article aside dialog footer form header main nav section".split())
# An svg element may close itself; the other hidden ones always run up to their end tag.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:[^>"']++|"[^"]*"|'[^']*')*+(?<=/)>"""
    rf"""|<(?P<hidden>{HIDDEN})(?=[\s/>])[^>]*>.*?(?:</(?P=hidden)\s*>|\Z)"""
    r"""|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>"']++|"[^"]*"|'[^']*')*+|[^>]*)>|<[!?/][^>]*>""",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_PART = re.compile(r"[a-z]+")


def blocks(html: str | None) -> list[tuple[str, float, str]]:
    """A page's text blocks: (text, share of it in links, ancestors).

    Character references are decoded and white space becomes single spaces.
    ``ancestors`` lists the open block elements with their class and id words.
    """
    html = html or ""
    out: list[tuple[str, float, str]] = []
    stack: list[tuple[str, str]] = []  # name, and the ancestors up to and including it
    parts: list[str] = []
    linked, links, at = 0, 0, 0

    def end_block() -> None:
        nonlocal linked
        if parts:
            raw = "".join(parts)
            text = " ".join((unescape(raw) if "&" in raw else raw).split())
            if text:
                out.append((text, min(1.0, linked / len(text)), stack[-1][1] if stack else ""))
            parts.clear()
        linked = 0

    for token in _TOKEN.finditer(html):
        start = token.start()
        if start > at:
            parts.append(html[at:start])
            if links:
                linked += start - at
        at = token.end()
        name = token["name"]
        if not name:
            continue
        name = name.lower()
        if name not in BLOCK:
            if name == "a":
                links = 0 if token["close"] else 1
            elif name == "br":
                parts.append(" ")
            continue
        end_block()
        links = 0
        if token["close"]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == name:
                    del stack[i:]
                    break
        elif name not in EMPTY:
            if stack and (stack[-1][0] == "p" or stack[-1][0] == name and name in ENDS_ITSELF):
                stack.pop()
            words = ""
            if token["rest"]:
                named = " ".join(a or b or c for a, b, c in _NAMES.findall(token["rest"]))
                words = "".join(f" .{w}" for w in sorted(set(_PART.findall(named.lower()))))
            stack.append((name, f"{stack[-1][1] if stack else ''} {name}{words}"))
    parts.append(html[at:])
    end_block()
    return out


def ancestor_features(ancestors: str) -> set[str]:
    """Every ancestor tag and class word, the nearest tag, and what the nearest region is.

    A region is a section element or an element with class words.
    """
    found = ancestors.split()
    tags = [i for i, x in enumerate(found) if x[0] != "."]
    ends = [*tags[1:], len(found)][: len(tags)]
    own = {f"in:{found[tags[-1]]}"} if tags else {"in:"}
    for start, end in zip(reversed(tags), reversed(ends), strict=True):
        if end - start > 1 or found[start] in SECTIONS:
            own |= {f"region:{x}" for x in found[start + 1 : end]} or {f"region:{found[start]}"}
            break
    return {*found, *own}


def text_features(text: str, linked: float) -> list[str]:
    """The form of a block's text."""
    length = min(5, len(text).bit_length() // 2)
    return [
        f"form:{length}:{round(linked * 2)}", f"linked:{round(linked * 4)}",
        f"end:{text[-1] if text[-1] in '.!?:,;' else 'a'}", f"sign:{text[0] in '©|»«•·'}",
    ]


class Chain:
    """The random field: a weight for each feature of a main block, and for each pair of neighbouring labels."""

    def __init__(self, weights: dict[str, float], moves: np.ndarray):
        self.weights = weights
        self.moves = moves.tolist()
        self.known: dict[str, float] = {}

    def scores(self, page: list[tuple[str, float, str]]) -> list[float]:
        weigh = self.weights.get
        out = []
        for text, linked, ancestors in page:
            score = self.known.get(ancestors)
            if score is None:
                if len(self.known) > 50_000:
                    self.known.clear()
                score = self.known[ancestors] = sum(weigh(f, 0.0) for f in ancestor_features(ancestors))
            out.append(score + sum([weigh(f, 0.0) for f in text_features(text, linked)]))
        return out

    def labels(self, page: list[tuple[str, float, str]]) -> list[bool]:
        """Viterbi decoding: the most likely labels of all blocks together."""
        (oo, om), (mo, mm) = self.moves
        other, main, back = 0.0, 0.0, []
        for i, score in enumerate(self.scores(page)):
            if i:
                from_main = main + mo > other + oo, main + mm > other + om
                other, main = max(main + mo, other + oo), max(main + mm, other + om) + score
                back.append(from_main)
            else:
                main = score
        if not page:
            return []
        out = [main > other]
        for from_main in reversed(back):
            out.append(from_main[out[-1]])
        return out[::-1]

    def text(self, html: str | None) -> str:
        """The main text of a page, one line per block."""
        page = blocks(html)
        return "\n".join(b[0] for b, keep in zip(page, self.labels(page), strict=True) if keep)


def train(pages: list[tuple[str, list[str]]], steps: int = 150, decay: float = 1e-4) -> Chain:
    """Fit the field to pages given as (html, texts of the main blocks) by gradient ascent on the likelihood."""
    numbers: dict[str, int] = {}
    features, wanted = [], []
    for html, main in pages:
        page, main = blocks(html), set(main)
        features.append([
            [numbers.setdefault(f, len(numbers)) for f in [*sorted(ancestor_features(b[2])), *text_features(b[0], b[1])]]
            for b in page
        ])
        wanted.append([b[0] in main for b in page])
    longest = max(map(len, features))
    inside = np.array([[i < len(p) for i in range(longest)] for p in features])
    labels = np.array([[i < len(p) and p[i] for i in range(longest)] for p in wanted])
    row = np.array([n * longest + i for n, p in enumerate(features) for i, b in enumerate(p) for _ in b])
    column = np.array([f for p in features for b in p for f in b])
    weights, moves = np.zeros(len(numbers)), np.zeros((2, 2))
    pairs = inside[:, 1:]
    seen_moves = np.zeros((2, 2))
    np.add.at(seen_moves, (labels[:, :-1][pairs].astype(int), labels[:, 1:][pairs].astype(int)), 1)
    speed, pace = [np.zeros_like(weights), np.zeros_like(moves)], [np.zeros_like(weights), np.zeros_like(moves)]
    for step in range(1, steps + 1):
        score = np.zeros((*labels.shape, 2))
        score[:, :, 1] = np.bincount(row, weights[column], labels.size).reshape(labels.shape)
        # Forward and backward sums; places after a page's end pass everything on.
        forward, backward = [score[:, 0]], [np.zeros_like(score[:, 0])]
        for i in range(1, longest):
            step_in = np.logaddexp.reduce(forward[-1][:, :, None] + moves, axis=1) + score[:, i]
            forward.append(np.where(inside[:, i, None], step_in, forward[-1]))
        for i in range(longest - 1, 0, -1):
            step_out = np.logaddexp.reduce(moves + (score[:, i] + backward[-1])[:, None, :], axis=2)
            backward.append(np.where(inside[:, i, None], step_out, backward[-1]))
        forward, backward = np.stack(forward, 1), np.stack(backward[::-1], 1)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)
        chance = np.exp(forward[:, :, 1] + backward[:, :, 1] - total[:, None])
        both = np.exp(forward[:, :-1, :, None] + moves + (score + backward)[:, 1:, None, :] - total[:, None, None, None])
        slopes = (
            np.bincount(column, ((labels - chance) * inside).ravel()[row], len(weights)) / len(pages) - decay * weights,
            (seen_moves - (both * pairs[:, :, None, None]).sum(axis=(0, 1))) / len(pages) - decay * moves,
        )
        for value, slope, v, p in zip((weights, moves), slopes, speed, pace, strict=True):
            v += 0.1 * (slope - v)
            p += 0.01 * (slope**2 - p)
            value += 0.1 * (v / (1 - 0.9**step)) / (np.sqrt(p / (1 - 0.99**step)) + 1e-6)
    return Chain(dict(zip(numbers, weights.tolist(), strict=True)), moves)


def extract_main_text(pages: DataFrame, model: Chain) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars.

    Blocks are joined in page order by line breaks.  A NULL or empty page, or
    one without main text, gives an empty text.  Repeated rows give repeated
    results; other columns are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [shared.value.text(h.as_py()) for h in batch["html"]]
            columns = [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    return pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")
    ).mapInArrow(run, SCHEMA)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main texts of all pages."""
    return extract_main_text(spark.read.parquet(f"{root}/pages.parquet"), train(labelled_pages(TRAINING_PAGES)))
