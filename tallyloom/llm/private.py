"""Personal data by patterns and a skip-chain conditional random field.

Patterns find what is written out in full. The random field then labels every token with digits or an at
sign: neighbours in the text share potentials, and so do repeated or similar tokens anywhere in the
document, so a mention that no pattern takes gets the label of its other mentions. Loopy message passing
infers the labels of a whole batch of documents at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.texts import sliced

KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", *KINDS)
ROUNDS = 1000  # at most, where messages along a loop never settle
SETTLED = 1e-6  # change of a message that counts as none
SLICE_BYTES = 4 << 20

DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOTTED = re.compile(r"[0-9][0-9.]*")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
MARKED = re.compile(r"[0-9@]\S*")

Span = tuple[int, int, int]  # start, kind's place in KINDS, end


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """From every at sign the local part is read backwards, so long texts take linear time."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        done = match.end() if match else at + 1
        if match:
            yield start, 0, done
        at = text.find("@", done)


def patterned(text: str) -> list[Span]:
    """All spans that the patterns find, by start and kind."""
    found = list(emails(text))
    for run in DOTTED.finditer(text):
        if run[0].count(".") >= 3:
            found += [(run.start() + m.start(), 1, run.start() + m.end()) for m in ADDRESS.finditer(run[0])
                      if all(len(x.lstrip("0")) <= 3 and int(x[-3:]) <= 255 for x in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


def tokens(text: str) -> Iterator[tuple[int, int]]:
    """Tokens with a digit or an at sign, without the punctuation around them."""
    for m in MARKED.finditer(text):
        start, end = m.span()
        while start and not text[start - 1].isspace():
            start -= 1
        while start < end and not (text[start].isalnum() or text[start] == "+"):
            start += 1
        while end > start and not text[end - 1].isalnum():
            end -= 1
        if start < end:
            yield start, end


def shape(token: str) -> int:
    """What a token looks like: digits, letters, at sign, dots, a plus in front, hyphens."""
    digits = sum(c.isdigit() for c in token)
    size = int(np.searchsorted([1, 3, 5, 9, 12, 20], digits, side="right"))
    letters = any(c.isalpha() for c in token)
    return ((((size * 2 + letters) * 2 + ("@" in token)) * 3 + min(token.count("."), 2)) * 2 + (token[0] == "+")) * 2 + ("-" in token)


SHAPES = 7 * 2 * 2 * 3 * 2 * 2


def identity(token: str) -> str | None:
    """Equal for tokens that are likely the same thing: their last digits, or the name before an at sign."""
    if "@" in token:
        return token.partition("@")[0].lower() or None
    digits = "".join(c for c in token if c.isdigit())
    return digits[-7:] if len(digits) >= 7 else None


@dataclass
class Graph:
    """Tokens of many texts and the pairs that share potentials; kind 0 of an edge is next to, 1 is same as."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    shape: np.ndarray
    label: np.ndarray  # that patterns gave, or 0
    edges: np.ndarray  # from, to, kind


def graph(texts: list[str], found: list[list[Span]]) -> Graph:
    nodes, edges = [], []
    for i, text in enumerate(texts):
        last: dict[str, int] = {}
        spans, at, first = found[i], 0, len(nodes)
        reach = 0
        for start, end in tokens(text):
            while at < len(spans) and spans[at][2] <= start:
                at += 1
            label = next((k + 1 for s, k, e in spans[at:at + 4] if s < end and e > start), 0)
            if len(nodes) > first and start - reach <= 3 and text[reach:start].strip("() ") == "":
                edges.append((len(nodes) - 1, len(nodes), 0))
            name = identity(text[start:end])
            if name is not None:
                # Each mention is tied to the one before, so n mentions make n - 1 edges.
                if name in last:
                    edges.append((last[name], len(nodes), 1))
                last[name] = len(nodes)
            nodes.append((i, start, end, shape(text[start:end]), label))
            reach = end
    columns = np.array(nodes, np.int64).reshape(-1, 5).T
    return Graph(*columns, np.array(edges, np.int64).reshape(-1, 3))


@dataclass
class Field:
    """Potentials: of a label given a token's shape, and of two labels across either kind of edge."""

    unary: np.ndarray  # shapes x labels
    pair: np.ndarray  # edge kinds x labels x labels

    @classmethod
    def trained(cls, counts: list[tuple[int, int, int, int]]) -> Field:
        """Piecewise from counts (part, a, b, n): part 0 shapes and labels, parts 1 and 2 the labels along edges."""
        k = len(LABELS)
        unary, pair = np.full((SHAPES, k), 0.05), np.full((2, k, k), 0.5)
        unary[:, 0] = 1.0
        for part, a, b, n in counts:
            if part:
                pair[part - 1, a, b] += n / 2
                pair[part - 1, b, a] += n / 2
            else:
                unary[a, b] += n
        pair /= pair.sum((1, 2), keepdims=True)
        return cls(unary / unary.sum(1, keepdims=True), pair / (pair.sum(1, keepdims=True) * pair.sum(2, keepdims=True)))

    def infer(self, g: Graph) -> np.ndarray:
        """Each token's label probabilities once messages stop changing. Patterns' labels hold."""
        belief = self.unary[g.shape]
        known = g.label > 0
        belief[known] = np.where(np.arange(len(LABELS)) == g.label[known, None], 1.0, 1e-9)
        own = np.log(belief)
        if not len(g.edges):
            return belief
        a, b, kind = g.edges.T
        source, to = np.concatenate([a, b]), np.concatenate([b, a])
        potential, back = self.pair[np.concatenate([kind, kind])], np.roll(np.arange(2 * len(a)), len(a))
        message = np.zeros((len(source), len(LABELS)))
        for _ in range(ROUNDS):
            total = own.copy()
            np.add.at(total, to, message)
            out = total[source] - message[back]
            out = np.einsum("ei,eij->ej", np.exp(out - out.max(1, keepdims=True)), potential)
            before, message = message, 0.5 * message + 0.5 * np.log(out / out.sum(1, keepdims=True) + 1e-12)
            if np.abs(message - before).max() < SETTLED:
                break
        total = own.copy()
        np.add.at(total, to, message)
        total = np.exp(total - total.max(1, keepdims=True))
        return total / total.sum(1, keepdims=True)


def train(docs: DataFrame, texts: int = 20_000) -> Field:
    """Learn potentials from what the patterns label in about ``texts`` texts, drawn by a hash of the text."""
    total = docs.count()
    share = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int((1 << 20) * min(1.0, texts / max(total, 1)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", SLICE_BYTES):
            rows = [t or "" for t in batch.column("text").to_pylist()]
            g = graph(rows, [patterned(t) for t in rows])
            a, b, kind = g.edges.T
            parts = np.concatenate([np.stack([np.zeros_like(g.shape), g.shape, g.label], 1), np.stack([kind + 1, g.label[a], g.label[b]], 1)])
            found, n = np.unique(parts, axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays([*map(pa.array, found.T.copy()), pa.array(n)], ["part", "a", "b", "n"])

    counts = docs.where(share).select("text").mapInArrow(count, "part long, a long, b long, n long").groupBy("part", "a", "b").agg(F.sum("n"))
    return Field.trained([tuple(r) for r in counts.collect()])


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_private(docs: DataFrame, field: Field, least: float = 0.5) -> DataFrame:
    """Add the personal data in each text: ``patterned`` and ``inferred``, spans as kind:start:end, comma-joined.

    Starts and ends count code points, the end exclusive. Patterned spans come from the patterns; inferred
    ones are tokens beside them that the random field gives a kind with a probability of ``least`` or more.
    Both are in order of start, then email, ip, card, phone. Null and empty texts have none. Columns with
    these names are replaced, others pass unchanged. An empty table gives an empty result.
    """
    docs = docs.drop("patterned", "inferred")
    columns = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", SLICE_BYTES):
            texts = [t or "" for t in batch.column(batch.schema.get_field_index("text")).to_pylist()]
            base = [patterned(t) for t in texts]
            more: list[list[Span]] = [[] for _ in texts]
            g = graph(texts, base)
            if len(g.text):
                chance = shared.value.infer(g)
                best = chance.argmax(1)
                for i in np.flatnonzero((best > 0) & (chance.max(1) >= least) & (g.label == 0)).tolist():
                    more[g.text[i]].append((int(g.start[i]), int(best[i]) - 1, int(g.end[i])))
            added = [pa.array([written(x) for x in spans], pa.string()) for spans in (base, more)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "patterned", "inferred"])

    return docs.mapInArrow(search, f"{columns}, patterned string, inferred string")
