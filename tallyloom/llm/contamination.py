"""Benchmark decontamination with an FM-index per training shard.

A task packs its documents into shards and builds each shard's index over words: the suffix array's
last column in a wavelet matrix, and every 16th text position's suffix sampled. All benchmark windows are
searched backwards at once; occurrences are located by walking to the next sampled position, and the
words they cover merge into spans. Benchmark windows travel in broadcasts of bounded size, each
searched in turn, so a benchmark of any size works.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyloom.llm.texts import sliced

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")  # of lower-cased ASCII
WINDOW = 13
SAMPLE = 16
SHARD_BYTES = 5 << 20
WINDOWS_PER_BROADCAST = 400_000


def words(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode().lower())


class Bits:
    """A bit vector with the number of ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little").view(np.uint64)
        self.words = packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])

    def rank(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & low)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Order of all suffixes; only those that still tie are sorted again, by twice the length each time.

    The first sort packs three word ids into a key, or two where ids take more than 21 bits (31 at most).
    """
    n = len(text)
    padded = np.concatenate([text, [0, 0]]).astype(np.int64)
    known = 3 if padded.max() < 1 << 21 else 2
    if known == 3:
        key = (padded[:-2] << 42) | (padded[1:-1] << 21) | padded[2:]
    else:
        key = (padded[:-2] << 31) | padded[1:-1]
    order = np.argsort(key, kind="stable")
    rank = np.zeros(n + 1, np.int64)  # ranks count from 1; 0 is past the end
    sorted_ = key[order]
    new = np.concatenate([[True], sorted_[1:] != sorted_[:-1]])
    heads = np.flatnonzero(new)
    rank[order] = np.repeat(heads, np.diff(np.append(heads, n))) + 1
    places = np.flatnonzero(~(new & np.append(new[1:], True)))
    while len(places):
        suffixes = order[places]
        first, second = rank[suffixes], rank[np.minimum(suffixes + known, n)]
        by = np.lexsort((second, first))
        suffixes, first, second = suffixes[by], first[by], second[by]
        order[places] = suffixes
        new = np.concatenate([[True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])])
        heads = np.flatnonzero(new)
        rank[suffixes] = np.repeat(places[heads], np.diff(np.append(heads, len(places)))) + 1
        places = places[~(new & np.append(new[1:], True))]
        known *= 2
    return order


class FmIndex:
    """Of texts given as lists of words; no match crosses two texts."""

    def __init__(self, texts: list[list[bytes]]):
        ids: dict[bytes, int] = defaultdict()
        ids.default_factory = lambda: len(ids) + len(texts) + 1
        self.starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        joined = np.zeros(self.starts[-1], np.int64)
        for i, text in enumerate(texts):
            joined[self.starts[i]:self.starts[i + 1] - 1] = list(map(ids.__getitem__, text))
            joined[self.starts[i + 1] - 1] = i + 1  # each text ends with a sign of its own
        ids.default_factory = None
        self.ids = ids
        order = suffix_array(joined)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(joined, minlength=len(ids) + len(texts) + 1))])
        sampled = order % SAMPLE == 0
        self.sampled, self.samples = Bits(sampled), order[sampled]
        column = joined[order - 1]
        self.levels = []
        for shift in range(int(column.max()).bit_length() - 1, -1, -1):
            bit = column >> shift & 1 == 1
            self.levels.append((shift, Bits(bit), int(len(bit) - bit.sum())))
            column = np.concatenate([column[~bit], column[bit]])

    def _rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Times that ``symbol`` stands before row ``at`` of the last column."""
        start = np.zeros_like(at)
        for shift, bits, zeros in self.levels:
            one = symbol >> shift & 1 == 1
            a, b = bits.rank(start), bits.rank(at)
            start, at = np.where(one, zeros + a, start - a), np.where(one, zeros + b, at - b)
        return at - start

    def _back(self, row: np.ndarray) -> np.ndarray:
        """The rows of the suffixes that start one word earlier."""
        at, start, symbol = row, np.zeros_like(row), np.zeros_like(row)
        for shift, bits, zeros in self.levels:
            one = bits.get(at)
            a, b = bits.rank(start), bits.rank(at)
            start, at = np.where(one, zeros + a, start - a), np.where(one, zeros + b, at - b)
            symbol |= one.astype(np.int64) << shift
        return self.smaller[symbol] + at - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end rows per phrase, a row of word ids filled up with 0 on the left; -1 is an unknown word."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.starts[-1])
        high[(phrases < 0).any(1)] = 0
        for column in phrases.T[::-1]:
            live = np.flatnonzero((low < high) & (column > 0))
            symbol = column[live]
            low[live], high[live] = (self.smaller[symbol] + self._rank(symbol, x[live]) for x in (low, high))
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows."""
        found, steps, open_ = np.zeros_like(rows), 0, np.arange(len(rows))
        while len(open_):
            done = self.sampled.get(rows)
            found[open_[done]] = self.samples[self.sampled.rank(rows[done])] + steps
            rows, open_, steps = self._back(rows[~done]), open_[~done], steps + 1
        return found


def merged(starts: np.ndarray, ends: np.ndarray) -> list[list[int]]:
    """Overlapping or touching spans as one."""
    out: list[list[int]] = []
    for start, end in sorted(zip(starts.tolist(), ends.tolist(), strict=True)):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def item_windows(benchmark: DataFrame, window: int) -> Iterator[tuple[list[list[bytes]], list[str | None]]]:
    """Distinct windows and their items' ids, in blocks of bounded size."""
    found, names = [], []
    for row in benchmark.select("item_id", "text").toLocalIterator():
        item = words(row.text)
        for i in range(max(len(item) - window, 0) + 1 if item else 0):
            found.append(item[i:i + window])
            names.append(None if row.item_id is None else str(row.item_id))
        if len(found) >= WINDOWS_PER_BROADCAST:
            yield found, names
            found, names = [], []
    if found:
        yield found, names


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add to every row of ``docs`` what of its text stands in ``benchmark`` (item_id, text).

    Words are lower-cased runs of ASCII letters, digits and characters beyond ASCII. An item counts as
    occurring when any ``window`` consecutive words of it, or all of them if it has fewer, stand in the
    text. Adds n_words, ``hits`` (merged spans of covered words, end exclusive) and ``items`` (ids of
    occurring items as text, sorted). Null and wordless texts have no words and no hits; wordless items
    occur nowhere; an item without id covers words but isn't listed. Columns with these names are
    replaced, others pass unchanged. Empty tables work on either side.
    """
    docs = docs.drop("n_words", "hits", "items")
    columns = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    schema = f"{columns}, n_words long, hits array<array<int>>, items array<string>"
    blocks = [docs.sparkSession.sparkContext.broadcast(b) for b in item_windows(benchmark, window)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", SHARD_BYTES):
            texts = [words(t) for t in batch.column(batch.schema.get_field_index("text")).to_pylist()]
            index = FmIndex(texts)
            hits = [[] for _ in texts]
            items = [set() for _ in texts]
            for block in blocks:
                search_block(index, *block.value, hits, items)
            merged_hits = [merged(*np.concatenate(h, 1)) if h else [] for h in hits]
            added = [pa.array([len(t) for t in texts], pa.int64()), pa.array(merged_hits, pa.list_(pa.list_(pa.int32()))),
                     pa.array([sorted(x) for x in items], pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "n_words", "hits", "items"])

    return docs.mapInArrow(search, schema)


def search_block(index: FmIndex, windows: list[list[bytes]], names: list[str | None], hits: list[list], items: list[set]) -> None:
    width = max(map(len, windows))
    phrases = np.zeros((len(windows), width), np.int64)
    for i, phrase in enumerate(windows):
        phrases[i, width - len(phrase):] = [index.ids.get(w, -1) for w in phrase]
    low, high = index.search(phrases)
    times = high - low
    which = np.repeat(np.arange(len(windows)), times)
    if not len(which):
        return
    rows = np.arange(len(which)) + np.repeat(low - np.cumsum(times) + times, times)
    at = index.locate(rows)
    text = np.searchsorted(index.starts, at, side="right") - 1
    order = np.argsort(text, kind="stable")
    text, which, start = text[order], which[order], (at - index.starts[text])[order]
    end = start + np.array([len(w) for w in windows])[which]
    for part in np.split(np.arange(len(text)), np.flatnonzero(np.diff(text)) + 1):
        hits[text[part[0]]].append(np.stack([start[part], end[part]]))
        items[text[part[0]]].update(names[i] for i in np.unique(which[part]) if names[i] is not None)
