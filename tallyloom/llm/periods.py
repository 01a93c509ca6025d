"""Runs of words that repeat with a period, such as stuck generators and copied table rows leave behind.

A run of period q matches itself q words later over a stretch of known least length. So grams of that
length are numbered per document, and each pair of equal grams at a fitting lag seeds an extension along
its diagonal. Lags double from class to class, and the grams with them. A table of the furthest word
covered per lag keeps later seeds on a diagonal from extending it again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyloom.llm.texts import SPACES, sliced, word_numbers

SLICE_BYTES = 8 << 20
RUNS = "array<struct<start: long, length: long, period: long>>"


def _ranks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One number for each pair of numbers, and -1 where the pair stands only once or holds a -1."""
    ranks = np.full(len(first), -1)
    some = np.flatnonzero((first >= 0) & (second >= 0))
    if len(some):
        _, inverse, n = np.unique(first[some] * (int(second.max()) + 1) + second[some], return_inverse=True, return_counts=True)
        ranks[some] = np.where(n[inverse] > 1, inverse, -1)
    return ranks


def _longer(ranks: np.ndarray, by: int) -> np.ndarray:
    """Numbers of the grams that are ``by`` words longer, at most twice as long."""
    after = np.full(len(ranks), -1)
    after[:len(ranks) - by] = ranks[by:]
    return _ranks(ranks, after)


def seeds(ranks: np.ndarray, size: int, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(lag, position) of equal grams of ``size`` words, ``least`` to ``most`` words apart, by lag and position.

    Grams that overlap themselves by half or more lie in a run of a short period, their chain. Pairs
    within a chain add nothing to that run, and a run across two chains starts where one of them does.
    So only a chain's head meets the others, which keeps the pairs linear in the words.
    """
    at = np.flatnonzero(ranks >= 0)
    at = at[np.argsort(ranks[at], kind="stable")]
    if not len(at):
        return at, at
    gram = ranks[at]
    chained = np.concatenate([[False], (gram[1:] == gram[:-1]) & (np.diff(at) <= size // 2)])
    chain = np.cumsum(~chained)
    heads = np.flatnonzero(~chained)
    # Gram and position in one number, in order.
    width = len(ranks) + 2 * most + 1
    key = gram * width + at + most
    lags, starts = [], []
    for side in (-1, 1):
        near, far = key[heads] + side * least, key[heads] + side * most
        low = np.searchsorted(key, np.minimum(near, far), side="left")
        n = np.searchsorted(key, np.maximum(near, far), side="right") - low
        head = np.repeat(heads, n)
        other = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
        apart = chain[head] != chain[other]
        a, b = at[head[apart]], at[other[apart]]
        lags.append(np.abs(a - b))
        starts.append(np.minimum(a, b))
    # A chain of its own is a run of the lag between its first two grams.
    first = np.flatnonzero(chained[1:] & ~chained[:-1])
    lag = at[first + 1] - at[first]
    lags.append(lag[lag >= least])
    starts.append(at[first][lag >= least])
    lag, start = np.concatenate(lags), np.concatenate(starts)
    order = np.lexsort([start, lag])
    lag, start = lag[order], start[order]
    # Seeds right behind another one on their diagonal are covered by it.
    new = np.concatenate([[True], (np.diff(lag) != 0) | (np.diff(start) > 1)]) if len(lag) else np.zeros(0, bool)
    return lag[new], start[new]


def _matching(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading numbers agree, looked at in growing blocks."""
    done, block, most = 0, 32, min(len(left), len(right))
    while done < most:
        differ = left[done:done + block][:most - done] != right[done:done + block][:most - done]
        if differ.any():
            return done + int(differ.argmax())
        done += len(differ)
        block *= 4
    return most


def find_runs(words: np.ndarray, least_length: int = 12) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of ``least_length`` words and two periods at least, by start and period.

    A run has no shorter period, and neither neighbouring word continues it.
    """
    size = max(least_length // 2, 1)
    ranks, n = _ranks(words, np.zeros_like(words)), 1
    while n < size:
        by = min(n, size - n)
        ranks, n = _longer(ranks, by), n + by
    found: dict[tuple[int, int], int] = {}
    least = 1
    while (ranks >= 0).any():
        covered: dict[int, int] = {}
        lags, starts = seeds(ranks, size, least, 2 * size - 1)
        # A run's first seed also matches at the end of the least stretch that a run needs.
        last = starts + np.maximum(least_length - lags, lags) - size
        fits = last + lags < len(words)
        lags, starts, last = lags[fits], starts[fits], last[fits]
        fits = (ranks[last] >= 0) & (ranks[last] == ranks[last + lags])
        for lag, start in zip(lags[fits].tolist(), starts[fits].tolist(), strict=True):
            if start < covered.get(lag, 0):
                continue
            end = start + lag + _matching(words[start:], words[start + lag:])
            start -= _matching(words[:start][::-1], words[:start + lag][::-1])
            covered[lag] = end - lag
            if end - start >= max(least_length, 2 * lag):
                found.setdefault((start, end), lag)  # shorter lags come first
        ranks, least, size = _longer(ranks, size), 2 * size, 2 * size
    return sorted((start, end - start, lag) for (start, end), lag in found.items())


def periodic_runs(docs: DataFrame, least_length: int = 12) -> DataFrame:
    """Every row's runs of repeating words, and its text with each run cut down to its first period.

    Takes (doc_id, text) and returns, for each row: doc_id, runs (start, length and period in words, by start
    and period) and collapsed (the words that stay, one space between). Words are what white space parts.
    Null and empty texts have no runs and collapse to an empty text; repeated rows each get their own result;
    other columns are left out. A text is searched as a whole, in time that grows little faster than its words.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", SLICE_BYTES):
            words, numbers, starts = word_numbers(batch.column("text"), SPACES)
            text = np.repeat(np.arange(batch.num_rows), np.diff(starts))
            # The same word in two texts gets two numbers, so that no run crosses them.
            found = find_runs(text * (int(numbers.max(initial=0)) + 1) + numbers, least_length)
            dropped = np.zeros(len(words) + 1, np.int64)
            for start, length, period in found:
                dropped[start + period] += 1
                dropped[start + length] -= 1
            stays = np.cumsum(dropped[:-1]) == 0
            ends = np.concatenate([[0], np.cumsum(stays)])[starts]
            kept = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.filter(pa.array(stays)))
            rows = np.array(found, np.int64).reshape(-1, 3)
            owner = text[rows[:, 0]] if len(rows) else rows[:, 0]
            runs = pa.StructArray.from_arrays(
                [pa.array(rows[:, 0] - starts[owner]), pa.array(rows[:, 1]), pa.array(rows[:, 2])], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(batch.num_rows + 1)), pa.int32()), runs),
                 pc.binary_join(kept, pa.scalar(" ", pa.large_string())).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(search, f"doc_id {dict(docs.dtypes)['doc_id']}, runs {RUNS}, collapsed string")
