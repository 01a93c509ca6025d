"""Removing passages that repeat anywhere in the corpus, by a sparse distributed suffix sort.

Suffixes are sampled at anchors that depend on nearby bytes only, so equal passages have the same
anchors. Only anchors whose following bytes occur elsewhere matter. Where all their surroundings
agree too, the passage repeats as a whole. The others' suffixes are sorted: every task sorts its own into
runs and sends them front-coded, and loser trees merge the runs, comparing strings only beyond the
prefix they are known to share. The common prefixes that come out of the merge say how far each repeats.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.texts import full_text, mixed, sliced, utf8_view
from tallyloom.session import reliable_checkpoint

GRAM = 8  # bytes that an anchor's choice looks at
WINDOW = 128  # places of which one at least is an anchor
LEFT = WINDOW + GRAM - 2  # most bytes before the first anchor of a repeated string
SLICE_BYTES = 2 << 20
CELLS = 1 << 23
BASE, INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
RUN_BYTES = 32 << 20
BUCKET_SUFFIXES = 30_000


def anchors(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places with the least hash among WINDOW neighbours of the same text, the first where several tie."""
    n = len(data) - GRAM + 1
    if n < WINDOW:
        return np.zeros(0, np.int64)
    x = data.astype(np.uint64)
    for width in (1, 2, 4):
        x = x[:-width] | x[width:] << np.uint64(8 * width)
    with np.errstate(over="ignore"):
        least = x * np.uint64(BASE) & ~np.uint64((1 << 32) - 1) | np.arange(n, dtype=np.uint64)
    for width in (1, 2, 4, 8, 16, 32, 64):
        least = np.minimum(least[:-width], least[width:])
    last = np.repeat(offsets[1:], np.diff(offsets))[:len(least)]
    chosen = (least & np.uint64((1 << 32) - 1))[np.arange(len(least)) + LEFT < last].astype(np.int64)
    return chosen[np.diff(chosen, prepend=-1) > 0]


class Surroundings:
    """Anchors of a batch with hashes of the bytes after each (``core``) and on both sides (``whole``)."""

    def __init__(self, batch: pa.RecordBatch, length: int):
        self.data, self.offsets = utf8_view(batch.column(batch.schema.get_field_index("text")))
        at = anchors(self.data, self.offsets)
        self.text = np.searchsorted(self.offsets, at, side="right") - 1
        begin, end = self.offsets[self.text], self.offsets[self.text + 1]
        self.left, self.right = np.minimum(at - begin, LEFT), np.minimum(end - at, length)
        fits = (self.right >= length - LEFT) & (self.left + self.right >= length)
        self.at, self.text, self.left, self.right = at[fits], self.text[fits], self.left[fits], self.right[fits]
        with np.errstate(over="ignore"):
            powers = np.cumprod(np.append(np.uint64(1), np.full(len(self.data), BASE, np.uint64)))
            sums = np.append(np.uint64(0), np.cumsum(mixed(self.data + np.uint64(1)) * powers[:-1]))
            # Dividing by the power of the first place makes equal strings equal wherever they stand.
            def hashed(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
                return mixed((sums[stop] - sums[start]) * inverse_powers(len(self.data))[start])

            self.core = hashed(self.at, self.at + length - LEFT).view(np.int64)
            whole = hashed(self.at - self.left, self.at + self.right)
            self.whole = mixed(whole + (self.left * 1024 + self.right).astype(np.uint64)).view(np.int64)


_INVERSE: list[np.ndarray] = [np.ones(1, np.uint64)]


def inverse_powers(n: int) -> np.ndarray:
    if len(_INVERSE[0]) <= n:
        with np.errstate(over="ignore"):
            _INVERSE[0] = np.cumprod(np.append(np.uint64(1), np.full(max(n, SLICE_BYTES), INVERSE, np.uint64)))
    return _INVERSE[0]


def common(a: bytes, b: bytes, start: int) -> int:
    """Length of the common prefix, known to be ``start`` at least."""
    while True:
        x, y = a[start:start + 64], b[start:start + 64]
        if x == y and len(x) == 64:
            start += 64
            continue
        size = min(len(x), len(y))
        differing = int.from_bytes(x[:size]) ^ int.from_bytes(y[:size])
        return start + size - (differing.bit_length() + 7) // 8


def front_coded(strings: list[bytes]) -> bytes:
    """Sorted strings, each as the length it shares with the one before and the rest."""
    out, before = [], b""
    for s in strings:
        shared = common(before, s, 0)
        out.append(struct.pack("<HH", shared, len(s) - shared) + s[shared:])
        before = s
    return b"".join(out)


def decoded(run: bytes) -> Iterator[tuple[int, bytes]]:
    at, before = 0, b""
    while at < len(run):
        shared, more = struct.unpack_from("<HH", run, at)
        before = before[:shared] + run[at + 4:at + 4 + more]
        at += 4 + more
        yield shared, before


def merge_runs(runs: list[bytes]) -> Iterator[tuple[int, int, bytes]]:
    """(run, prefix shared with the string before, string) of all runs' strings in order.

    A loser tree in which each string carries the prefix it shares with the last one given out. The longer
    prefix wins without a comparison; only strings with equal ones are compared, from there on.
    """
    size = 1 << max(len(runs) - 1, 0).bit_length()
    readers = [decoded(r) for r in runs]
    heads: list[tuple[int, bytes | None]] = [next(r, (-1, None)) for r in readers] + [(-1, None)] * (size - len(runs))
    heads = [(0 if s is not None else -1, s) for _, s in heads]

    def beats(i: int, j: int) -> bool:
        (p, s), (q, t) = heads[i], heads[j]
        if p != q or s is None:
            return p > q
        shared = common(s, t, p)
        first = s[shared:shared + 1] <= t[shared:shared + 1]
        loser = j if first else i
        heads[loser] = (shared, heads[loser][1])
        return first

    losers, winners = [0] * size, [*[0] * size, *range(size)]
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    top = winners[1]
    while heads[top][1] is not None:
        yield top, *heads[top]
        heads[top] = next(readers[top], (-1, None))
        node = (top + size) // 2
        while node:
            if beats(losers[node], top):
                top, losers[node] = losers[node], top
            node //= 2


def repeated_reach(shared: np.ndarray, lefts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """For suffixes in order, least and most bytes before each with which a string of ``length`` repeats; -1: none.

    ``shared`` is each suffix's common prefix with the one before, ``lefts`` the bytes before it, backwards.
    """
    n = len(lefts)
    padded = np.frombuffer(b"".join(x.ljust(LEFT, b"\0") for x in lefts), np.uint8).reshape(n, LEFT)
    sizes = np.array([len(x) for x in lefts])
    least, most = np.full(n, -1), np.full(n, -1)
    with np.errstate(over="ignore"):
        left_hash = np.zeros(n, np.uint64)
        for before in range(LEFT + 1):
            if before:
                left_hash = mixed(left_hash * np.uint64(BASE) + padded[:, before - 1] + np.uint64(1))
            group = np.cumsum(shared < length - before).astype(np.uint64)
            rows = np.flatnonzero(sizes >= before)
            _, which, times = np.unique(mixed(group[rows] + np.uint64(BASE)) ^ left_hash[rows], return_inverse=True, return_counts=True)
            rows = rows[times[which] > 1]
            most[rows] = before
            least[rows] = np.where(least[rows] < 0, before, least[rows])
    return least, most


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """(row, spans) of every text with bytes in a string of ``length`` bytes that starts elsewhere too.

    ``docs`` has row (a key that only equal rows share) and text.
    """
    schema = "row long, at int, core long, whole long, gap int"

    def found(wanted=None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in sliced(batches, "text", SLICE_BYTES):
                s = Surroundings(batch, length)
                keep = slice(None) if wanted is None else wanted.value[s.core & CELLS - 1]
                rows = batch.column(0).to_numpy()[s.text[keep]]
                place = (s.at - s.offsets[s.text])[keep].astype(np.int32)
                # Left and right lengths in one number.
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (rows, place, s.core[keep], s.whole[keep], (s.left * 1024 + s.right)[keep].astype(np.int32))],
                    ["row", "at", "core", "whole", "gap"])
        return run

    cores = reliable_checkpoint(docs.mapInArrow(found(), schema).groupBy("core").agg(
        F.count("*").alias("n"), (F.min("whole") != F.max("whole")).alias("differ")).where("n > 1"))
    shared = docs.mapInArrow(found(_cells(cores)), schema).join(cores.select("core"), "core", "left_semi")
    shared = reliable_checkpoint(shared.select("row", "at", "whole", "gap"))
    # Equal surroundings: the string repeats over all of them.
    left, right = F.shiftright("gap", 10), F.col("gap").bitwiseAND(1023)
    equal = shared.groupBy("whole", "gap").agg(F.count("*").alias("n")).where("n > 1").select(
        "whole", F.greatest(F.lit(0), length - right).alias("least"), left.alias("most"))
    reach = equal.union(_merged_reach(docs, cores, length)).groupBy("whole").agg(F.min("least").alias("least"), F.max("most").alias("most"))
    reach = reliable_checkpoint(reach).select((F.col("whole") + 0).alias("of"), "least", "most")
    span = F.struct((F.col("at") - F.col("most")).alias("start"), (F.col("at") - F.col("least") + length).alias("end"))
    return shared.join(reach, shared["whole"] == reach["of"]).groupBy("row").agg(F.collect_set(span).alias("spans"))


def _cells(cores: DataFrame):
    """A broadcast table of fixed size that holds every core."""
    table = np.zeros(CELLS, bool)
    table[cores.select(F.col("core").bitwiseAND(CELLS - 1).cast("int").alias("c")).distinct().toArrow()["c"].to_numpy()] = True
    return cores.sparkSession.sparkContext.broadcast(table)


def _merged_reach(docs: DataFrame, cores: DataFrame, length: int) -> DataFrame:
    """(whole, least, most) of the anchors whose following bytes repeat in different surroundings."""
    differing = cores.where("differ")
    buckets = -(-(differing.agg(F.sum("n")).first()[0] or 0) // BUCKET_SUFFIXES) or 1
    wanted = _cells(differing)

    def send(found: dict[int, tuple[bytes, bytes, int]]) -> Iterator[pa.RecordBatch]:
        runs: dict[int, list] = {}
        for whole, (suffix, left, bucket) in found.items():
            runs.setdefault(bucket, []).append((suffix, left, whole))
        for bucket, run in runs.items():
            run.sort()
            yield pa.RecordBatch.from_arrays(
                [pa.array([bucket], pa.int32()), pa.array([front_coded([x[0] for x in run])], pa.binary()),
                 pa.array([[x[1] for x in run]], pa.list_(pa.binary())), pa.array([[x[2] for x in run]], pa.list_(pa.int64()))],
                ["bucket", "suffixes", "lefts", "wholes"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[bytes, bytes, int]] = {}
        for batch in sliced(batches, "text", SLICE_BYTES):
            s = Surroundings(batch, length)
            raw = s.data.tobytes()
            for i in np.flatnonzero(wanted.value[s.core & CELLS - 1]).tolist():
                at = int(s.at[i])
                found[int(s.whole[i])] = (raw[at:at + int(s.right[i])], raw[at - int(s.left[i]):at][::-1],
                                          int(mixed(s.core[i:i + 1].view(np.uint64))[0] % np.uint64(buckets)))
            if len(found) * (length + LEFT) > RUN_BYTES:
                yield from send(found)
                found = {}
        yield from send(found)

    def merge(runs: pd.DataFrame) -> pd.DataFrame:
        next_in, shared, lefts, wholes = [0] * len(runs), [], [], []
        for run, prefix, _ in merge_runs(runs["suffixes"].tolist()):
            i = next_in[run]
            next_in[run] += 1
            whole = int(runs["wholes"].iat[run][i])
            shared.append(prefix)
            lefts.append(runs["lefts"].iat[run][i])
            wholes.append(whole)
        least, most = repeated_reach(np.array(shared), lefts, length)
        return pd.DataFrame({"whole": wholes, "least": least, "most": most})[most >= 0]

    return docs.mapInArrow(sort, "bucket int, suffixes binary, lefts array<binary>, wholes array<long>").groupBy("bucket").applyInPandas(
        merge, "whole long, least int, most int")


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cut from each text (doc_id, text) every byte in a string of ``length`` bytes that also starts elsewhere.

    Texts are UTF-8 bytes, null is empty, and no string crosses two texts. All occurrences go, the first
    too; repeated rows repeat each other. Returns one row per input row: doc_id, kept (the remaining bytes
    joined), n_bytes, n_removed and n_spans (runs removed). An empty table gives an empty result.
    """
    docs = docs.select("doc_id", full_text().alias("text"), F.xxhash64("doc_id", "text").alias("row"))
    spans = repeated_spans(docs.where(F.octet_length("text") >= length).select("row", "text"), length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", SLICE_BYTES):
            kept, sizes, removed, runs = [], [], [], []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                raw, parts, at, n = text.encode(), [], 0, 0
                for s in sorted((x["start"], x["end"]) for x in found or []):
                    if s[0] > at or not n:
                        parts.append(raw[at:s[0]])
                        n += 1
                    at = max(at, s[1])
                parts.append(raw[at:])
                kept.append(b"".join(parts))
                sizes.append(len(raw))
                removed.append(len(raw) - len(kept[-1]))
                runs.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.binary()), *[pa.array(x, pa.int64()) for x in (sizes, removed, runs)]],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    joined = docs.join(spans, "row", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(cut, f"doc_id {dict(docs.dtypes)['doc_id']}, kept binary, n_bytes long, n_removed long, n_spans long")
