"""Language identification by prediction by partial matching.

For every language a tree of byte contexts up to two bytes deep is frozen after training. A symbol
never seen after a context escapes to the next shorter one, down to a uniform guess, so each text has
an exact code length under every language; the shortest wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.texts import sliced, utf8_view

UNKNOWN = "und"
BITS = 7  # of a symbol
CONTEXT = 2
CODES = 1 << BITS * (CONTEXT + 1)
SLICE_BYTES = 4 << 20


def symbols() -> np.ndarray:
    """Byte to symbol: 1 space, 2 digit, 3 punctuation, 4-29 letters without case, then the bytes of longer characters."""
    table = np.full(256, 3, np.int32)
    table[[9, 10, 11, 12, 13, 32]] = 1
    table[48:58] = 2
    table[65:91] = table[97:123] = np.arange(4, 30)
    table[128:192] = np.arange(30, 94)
    table[192:] = 94 + np.arange(64) % 34
    return table


SYMBOLS = symbols()


def context_codes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte's symbol with those of the bytes before it in its own text; 0 stands before a text."""
    symbol = SYMBOLS[data]
    codes = symbol.copy()
    for back in range(1, CONTEXT + 1):
        codes[back:] |= symbol[:-back] << BITS * back
    for depth in range(CONTEXT):
        at = offsets[:-1] + depth
        at = at[at < offsets[1:]]
        codes[at] &= (1 << BITS * (depth + 1)) - 1
    return codes


class ByteModel:
    """Frozen counts of every language; the code lengths are worked out on first use in a process."""

    def __init__(self, counts: pd.DataFrame):
        self.languages = sorted(counts["lang"].unique())
        self.counts = [counts.loc[counts["lang"] == lang, ["code", "n"]].to_numpy(np.int64) for lang in self.languages]
        self._lengths: np.ndarray | None = None

    def __getstate__(self):
        return self.__dict__ | {"_lengths": None}

    @property
    def lengths(self) -> np.ndarray:
        if self._lengths is None:
            self._lengths = np.stack([self._language_lengths(x) for x in self.counts])
        return self._lengths

    @staticmethod
    def _language_lengths(counts: np.ndarray) -> np.ndarray:
        width = 1 << BITS
        below = np.full((1, width), 1.0 / width)
        for order in range(CONTEXT + 1):
            seen = np.bincount(counts[:, 0] & (1 << BITS * (order + 1)) - 1, counts[:, 1], 1 << BITS * (order + 1))
            seen = seen.reshape(-1, width)
            kinds, total = (seen > 0).sum(1, keepdims=True), seen.sum(1, keepdims=True)
            shorter = np.tile(below, (len(seen) // len(below), 1))  # the farthest byte is the highest digit
            escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
            below = np.where(seen > 0, seen / np.maximum(total + kinds, 1), escape * shorter)
        return -np.log2(below).astype(np.float32).ravel()


def train(labelled: DataFrame, texts_per_language: int = 3000) -> ByteModel:
    """Count byte contexts per language over a bounded sample.

    ``labelled`` has doc_id, text and lang. The sample is drawn by a hash of doc_id and holds about
    ``texts_per_language`` texts of each language (all of them where there are fewer).
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    share = labelled.groupBy("lang").agg((F.lit(float(texts_per_language)) / F.count("*")).alias("share"))
    sample = labelled.join(F.broadcast(share), "lang").where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.col("share") * (1 << 30)).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", SLICE_BYTES):
            data, offsets = utf8_view(batch.column(1))
            codes = context_codes(data, offsets)
            names, which = np.unique(np.array(batch.column(0).to_pylist(), object), return_inverse=True)
            found, n = np.unique(np.repeat(which.astype(np.int64), np.diff(offsets)) * CODES + codes, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[found // CODES], pa.string()), pa.array(found % CODES), pa.array(n)], ["lang", "code", "n"])

    return ByteModel(sample.mapInArrow(count, "lang string, code long, n long")
                     .groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas())


def identify(docs: DataFrame, model: ByteModel) -> DataFrame:
    """Add lang_pred and score, the share of the likeliest language, to every row of ``docs``.

    Only the whole text is read. A text that is null or has no letter, and every text when the model
    has no language, gets ``und`` and score 0. Other columns pass unchanged, but columns already named
    lang_pred or score are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    known = docs.sparkSession.sparkContext.broadcast(model)
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    taken = {c.lower() for c in docs.columns}
    flag = next(x for x in ("has_letter", *(f"has_letter_{i}" for i in range(len(taken) + 1))) if x not in taken)
    schema = ", ".join([*(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema),
                        "lang_pred string", "score double"])
    languages = np.array([*model.languages, UNKNOWN], object)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", SLICE_BYTES):
            best = np.full(batch.num_rows, len(languages) - 1)
            share = np.zeros(batch.num_rows)
            data, offsets = utf8_view(batch.column(batch.schema.get_field_index("text")))
            rows = np.flatnonzero(np.asarray(batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False), bool))
            if len(rows) and len(languages) > 1:
                codes, filled = context_codes(data, offsets), np.flatnonzero(np.diff(offsets))
                bits = np.zeros((len(languages) - 1, batch.num_rows))
                for i, lengths in enumerate(known.value.lengths):
                    bits[i, filled] = np.add.reduceat(lengths[codes], offsets[filled], dtype=np.float64)
                bits = bits[:, rows]
                best[rows] = bits.argmin(0)
                share[rows] = 1 / np.exp2(bits.min(0) - bits).sum(0)
            columns = [*batch.columns[:-1], pa.array(languages[best], pa.string()), pa.array(share)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "lang_pred", "score"])

    return docs.withColumn(flag, letters).mapInArrow(score, schema)
