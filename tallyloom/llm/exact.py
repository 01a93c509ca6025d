"""Exact deduplication of incoming documents against an immutable snapshot.

The snapshot's text digests are dealt into buckets, each with a static binary-fuse filter of about
nine bits a digest. Incoming digests are grouped among themselves, then screened by the filter of their
bucket; only those that pass look into the snapshot's exact bucket and may join a group there. All other
digests keep the group of their own side. Every group of equal digests has its texts compared byte for byte.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyloom.llm import links
from tallyloom.llm.texts import full_text, mixed
from tallyloom.session import reliable_checkpoint

KEYS_PER_BUCKET = 100_000


class FuseFilter:
    """A binary-fuse filter over distinct 64-bit keys: never misses a key, passes about 1 in 256 others."""

    def __init__(self, keys: np.ndarray):
        keys = np.unique(keys.astype(np.int64)).view(np.uint64)
        n = max(len(keys), 2)
        self.segment = 1 << max(2, min(18, int(math.log(n) / math.log(3.33) + 2.25)))
        room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
        self.starts = max(1, math.ceil(room / self.segment) - 2) * self.segment
        for seed in range(1000):
            self.seed = seed
            if self._fill(keys):
                return
        raise RuntimeError(f"no filter found for {len(keys)} keys")

    def _slots(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Three slots and the fingerprint of each key."""
        with np.errstate(over="ignore"):
            h = mixed(keys + np.uint64(self.seed * 0x9E3779B97F4A7C15 % (1 << 64)))
        first = ((h >> np.uint64(32)) * np.uint64(self.starts) >> np.uint64(32)).astype(np.int64)
        within = np.int64(self.segment - 1)
        low = (h & np.uint64(0xFFFFFFFF)).astype(np.int64)
        slots = np.stack([first, first + self.segment ^ low & within, first + 2 * self.segment ^ low >> 14 & within])
        return slots, (mixed(h) & np.uint64(255)).astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        slots, prints = self._slots(keys)
        size = self.starts + 2 * self.segment
        uses, which = np.zeros(size, np.int64), np.zeros(size, np.int64)
        numbers = np.arange(len(keys))
        for row in slots:
            np.add.at(uses, row, 1)
            np.bitwise_xor.at(which, row, numbers)
        # Keys that are alone in a slot are taken off, round by round, and written in reverse.
        rounds, left = [], len(keys)
        while left:
            alone = np.flatnonzero(uses == 1)
            taken, at = np.unique(which[alone], return_index=True)
            if not len(taken):
                return False
            rounds.append((taken, alone[at]))
            left -= len(taken)
            for row in slots[:, taken]:
                np.subtract.at(uses, row, 1)
                np.bitwise_xor.at(which, row, taken)
        self.prints = np.zeros(size, np.uint8)
        for taken, at in reversed(rounds):
            a, b, c = self.prints[slots[:, taken]]
            self.prints[at] = prints[taken] ^ a ^ b ^ c  # the key's own slot is still 0
        return True

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        slots, prints = self._slots(keys.astype(np.int64).view(np.uint64))
        a, b, c = self.prints[slots]
        return a ^ b ^ c == prints


def screen(snapshot: DataFrame, incoming: DataFrame, buckets: int) -> DataFrame:
    """The incoming digests that the snapshot may hold; both sides have distinct ``digest`` values."""
    import pickle

    def keyed(side: DataFrame) -> DataFrame:
        key = F.xxhash64("digest")
        return side.select("digest", key.alias("key"), F.pmod(key, F.lit(buckets)).cast("int").alias("bucket"))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"bucket": rows["bucket"].iloc[:1], "filter": [pickle.dumps(FuseFilter(rows["key"].to_numpy()))]})

    def probe(filters: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if filters.empty or rows.empty:
            return rows[["digest"]].iloc[:0]
        return rows.loc[pickle.loads(filters["filter"].iloc[0]).may_hold(rows["key"].to_numpy()), ["digest"]]

    filters = keyed(snapshot).select("bucket", "key").groupBy("bucket").applyInPandas(build, "bucket int, filter binary")
    return filters.groupBy("bucket").cogroup(keyed(incoming).groupBy("bucket")).applyInPandas(probe, "digest binary")


def deduplicate(docs: DataFrame, in_snapshot: Column) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its group of equal texts.

    ``in_snapshot`` tells the rows of the immutable snapshot from the new batch; null counts as new.
    Returns doc_id, keep_id, group_size, kept and text_sha256. A null text counts as empty. The largest
    doc_id of a group stays; a null doc_id stays only where the group has no other, and of rows that
    repeat the largest doc_id one stays. An empty table gives an empty result. Two different texts with
    one SHA-256 would stop the job.
    """
    rows = reliable_checkpoint(docs.select(
        "doc_id", F.unhex(F.sha2(full_text(), 256)).alias("digest"), F.coalesce(in_snapshot, F.lit(False)).alias("old")))
    group = [F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")]
    old = rows.where("old").groupBy("digest").agg(*group)
    new = reliable_checkpoint(rows.where("NOT old").groupBy("digest").agg(*group))
    buckets = -(-rows.where("old").count() // KEYS_PER_BUCKET) or 1
    passed = screen(old.select("digest"), new.select("digest"), buckets)
    met = reliable_checkpoint(old.join(passed, "digest", "left_semi"))  # the exact buckets settle what passed wrongly
    joint = new.join(met.select("digest", F.col("keep_id").alias("old_id"), F.col("group_size").alias("old_size")), "digest").select(
        "digest", F.greatest("keep_id", "old_id").alias("keep_id"), (F.col("group_size") + F.col("old_size")).alias("group_size"))
    apart = old.unionByName(new).where("group_size > 1").join(met, "digest", "left_anti")
    groups = reliable_checkpoint(joint.unionByName(apart))
    _compare_bytes(docs, groups)

    # Grouped by the binary digest and joined by its text form, so that Spark deals both sides anew and
    # can split a digest that many rows share.
    same = Window.partitionBy("digest", "doc_id").orderBy("doc_id")
    rows = rows.withColumn("nth", F.row_number().over(same)).withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")
    groups = groups.select(F.lower(F.hex("digest")).alias("text_sha256"), "keep_id", "group_size")
    single = F.col("group_size").isNull()
    keep = F.when(single, F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.join(groups, "text_sha256", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("doc_id").eqNullSafe(keep) & (F.col("nth") == 1)).alias("kept"), "text_sha256")


def _compare_bytes(docs: DataFrame, groups: DataFrame) -> None:
    """Stop if a group of equal digests holds different texts."""
    # Only texts that may have copies are compared, and first where they lie: one of each moves from a task.
    digest = F.unhex(F.sha2(full_text(), 256))
    texts = docs.select(digest.alias("digest"), full_text().alias("text")).withColumn("key", F.xxhash64("digest"))
    spread = links.perhaps_among(texts, groups.select(F.xxhash64("digest").alias("key")), "key").groupBy("digest").agg(
        F.min("text").alias("least"), F.max("text").alias("most")).where("least != most")
    if not spread.isEmpty():
        raise ValueError("different texts share one SHA-256 digest")
