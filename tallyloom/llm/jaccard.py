"""Near-duplicate documents by an n-gram Jaccard join with several global token orders.

Two shingle sets of high Jaccard similarity share some tokens among the first few of each, whatever global
order of tokens is used. Candidates share several such prefix tokens under one order, or one that many sets
have, must share one under a second order too, and are then compared by their whole sets. Both orders put
common tokens last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm import links
from tallyloom.llm.texts import mixed, sliced, utf8_view
from tallyloom.session import reliable_checkpoint

CELL_BITS = 20  # of the table that tells common tokens
SLICE_BYTES = 2 << 20
SKETCH_WORDS = 8
MIDDLE_WORDS = 64  # of the sketch that is compared before the whole one
SHARED = 3  # tokens that linked sets have in common among their first ones; sets of fewer tokens share one
ORDERS = (np.uint64(0x51ED270B9F3C2A6D), np.uint64(0xC2B2AE3D27D4EB4F))

_BYTES = np.arange(256, dtype=np.uint64)
_BYTES[65:91] += np.uint64(32)  # A-Z as a-z
BYTE_VALUES = mixed(_BYTES + np.uint64(1))
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BYTE_VALUES[IS_SPACE] = 0


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each lower-cased word, and where each text's words start."""
    word = ~IS_SPACE[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    begins = offsets[:-1][np.diff(offsets) > 0]
    first[begins] = word[begins]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    weights = mixed(np.arange(1, place.max() + 2, dtype=np.uint64)) | np.uint64(1)
    with np.errstate(over="ignore"):
        sums = np.add.reduceat(BYTE_VALUES[data[starts[0]:]] * weights[place], starts - starts[0])
    return mixed(sums), np.searchsorted(starts, offsets)


def shingle_sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words has one shingle of them all."""
    words, starts = word_hashes(*utf8_view(batch.column(batch.schema.get_field_index("text"))))
    step = np.uint64(0x9E3779B97F4A7C15)
    with np.errstate(over="ignore"):
        joined = np.zeros(max(len(words) - size + 1, 0), np.uint64)
        for i in range(size):
            joined = joined * step + words[i:i + len(joined)]
        joined = mixed(joined)
        for start, end in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            if end - start >= size:
                yield np.unique(joined[start:end - size + 1])
            elif end == start:
                yield joined[:0]
            else:
                short = np.uint64(end - start)
                for word in words[start:end]:
                    short = short * step + word
                yield mixed(np.array([short]))


def prefix_length(n: int, percent: int, shared: int = 1) -> int:
    """How many first tokens of a set of ``n`` hold ``shared`` tokens of every linked set, or all common ones if those are fewer."""
    common = -(-percent * n // 100)
    return n - common + min(shared, common)


class TokenOrders:
    """Global token orders that put tokens of crowded cells last and break ties by a hash of their own."""

    def __init__(self, cells: np.ndarray, counts: np.ndarray):
        self.level = np.zeros(1 << CELL_BITS, np.uint8)
        self.level[cells] = 1 + np.log2(counts).astype(np.uint8)

    def prefix(self, tokens: np.ndarray, order: int, length: int) -> np.ndarray:
        key = mixed(tokens ^ ORDERS[order]) >> np.uint64(6) | self.level[tokens >> np.uint64(64 - CELL_BITS)].astype(np.uint64) << np.uint64(58)
        return np.sort(np.partition(key, length - 1)[:length]).view(np.int64)


def token_orders(docs: DataFrame, size: int) -> TokenOrders:
    """Count every text's distinct shingles in a table of fixed size; each task reports its crowded cells."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CELL_BITS, np.int32)
        for batch in sliced(batches, "text", SLICE_BYTES):
            tokens = np.concatenate(list(shingle_sets(batch, size)))
            counts += np.bincount((tokens >> np.uint64(64 - CELL_BITS)).astype(np.int64), minlength=len(counts)).astype(np.int32)
        cells = np.flatnonzero(counts >= max(8.0, 4 * counts.mean()))
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells].astype(np.int64))], ["cell", "n"])

    found = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    return TokenOrders(found["cell"].to_numpy(), found["n"].to_numpy())


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (doc_id, text) whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Words stand between ASCII spaces, A-Z lower-cased; a shingle is ``size`` consecutive words, or all of
    them where there are fewer. Returns one row per input row: doc_id, n_shingles, component_id, the
    smallest doc_id that it reaches over links. Null and wordless texts have no shingles and reach only
    themselves. Texts with equal sets are linked, repeated rows too. A null doc_id has its group's
    smallest id, or null if the group has none. An empty table gives an empty result. Tokens and sets
    are told apart by 64-bit hashes.
    """
    return _grouped(docs, size, percent).drop("text_key", "root")


def keep_one(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the row with the smallest doc_id stays.

    Groups are those that links form, whatever ids their rows have: unrelated texts stay, also without an id
    or with the same one. Rows without an id come last, and of repeated rows one stays.
    """
    key = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key")
    grouped = reliable_checkpoint(_grouped(docs, size, percent))
    alone = grouped.where("n_shingles = 0").select(key.alias("stays"))
    stays = grouped.where("n_shingles > 0").groupBy("root").agg(F.min(key).alias("stays")).select("stays").union(alone)
    times = grouped.groupBy("doc_id", "text_key").agg(F.count("*").alias("times"))
    stays = reliable_checkpoint(stays.select("stays.doc_id", "stays.text_key").distinct().alias("s").join(
        times.alias("t"), F.expr("s.doc_id <=> t.doc_id AND s.text_key = t.text_key")).select("s.doc_id", "s.text_key", "times"))

    def named(condition: str) -> DataFrame:
        some = stays.where(condition).select(F.col("doc_id").alias("id"), "text_key")
        return docs.join(some, docs["doc_id"].eqNullSafe(some["id"]) & (F.xxhash64(docs["text"]) == some["text_key"]), "left_semi")

    return named("times = 1").unionByName(named("times > 1").dropDuplicates(["doc_id", "text"]))


def _grouped(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``near_duplicates`` with text_key, a hash of the text, and root, the group's own key (null without shingles)."""
    docs = docs.select("doc_id", "text")
    orders = docs.sparkSession.sparkContext.broadcast(token_orders(docs, size))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", SLICE_BYTES):
            n, node, prefixes, sketches = [], [], [], []
            for tokens in shingle_sets(batch, size):
                n.append(len(tokens))
                node.append(set_hash(tokens))
                prefixes.append(orders.value.prefix(tokens, 0, prefix_length(len(tokens), percent, SHARED)) if len(tokens) else tokens.view(np.int64))
                sketches.append(parity_sketch(tokens))
            folded = [np.bitwise_xor.reduce(x.view(np.int64).reshape(-1, SKETCH_WORDS)) for x in sketches]
            middle = [np.bitwise_xor.reduce(x.reshape(-1, MIDDLE_WORDS)).tobytes() if len(x) > MIDDLE_WORDS else None for x in sketches]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(n, pa.int64()), pa.array(node, pa.int64()),
                 pa.array(prefixes, pa.list_(pa.int64())), pa.array(folded, pa.list_(pa.int64())),
                 pa.array(middle, pa.binary()), pa.array([x.tobytes() for x in sketches], pa.binary())],
                ["doc_id", "text_key", "n", "node", "prefix", "folded", "middle", "sketch"])

    id_type = dict(docs.dtypes)["doc_id"]
    described = reliable_checkpoint(docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        describe, f"doc_id {id_type}, text_key long, n long, node long, prefix array<long>, folded array<long>, middle binary, sketch binary"))
    rows = described.select("doc_id", "text_key", "n", "node")
    filled = described.where("n > 0")
    postings, pairs = links.split_by_rarity(
        filled.select("node", "n", F.posexplode("prefix").alias("place", "key")), SHARED, percent * F.col("n") <= 100 * (SHARED - 1))
    near = postings.select("node").union(pairs.select("a")).union(pairs.select("b")).distinct()
    profiles = reliable_checkpoint(filled.select("node", "n", "text_key", "folded").join(near, "node", "left_semi").groupBy("node").agg(
        F.min(F.struct("n", "text_key", "folded")).alias("p")).select("node", "p.*"))

    def verify(pairs: DataFrame) -> DataFrame:
        sketches = reliable_checkpoint(links.screened(
            filled.select("node", "n", F.coalesce("middle", "sketch").alias("middle"), "sketch"), _ends(pairs), "node").dropDuplicates(["node"]))
        for sketch in ("middle", "sketch"):
            for x in "ab":
                pairs = pairs.join(sketches.select(F.col("node").alias(x), F.struct("n", F.col(sketch).alias("sketch")).alias(f"of_{x}")), x)
            pairs = reliable_checkpoint(pairs.mapInArrow(lambda batches: _by_sketch(batches, percent), "a long, b long"))
        needed = _ends(pairs)
        sets = _whole_sets(docs, profiles.join(needed, "node").select("node", "text_key"), orders, size, percent)
        for x in "ab":
            pairs = pairs.join(sets.select(F.col("node").alias(x), F.struct("prefix", "tokens").alias(f"of_{x}")), x)
        both = F.size(F.array_intersect("of_a.tokens", "of_b.tokens"))
        either = F.size("of_a.tokens") + F.size("of_b.tokens") - both
        return pairs.where(F.arrays_overlap("of_a.prefix", "of_b.prefix")).where(100 * both >= percent * either).select("a", "b")

    profile = profiles.select("node", "n", *[F.col("folded")[i].alias(f"s{i}") for i in range(SKETCH_WORDS)])
    roots = links.linked_components(postings, profile, lambda x, y: _may_link(x, y, percent), verify, lambda x, y: _may_start(x, y, percent), pairs)
    # One row per set first, so that a set with many copies moves once.
    groups = rows.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("least")).join(roots, "node", "left")
    groups = reliable_checkpoint(groups.select(F.col("node"), F.coalesce("root", "node").alias("root"), "least"))
    least = groups.groupBy("root").agg(F.min("least").alias("component_id"))
    named = groups.join(least, "root").select((F.col("node") + 0).alias("set"), "root", "component_id")
    return rows.join(named, (F.col("node") == F.col("set")) & (F.col("n") > 0), "left").select(
        "doc_id", "text_key", "root", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def _ends(pairs: DataFrame) -> DataFrame:
    """The distinct nodes of the pairs (a, b)."""
    return reliable_checkpoint(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct())


def set_hash(tokens: np.ndarray) -> int:
    with np.errstate(over="ignore"):
        total = mixed(tokens ^ ORDERS[1]).sum(dtype=np.uint64) + np.uint64(len(tokens))
    return int(mixed(np.array([total])).view(np.int64)[0])


def _may_link(x: str, y: str, percent: int) -> Column:
    """Bounds that every linked pair keeps: set sizes, and the differing bits of two parity sketches."""
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    differing = sum((F.bit_count(F.col(f"{x}.s{i}").bitwiseXOR(F.col(f"{y}.s{i}"))) for i in range(SKETCH_WORDS)), F.lit(0))
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * differing <= (100 - percent) * (n + m))


def _may_start(x: str, y: str, percent: int) -> Column:
    """Whether a shared token can be among the first SHARED that a linked pair shares: enough tokens follow it in both sets."""
    left = F.least(F.col(f"{x}.n") - F.col(f"{x}.place"), F.col(f"{y}.n") - F.col(f"{y}.place"))
    return (100 + percent) * (left + SHARED - 1) >= percent * (F.col(f"{x}.n") + F.col(f"{y}.n"))


def parity_sketch(tokens: np.ndarray) -> np.ndarray:
    """Whether each cell has an odd number of tokens, as bits; four cells a token or more.

    Two sets differ in at least as many tokens as their sketches do in bits. A sketch folds to a smaller one.
    """
    cells = 64 * SKETCH_WORDS
    while cells < 4 * len(tokens):
        cells *= 2
    odd = np.bincount((tokens & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view(np.uint64)


def _by_sketch(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b) whose sketches don't rule a link out."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("of_a").to_pylist(), batch.column("of_b").to_pylist(), strict=True):
            small, large = sorted((np.frombuffer(z["sketch"], np.uint64) for z in (x, y)), key=len)
            differing = int(np.bitwise_count(small ^ np.bitwise_xor.reduce(large.reshape(-1, len(small)))).sum())
            keep.append((100 + percent) * differing <= (100 - percent) * (x["n"] + y["n"]))
        kept = batch.filter(pa.array(keep, pa.bool_()))
        yield pa.RecordBatch.from_arrays([kept.column("a"), kept.column("b")], ["a", "b"])


def _whole_sets(docs: DataFrame, needed: DataFrame, orders, size: int, percent: int) -> DataFrame:
    """Whole sets, and prefixes under the second order, of the ``needed`` nodes.

    Texts are screened by a table of fixed size before they are cut up again, so that few sets move.
    """
    cells = 1 << 20
    wanted = np.zeros(cells, bool)
    wanted[needed.select(F.pmod("text_key", F.lit(cells)).cast("int").alias("cell")).distinct().toArrow()["cell"].to_numpy()] = True
    wanted = docs.sparkSession.sparkContext.broadcast(wanted)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            some = batch.filter(pa.array(wanted.value[batch.column("cell").to_numpy()]))
            for part in sliced([some], "text", SLICE_BYTES):
                found = [t for t in shingle_sets(part, size) if len(t)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([set_hash(t) for t in found], pa.int64()),
                     pa.array([orders.value.prefix(t, 1, prefix_length(len(t), percent)) for t in found], pa.list_(pa.int64())),
                     pa.array([t.view(np.int64) for t in found], pa.list_(pa.int64()))], ["node", "prefix", "tokens"])

    found = docs.select("text", F.pmod(F.xxhash64("text"), F.lit(cells)).alias("cell")).mapInArrow(
        tokens, "node long, prefix array<long>, tokens array<long>")
    return reliable_checkpoint(found.join(needed.select("node"), "node", "left_semi").dropDuplicates(["node"]))
