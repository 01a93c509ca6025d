"""From shared keys to linked groups, without pairing all members of a key.

Rows that share a key are candidates. First each row is paired with the hub of each of its keys, the row
that shares most; most members of a large group link there. Once those links are merged, only rows of
different components are paired, and never two rows of a key's largest component.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.session import reliable_checkpoint


CELLS = 1 << 25
MAP_BITS = 32_768  # that one of Spark's bitmaps holds
FEW = 16  # rows that a rare key has at most


def perhaps_among(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is among ``keys`` (one column of longs of that name), and a few others.

    Most others are dropped without a shuffle, by a broadcast bit table of the keys: CELLS bits at most.
    """
    cell = F.pmod(F.col(column), F.lit(CELLS))
    place = cell % MAP_BITS
    part = F.shiftright(cell, MAP_BITS.bit_length() - 1)
    # As arrays of bytes less 128: of these a row looks up one, where a binary value would be copied for each row.
    byte = F.transform(F.sequence(F.lit(1), F.lit(MAP_BITS // 8)), lambda i: (
        F.ascii(F.decode(F.substring("bits", i, F.lit(1)), "ISO-8859-1")) - 128).cast("tinyint"))
    maps = keys.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(place).alias("bits")).select("part", byte.alias("bytes"))
    found = F.get("bytes", F.shiftright(place, 3).cast("int")).cast("int") + 128
    is_set = F.call_function("shiftright", found, (place % 8).cast("int")).bitwiseAND(1) == 1
    return rows.join(F.broadcast(maps), (part == F.col("part")) & is_set, "left_semi")


def screened(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is among ``keys`` (one column of distinct longs of that name)."""
    return perhaps_among(rows, keys, column).join(keys, column, "left_semi")


def shared_keys(postings: DataFrame) -> DataFrame:
    """The distinct rows of ``postings`` (key, node) whose key more than one node has."""
    keys = postings.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a != b").select("key")
    return reliable_checkpoint(screened(postings, reliable_checkpoint(keys), "key").distinct())


def split_by_rarity(postings: DataFrame, least: int, one_is_enough: Column) -> tuple[DataFrame, DataFrame]:
    """The distinct rows (key, node, place) of ``postings`` with frequent keys, and the pairs (a, b) that share ``least`` rare keys or more.

    Most rare keys are shared by chance, and pairs of their few nodes take less room than the comparison of
    their rows would. A pair with fewer rare keys in common can only be found by a frequent one. Keys of rows
    for which ``one_is_enough`` holds count as frequent.
    """
    keys = postings.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("b"),
                                       F.sum(F.when(one_is_enough, FEW + 1).otherwise(1)).alias("weight")).where("a != b")
    keys = reliable_checkpoint(keys.select("key", (F.col("weight") <= FEW).alias("rare")))
    frequent = screened(postings.select("key", "node", "place"), keys.where("NOT rare").select("key"), "key").distinct()
    nodes = screened(postings.select("key", "node"), keys.where("rare").select("key"), "key").groupBy("key").agg(F.collect_set("node").alias("nodes"))
    pairs = nodes.select("nodes", F.explode("nodes").alias("a")).select("a", F.explode("nodes").alias("b")).where("a < b")
    pairs = pairs.groupBy("a", "b").agg(F.count("*").alias("n")).where(F.col("n") >= least).select("a", "b")
    return reliable_checkpoint(frequent), reliable_checkpoint(pairs)


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); root is the smallest node that it reaches.

    Alternates large-star and small-star steps, which keep connectivity and end in stars.
    """
    edges = reliable_checkpoint(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = reliable_checkpoint(small.union(least.select("a", F.col("m").alias("b"))).where("a != b").distinct())
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def linked_components(postings: DataFrame, profiles: DataFrame, may_link: Callable[[str, str], Column],
                      verify: Callable[[DataFrame], DataFrame], may_meet: Callable[[str, str], Column] | None = None,
                      pairs: DataFrame | None = None) -> DataFrame:
    """(node, root) of the groups that links form; nodes without a link are left out.

    ``postings`` (key, node) holds the shared keys, ``profiles`` one row per node with the columns that
    ``may_link`` compares: it gets the names of two struct columns and must hold for every true link.
    ``verify`` keeps the true links among pairs (a, b). ``may_meet`` sees the further columns of
    ``postings`` too, and must hold for one shared key at least of every true link. ``pairs`` (a < b) are
    candidates without such a key.
    """
    extra = [c for c in postings.columns if c not in ("key", "node")]
    shared = postings.groupBy("node").agg(F.count("*").alias("n_shared"))
    ranked = postings.join(shared, "node").groupBy("key").agg(
        F.max(F.struct("n_shared", "node")).getField("node").alias("hub"))
    to_hub = postings.join(ranked, "key").where("node != hub").select(
        F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"))
    to_hub = (to_hub.union(pairs) if pairs else to_hub).distinct()
    a = profiles.select(F.col("node").alias("a"), F.struct(*profiles.columns).alias("x"))
    b = profiles.select(F.col("node").alias("b"), F.struct(*profiles.columns).alias("y"))
    first = reliable_checkpoint(verify(reliable_checkpoint(to_hub.join(a, "a").join(b, "b").where(may_link("x", "y")).select("a", "b"))))

    roots = components(first)
    placed = postings.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    sizes = placed.groupBy("key", "root").agg(F.count("*").alias("n"))
    split = sizes.groupBy("key").agg(F.max(F.struct("n", "root")).getField("root").alias("largest"), F.count("*").alias("parts")).where(
        "parts > 1").drop("parts")
    open_ = reliable_checkpoint(placed.join(split, "key").join(profiles, "node").select(
        "key", "node", "root", "largest", F.struct(*profiles.columns, *extra).alias("profile")))
    x = open_.where("root != largest").select("key", F.col("node").alias("a"), F.col("root").alias("root_a"), F.col("profile").alias("x"))
    y = open_.select("key", F.col("node").alias("b"), F.col("root").alias("root_b"), "largest", F.col("profile").alias("y"))
    across = x.join(y, (x["key"] == y["key"]) & (F.col("root_a") != F.col("root_b"))
                    & ((F.col("root_b") == F.col("largest")) | (F.col("a") < F.col("b"))) & may_link("x", "y")
                    & (may_meet("x", "y") if may_meet else F.lit(True)))
    second = verify(reliable_checkpoint(across.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()))
    return components(first.union(second))
