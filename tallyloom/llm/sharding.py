"""Resharding by minimum-cost flow.

Documents lie in old shards of uneven size. They are dealt into blocks, the flow from old shards to
new capacities that moves the fewest bytes is solved over the shard totals, and whole blocks realise
it. Only block totals, whose number is bounded, ever reach the driver.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyloom.llm.texts import full_text


def cheapest_flow(supply: list[int], capacity: list[int], cost: np.ndarray) -> np.ndarray:
    """Units to send from each old to each new shard at least cost; successive cheapest augmenting paths."""
    old, new = len(supply), len(capacity)
    flow = np.zeros((old, new), dtype=object)
    left, room = list(supply), list(capacity)
    while any(left) and any(room):
        far = [0.0 if left[i] else np.inf for i in range(old)] + [np.inf] * new
        came: list[int | None] = [None] * (old + new)
        queue = deque(i for i in range(old) if left[i])
        while queue:
            at = queue.popleft()
            steps = ([(old + j, cost[at][j]) for j in range(new)] if at < old
                     else [(i, -cost[i][at - old]) for i in range(old) if flow[i][at - old]])
            for to, price in steps:
                if far[at] + price < far[to] - 1e-9:
                    far[to], came[to] = far[at] + price, at
                    queue.append(to)
        end = min((j for j in range(new) if room[j]), key=lambda j: far[old + j])
        path, at = [], old + end
        while came[at] is not None:
            path.append((came[at], at))
            at = came[at]
        most = min([left[at], room[end], *(flow[b][a - old] for a, b in path if a >= old)])
        for a, b in path:
            if a < old:
                flow[a][b - old] += most
            else:
                flow[b][a - old] -= most
        left[at] -= most
        room[end] -= most
    return flow


def reshard(docs: DataFrame, old_shard: Column, shards: int, size: Column | None = None,
            blocks_per_shard: int = 4096, told_by: Sequence[str] | None = None) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 within it) to every row.

    ``old_shard`` says where a row lies now, as an int from 0 (null counts as 0); an old shard with the
    number of a new one is the same place, so what stays there moves no byte. ``size`` is a row's weight,
    by default the UTF-8 bytes of ``text`` (null: none) plus 1. New shards get near equal sizes: they
    differ by parts of a block, a block being one ``blocks_per_shard``-th of an old shard or one row.
    ``told_by`` names the columns that tell rows apart and so decide their blocks, by default all but maps.
    Repeated rows are placed one by one. An empty table gives an empty result. Columns named shard or
    slot are replaced.
    """
    docs = docs.drop("shard", "slot")
    size = F.octet_length(full_text()) + 1 if size is None else size
    names = docs.columns
    row = docs.select(F.struct(*[F.col(f"`{n}`") for n in names]).alias("doc"), size.cast("long").alias("weight"),
                      F.coalesce(old_shard.cast("int"), F.lit(0)).alias("old"))
    hashed = [F.col("doc")[n] for n in told_by or [n for n, kind in docs.dtypes if kind[:3] != "map"]]
    row = row.withColumn("tie", F.xxhash64(*hashed)).withColumn(
        "block", F.pmod(F.xxhash64("tie"), F.lit(blocks_per_shard)).cast("int"))
    totals = row.groupBy("old", "block").agg(F.sum("weight").alias("weight"), F.count("*").alias("rows")).toPandas()
    plan = place_blocks(totals, shards)
    placed = docs.sparkSession.createDataFrame(plan, "old int, block int, shard int, base long")
    # At most old shards x blocks_per_shard rows, so a broadcast of bounded size.
    order = Window.partitionBy("old", "block").orderBy("tie")
    return (row.withColumn("nth", F.row_number().over(order)).join(F.broadcast(placed), ["old", "block"])
            .select("doc.*", "shard", (F.col("base") + F.col("nth") - 1).alias("slot")))


def place_blocks(totals, shards: int) -> list[tuple[int, int, int, int]]:
    """(old, block, shard, first slot) of every block."""
    totals = totals.sort_values(["old", "weight", "block"], ascending=[True, False, True])
    olds = sorted(totals["old"].unique().tolist())
    supply = [int(totals.loc[totals["old"] == o, "weight"].sum()) for o in olds]
    share, rest = divmod(sum(supply), shards)
    capacity = [share + (i < rest) for i in range(shards)]
    cost = np.array([[0 if o == new else 1 for new in range(shards)] for o in olds])
    flow = cheapest_flow(supply, capacity, cost)
    # An old shard's large blocks go first, each where most of its flow is open. What one old shard
    # leaves over or short is carried to the next.
    carried, filled, out = [0] * shards, [0] * shards, []
    for i, old in enumerate(olds):
        open_ = [int(flow[i][j]) + (carried[j] if flow[i][j] else 0) for j in range(shards)]
        for block, weight, rows in totals.loc[totals["old"] == old, ["block", "weight", "rows"]].itertuples(index=False):
            to = max(range(shards), key=lambda j: (open_[j], j == old))
            out.append((int(old), int(block), to, filled[to]))
            open_[to] -= int(weight)
            filled[to] += int(rows)
        carried = [open_[j] if flow[i][j] or open_[j] < 0 else carried[j] for j in range(shards)]
    return out


def rewrite_affected(placed: DataFrame, old_shard: Column, path: str) -> list[int]:
    """Write the files of every new shard that gains or loses rows under ``path``; return those shards.

    A shard whose rows all stay keeps its old files. ``placed`` is the result of ``reshard``, ``old_shard`` the
    column given there (null counts as 0).
    """
    old = F.coalesce(old_shard.cast("int"), F.lit(0))
    moved = placed.where(old != F.col("shard"))
    affected = sorted(r[0] for r in moved.select("shard").union(moved.select(old)).distinct().collect())
    placed.where(F.col("shard").isin(affected)).write.partitionBy("shard").parquet(path)
    return affected
