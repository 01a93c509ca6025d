"""Reply trees to training conversations.

Messages point at the message they answer. Self-joins double how far each message sees towards its root, so a
tree of depth d takes log2(d) of them. They also sum scores and lengths on the way. The best branches of a tree
are then ranked by score, and the same jumps, from the longest down, list the messages of each.

Turns are written as ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break. Inside texts
each ``<|`` becomes ``<\\|``, and one with backslashes between gets one more, so no text can open or close a turn
and every text can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.keys import assign_keys
from tallyloom.session import reliable_checkpoint

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def escape_role(role: Column) -> Column:
    """A role on one line: ``~`` and line breaks are written as ``~0`` and ``~1``."""
    return escape(F.replace(F.replace(role, F.lit("~"), F.lit("~0")), F.lit("\n"), F.lit("~1")))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("~1"), F.lit("\n")), F.lit("~0"), F.lit("~"))


def rooted(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Every message's root, depth, and sums up to its root, and the jumps (node, up) of 1, 2, 4, ... steps.

    ``messages`` holds node, parent, score and chars. Messages in or below a cycle have no root and are left out.
    """
    nodes = messages.select(F.col("node").alias("up"))
    # Roots skip the join, where all their nulls would meet in one task.
    parents = messages.where("parent IS NOT NULL").join(nodes, F.col("parent") == F.col("up"), "left").unionByName(
        messages.where("parent IS NULL").withColumn("up", F.lit(None).cast("long")))
    # Sums cover a message and those between it and ``up``, which is null once the root is in.
    state = reliable_checkpoint(parents.select("node", "up", F.col("node").alias("root"), F.lit(1).alias("depth"), "score", "chars"))
    jumps, open_before = [], None
    while True:
        above = state.where("up IS NOT NULL")
        n_open = above.count()
        if n_open in (0, open_before):
            return state.where("up IS NULL").drop("up"), jumps
        open_before = n_open
        jumps.append(above.select("node", "up"))
        over = state.select(F.col("node").alias("up"), F.struct("up", "root", "depth", "score", "chars").alias("over"))
        joined = above.join(over, "up").select(
            "node", F.col("over.up").alias("up"), F.col("over.root").alias("root"),
            *[(F.col(c) + F.col(f"over.{c}")).alias(c) for c in ("depth", "score", "chars")])
        state = reliable_checkpoint(state.where("up IS NULL").unionByName(joined))


def format_branches(replies: DataFrame, messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """The best ``branches`` root-to-leaf paths of every reply tree, each formatted as one conversation.

    ``replies`` holds node (unique), parent (null for a root) and score, ``messages`` node, role and text. A branch scores the mean of its
    messages; ties go to the smaller leaf; with ``branches`` None all are returned. Returns one row per branch:
    root, leaf, rank (from 1), n_turns, formatted, and learned, the character spans [start, end) of the
    assistant's texts in ``formatted``, for the loss mask.

    Null roles and texts count as empty, null scores as 0. A parent that isn't there makes its reply a root.
    Messages in a cycle belong to no branch. Other columns are ignored. A branch becomes one row, so
    it has to fit in one.
    """
    turn = F.concat(F.lit(START), escape_role(F.coalesce("role", F.lit(""))), F.lit("\n"), escape(F.coalesce("text", F.lit(""))), F.lit(END))
    replies = replies.select("node", "parent", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    placed, jumps = rooted(replies.join(messages.select("node", F.char_length(turn).cast("long").alias("chars")), "node"))

    leaves = placed.join(replies.where("parent IS NOT NULL").select(F.col("parent").alias("node")), "node", "left_anti")
    best = Window.partitionBy("root").orderBy(F.desc(F.col("score") / F.col("depth")), "node")
    chosen = leaves.withColumn("rank", F.row_number().over(best))
    if branches is not None:
        chosen = chosen.where(F.col("rank") <= branches)
    members = chosen.select("root", F.col("node").alias("leaf"), "rank", "node")
    # Every distance to the leaf is one sum of different powers of two.
    for jump in reversed(jumps):
        both = F.explode(F.array_compact(F.array("node", "up"))).alias("node")
        members = members.join(jump, "node", "left").select("root", "leaf", "rank", both)

    end = F.col("chars") - len(END)
    text_chars = F.char_length(escape(F.coalesce("text", F.lit(""))))
    span = F.when(F.col("role") == LEARNED, F.struct((end - text_chars).alias("start"), end.alias("end")))
    part = F.struct("depth", turn.alias("turn"), span.alias("span"))
    whole = members.join(placed.select("node", "depth", "chars"), "node").join(messages.select("node", "role", "text"), "node")
    whole = whole.groupBy("root", "leaf", "rank").agg(F.array_sort(F.collect_list(part)).alias("parts"))
    return whole.select(
        "root", "leaf", "rank", F.size("parts").cast("long").alias("n_turns"), F.array_join("parts.turn", "").alias("formatted"),
        F.filter("parts.span", lambda s: s.isNotNull()).alias("learned"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, restored."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: p != "")
    head = F.lit(len(START) + 1)
    return F.transform(parts, lambda p: F.struct(
        unescape_role(F.substring_index(p, "\n", 1).substr(head, F.char_length(p))).alias("role"),
        unescape(p.substr(F.locate("\n", p) + 1, F.char_length(p))).alias("text")))


def learned_text(formatted: Column, learned: Column) -> Column:
    """The restored text under the loss mask, the spans joined without anything between."""
    return F.array_join(F.transform(learned, lambda s: unescape(
        formatted.substr((s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")


def number_messages(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Turns (conv_id, turn, role, text) with a number, node, and as replies of which each answers the one before it.

    Rows go by conversation, turn, role and text, nulls first; rows without a conversation belong together.
    """
    rows = rows.select("conv_id", "turn", "role", "text")
    numbered = assign_keys(rows, [F.col(c) for c in rows.columns], "node")
    first = numbered.groupBy("conv_id").agg(F.min("node").alias("first")).select(F.col("conv_id").alias("of"), "first")
    replies = numbered.select("conv_id", "node").join(first, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", "node", F.when(F.col("node") > F.col("first"), F.col("node") - 1).alias("parent"), F.lit(0.0).alias("score"))
    return numbered, reliable_checkpoint(replies)
