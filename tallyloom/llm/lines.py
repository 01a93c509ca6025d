"""Near-duplicate lines by a segment-partition edit join, with DataFrame functions only.

A line is cut into one segment more than the edits allowed, so two lines within that distance share a
segment unchanged. Lines of about the same length are cut alike, and each looks its substrings up only where
a segment can have moved to. A banded bit-parallel automaton verifies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm import links
from tallyloom.session import reliable_checkpoint

#: Letters whose counts must nearly agree between linked lines.
LETTERS = "etaoinsrhdlcumfpgwybvk"


def allowed_edits(n: Column, edits: int, step: int | None) -> Column:
    """Edits that a pair may have whose shorter line has ``n`` characters: one, and one more each ``step``, up to ``edits``."""
    return F.lit(edits) if step is None else F.least(F.lit(edits), 1 + F.floor(n / step))


def length_class(n: Column) -> Column:
    """The least length of those that are cut into segments alike; classes widen with the length."""
    return n - n % F.when(n < 16, 1).when(n < 64, 4).otherwise(16)


def segment_keys(lines: DataFrame, edits: int, step: int | None) -> DataFrame:
    """(node, key) of every substring of the ``lines`` (node, line, n) that may hold a segment of a near line.

    Segments count from the nearer end of the line, where as many edits at most can have moved them as there
    are segments in between. Each is looked up at that many places and one, a little shortened, so that two
    lines have one substring in common wherever it moved to. A line also takes the classes and the number of
    edits of slightly shorter lines.
    """
    # Rows of constants: an expression for each substring would make a method too long to be compiled.
    places = [F.struct(*[F.lit(x).alias(name) for name, x in zip(("level", "shorter", "i", "by"), place, strict=True)])
              for level in ([edits] if step is None else range(1, edits + 1)) for place in
              ((level, shorter, i, by) for shorter in range(level + 1) for i in range(level + 1) for by in range(min(i, level - i) + 1))]
    level, shorter, i = (F.col(f"place.{x}") for x in ("level", "shorter", "i"))
    n = F.col("n") - shorter
    known = (shorter > 0) & (length_class(n) == length_class(n + 1)) & (allowed_edits(n + 1, edits, step) == level)
    size = F.floor(length_class(n) / (level + 1))
    start = F.when(2 * i <= level, i * size).otherwise(F.col("n") - (level - i + 1) * size) + F.col("place.by")
    part = F.substring("line", (start + 1).cast("int"), (size - F.least(i, level - i)).cast("int"))
    return lines.select("node", "line", "n", F.explode(F.array(*places)).alias("place")).where(
        (n >= 0) & (allowed_edits(n, edits, step) == level) & ~known).select("node", F.xxhash64(length_class(n), i, part).alias("key"))


def within_edits(x: str, y: str, edits: int) -> Column:
    """Whether two text columns are at most ``edits`` insertions, deletions or substitutions apart.

    State d is a bit set of the diagonals reached with d edits; bit ``edits`` is the main diagonal. All
    diagonals of the band advance at once with each character of ``y``.
    """
    band = (1 << 2 * edits + 1) - 1
    match = " | ".join(f"if(get(x, j + {o - edits}) <=> get(y, j) AND j + {o - edits} >= 0, {1 << o}, 0)" for o in range(2 * edits + 1))
    start, step, before = [], [], None
    for d in range(edits + 1):
        start.append(f"{sum(1 << edits + o for o in range(d + 1))} AS s{d}")
        reached = f"(s.s{d} & m)"
        if d:
            reached += f" | s.s{d - 1} | shiftright(s.s{d - 1}, 1) | shiftleft({before}, 1)"
        before = f"(({reached}) & {band})"
        step.append(f"{before} AS s{d}")
    # transform over a single match value names it, so it is worked out once a character.
    run = (f"aggregate(sequence(0, size(y) - 1), named_struct({', '.join(_named(start))}), "
           f"(s, j) -> transform(array({match}), m -> named_struct({', '.join(_named(step))}))[0], "
           f"s -> (s.s{edits} & shiftleft(1, {edits} + size(x) - size(y))) != 0)")
    return F.expr(f"transform(array(named_struct('x', split({x}, ''), 'y', split({y}, ''))), "
                  f"t -> {run.replace('get(x', 'get(t.x').replace('get(y', 'get(t.y').replace('size(x)', 'size(t.x)').replace('size(y)', 'size(t.y)')})[0]")


def _named(fields: list[str]) -> list[str]:
    return [f"'{name}', {value}" for value, name in (x.rsplit(" AS ", 1) for x in fields)]


def near_duplicate_lines(docs: DataFrame, edits: int = 1, least_chars: int = 20, step: int | None = None) -> DataFrame:
    """One row per distinct line of all texts (doc_id, text), with the class of lines that few edits join.

    Lines end at a newline and count as they are. Two lines link when at most ``edits`` single-character
    edits lie between them and both have ``least_chars`` characters or more; shorter lines link to
    nothing, as an edit makes them another line. With ``step``, the edits grow with the shorter line: one,
    and one more for each ``step`` characters, up to ``edits``. Returns line_id (a 64-bit hash of the
    line), class_id (the smallest line_id that it reaches over links), n_chars, n_lines (times it occurs)
    and first_doc_id (null if no such row has an id). A null text has no lines, an empty one an empty
    line. An empty table gives an empty result.
    """
    lines = docs.select("doc_id", F.explode(F.split("text", "\n")).alias("line")).select(
        "doc_id", "line", F.xxhash64("line").alias("node"), F.char_length("line").alias("n"))
    roots = _linked(lines, edits, least_chars, step)
    distinct = lines.groupBy("node").agg(F.first("n").alias("n_chars"), F.count("*").alias("n_lines"), F.min("doc_id").alias("first_doc_id"))
    return distinct.join(roots, "node", "left").select(
        F.col("node").alias("line_id"), F.coalesce("root", "node").alias("class_id"), "n_chars", "n_lines", "first_doc_id")


def deduplicate_lines(docs: DataFrame, edits: int = 1, least_chars: int = 20, step: int | None = None) -> DataFrame:
    """One row per line of every text (doc_id, text), with its class and whether it stays.

    Classes are those of ``near_duplicate_lines``. Returns doc_id, position (from 0), line_id, class_id and
    kept. One line of each class stays: that of the smallest doc_id, rows without an id last, and there the
    first. Of rows that repeat an id and a text, one keeps its lines.
    """
    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    return _placed(numbered, edits, least_chars, step).drop("row")


def remove_duplicate_lines(docs: DataFrame, edits: int = 1, least_chars: int = 20, step: int | None = None) -> DataFrame:
    """``docs`` with only those lines in ``text`` that ``deduplicate_lines`` keeps.

    Every row stays; a text that loses all its lines is empty, and a null text stays null.
    """
    numbered = reliable_checkpoint(docs.withColumn("row", F.monotonically_increasing_id()))
    kept = _placed(numbered.select("doc_id", "text", "row"), edits, least_chars, step).groupBy("row").agg(
        F.sort_array(F.collect_list(F.when(F.col("kept"), F.col("position")))).alias("kept_lines"))
    split = numbered.withColumn("all_lines", F.split("text", "\n")).join(kept, "row", "left")
    text = F.array_join(F.transform("kept_lines", lambda i: F.get("all_lines", i)), "\n")
    return split.withColumn("text", text).select(docs.columns)


def _placed(numbered: DataFrame, edits: int, least_chars: int, step: int | None) -> DataFrame:
    """``deduplicate_lines`` of rows (doc_id, text, row), with row."""
    lines = numbered.select("doc_id", "row", F.xxhash64("text").alias("text_key"), F.posexplode(F.split("text", "\n")).alias("position", "line"))
    lines = lines.withColumn("node", F.xxhash64("line"))
    roots = _linked(lines.select("line", "node", F.char_length("line").alias("n")), edits, least_chars, step)
    placed = reliable_checkpoint(lines.drop("line").join(roots, "node", "left").withColumn("class_id", F.coalesce("root", "node")).drop("root"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key", "row", "position")).alias("first")
    stays = placed.groupBy("class_id").agg(first).select("first.row", "first.position", F.lit(True).alias("stays"))
    # Joined by place, not by class, so that a common line's rows spread out.
    return placed.join(stays, ["row", "position"], "left").select(
        "doc_id", "row", "position", F.col("node").alias("line_id"), "class_id", F.coalesce("stays", F.lit(False)).alias("kept"))


def _linked(lines: DataFrame, edits: int, least_chars: int, step: int | None) -> DataFrame:
    """(node, root) of the lines (line, node, n) that link to others."""
    long = lines.where(F.col("n") >= least_chars)
    levels = [edits] if step is None else range(1, edits + 1)
    postings = links.shared_keys(segment_keys(long, edits, step))
    texts = links.screened(long.select("node", "line", "n"), postings.select("node").distinct(), "node").groupBy("node").agg(
        F.first("line").alias("line"), F.first("n").alias("n"))
    counts = [(F.col("n") - F.char_length(F.replace("line", F.lit(x), F.lit("")))).alias(f"n_{x}") for x in LETTERS]
    texts = reliable_checkpoint(texts.select("node", "line", "n", *counts))

    def may_link(x: str, y: str) -> Column:
        apart = [F.abs(F.col(f"{x}.n_{c}") - F.col(f"{y}.n_{c}")) for c in LETTERS]
        allowed = allowed_edits(F.least(F.col(f"{x}.n"), F.col(f"{y}.n")), edits, step)
        return (F.abs(F.col(f"{x}.n") - F.col(f"{y}.n")) <= allowed) & (sum(apart, F.lit(0)) <= 2 * allowed)

    def verify(pairs: DataFrame) -> DataFrame:
        for x in "ab":
            pairs = pairs.join(texts.select(F.col("node").alias(x), F.col("line").alias(f"line_{x}")), x)
        allowed = allowed_edits(F.least(F.char_length("line_a"), F.char_length("line_b")), edits, step)
        within = F.lit(False)
        for level in levels:
            within = F.when(allowed == level, within_edits("line_a", "line_b", level)).otherwise(within)
        return pairs.where(within).select("a", "b")

    return links.linked_components(postings, texts.drop("line"), may_link, verify)
