"""Mixing sources to target weights in fixed-length token blocks, with DataFrame functions only.

The words of each source are laid end to end and cut into blocks. Every source gets the draws that
its target needs. Each draw falls into a pseudorandom output shard, so the shards' source counts are
multinomial while the totals stay exact. A draw's number maps through its source's pseudorandom
permutation to a block index, anew for each pass over the source, and blocks are joined by index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyloom.llm.texts import SPACES, full_text
from tallyloom.session import reliable_checkpoint

BLOCK_WORDS = 64
MOST_PASSES = 3
ROWS_PER_CHUNK = 10_000
DRAWS_PER_TASK = 250_000
#: Primes below 2^31. Multiplying by one that doesn't divide the block count permutes the indexes.
STRIDES = (2147483647, 2147483629, 2147483587, 2147483579, 2147483563, 2147483549)
DIGIT = 1 << 20  # indexes are multiplied in two digits, so that up to 2^42 blocks a source don't overflow


def word_count() -> Column:
    """Number of words between ASCII spaces; null has none."""
    return F.coalesce(F.regexp_count(F.col("text"), F.lit(f"[^{SPACES}]+")), F.lit(0)).cast("long")


def capped_targets(sizes: list[int], weights: list[float], most: int = MOST_PASSES) -> list[float]:
    """Share the total of all sizes by weight; what exceeds ``most`` times a source's size goes to the others."""
    target, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(sum(sizes))
    while open_:
        weight = sum(weights[i] for i in open_)
        over = {i for i in open_ if left * weights[i] / weight > most * sizes[i]}
        for i in over or open_:
            target[i] = float(most * sizes[i]) if over else left * weights[i] / weight
        if not over:
            break
        open_ -= over
        left = float(sum(sizes)) - sum(target[i] for i in range(len(sizes)) if i not in open_)
    return target


def mix(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), output_shards: int = 64,
        seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Mix all words of ``docs`` (doc_id, text, source); returns (documents, draws).

    Sources in code point order, null last, take ``weights`` in turn, repeating. The mix has as many
    words as the input, and no source is passed over more than three times.

    documents: one row per input row, repeated rows too, with doc_id, source, source_rank, ``tie`` (hash of
    the whole row), ``nth`` and ``chunk`` (which tell equal rows apart), size, source_size, target, taken,
    ``spans`` (first word, words, times taken and block of each of its parts) and ``output_shards``, those
    that hold some of its words. A null or empty text has size 0, no spans and no shards. draws: one row per drawn block with source_rank, output_shard and block.
    Reruns give the same mix. An empty table gives empty results.
    """
    spark = docs.sparkSession
    hashed = [F.col(f"`{n}`") for n, kind in docs.dtypes if not kind.startswith("map")]
    row = reliable_checkpoint(docs.select("doc_id", "source", word_count().alias("size"), F.xxhash64(*hashed).alias("tie")))
    # One row per source reaches the driver.
    found = row.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    found.sort(key=lambda r: (r.source is None, (r.source or "").encode()))
    targets = capped_targets([r["size"] for r in found], [weights[i % len(weights)] for i in range(len(found))])
    plan = []
    for rank, (r, target) in enumerate(zip(found, targets, strict=True)):
        blocks = -(-r["size"] // BLOCK_WORDS)
        draws = min(round(target * blocks / r["size"]), MOST_PASSES * blocks) if blocks else 0
        plan.append((rank, r.source, r["size"], target, blocks, draws))
    sources = spark.createDataFrame(
        plan, "source_rank int, source string, source_size long, target double, blocks long, draws long")
    chunks = -(-sum(r["rows"] for r in found) // ROWS_PER_CHUNK) or 1

    located = _word_offsets(row.join(F.broadcast(sources), row.source.eqNullSafe(sources.source)).drop(sources.source), chunks)
    first, last = F.col("start"), F.col("start") + F.col("size")
    parts = located.select("*", F.explode(F.when(F.col("size") > 0, F.sequence(
        F.floor(first / BLOCK_WORDS), F.floor((last - 1) / BLOCK_WORDS))).otherwise(F.array(F.lit(-1).cast("long")))).alias("block"))
    begin = F.greatest(first, F.col("block") * BLOCK_WORDS)
    parts = parts.withColumn("from", begin - first).withColumn(
        "words", F.least(last, (F.col("block") + 1) * BLOCK_WORDS) - begin)

    tasks = -(-sum(p[5] for p in plan) // DRAWS_PER_TASK) or 1
    draws = _draws(sources, output_shards, seed, tasks)
    times = draws.groupBy("source_rank", "block").agg(F.count("*").alias("times"), F.collect_set("output_shard").alias("shards"))
    # The draws stem from one row per source, so Spark would take them for few and broadcast them.
    taken = parts.join(times.hint("merge"), ["source_rank", "block"], "left")
    span = F.when(F.col("times") > 0, F.struct("from", "words", "times", "block"))
    documents = taken.groupBy("doc_id", "source", "source_rank", "tie", "chunk", "nth", "size", "source_size", "target").agg(
        F.sum(F.when(F.col("times") > 0, F.col("words") * F.col("times")).otherwise(0)).alias("taken"),
        F.array_sort(F.collect_list(span)).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("shards")))).alias("output_shards"))
    return documents, draws


def _word_offsets(row: DataFrame, chunks: int) -> DataFrame:
    """Add ``start``, the row's first word in its source. A source is cut into chunks, so none runs in one task."""
    row = row.withColumn("chunk", F.pmod(F.xxhash64("tie"), F.lit(chunks)).cast("int"))
    totals = row.groupBy("source_rank", "chunk").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source_rank").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("source_rank", "chunk", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("source_rank", "chunk").orderBy("tie", "doc_id")
    row = row.withColumn("nth", F.row_number().over(within)).withColumn(
        "start", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    return row.join(bases, ["source_rank", "chunk"]).withColumn("start", F.col("start") + F.col("base")).drop("base")


def _draws(sources: DataFrame, output_shards: int, seed: int, tasks: int) -> DataFrame:
    """Every draw's output shard and block index."""
    step = 4096
    runs = sources.where("draws > 0").select(
        "source_rank", "blocks", "draws", F.explode(F.sequence(F.lit(0).cast("long"), F.col("draws") - 1, F.lit(step).cast("long"))).alias("run"))
    draw = runs.repartition(tasks, "source_rank", "run").select(
        "source_rank", "blocks", F.explode(F.sequence("run", F.least(F.col("run") + step, F.col("draws")) - 1)).alias("draw"))
    turn = F.floor(F.col("draw") / F.col("blocks"))
    random = F.xxhash64(F.lit(seed), "source_rank", turn)
    block = permuted(F.pmod(F.col("draw"), F.col("blocks")), F.col("blocks"), random)
    return draw.select("source_rank", F.pmod(F.xxhash64(F.lit(seed), "source_rank", "draw"), F.lit(output_shards)).cast("int").alias("output_shard"),
                       block.alias("block"))


def permuted(index: Column, blocks: Column, random: Column) -> Column:
    """``index`` (0 to blocks - 1) under a permutation that the number ``random`` picks."""
    strides = F.filter(F.array(*[F.lit(p).cast("long") for p in STRIDES]), lambda p: blocks % p != 0)
    stride = F.element_at(strides, (F.pmod(random, F.size(strides)) + 1).cast("int"))
    high = F.floor(index / DIGIT) * stride % blocks * DIGIT
    return (high % blocks + index % DIGIT * stride + F.pmod(random, blocks)) % blocks


def packed_blocks(docs: DataFrame, documents: DataFrame, draws: DataFrame) -> DataFrame:
    """The mix as training blocks: one row per draw with output_shard, source, block and text.

    A block has BLOCK_WORDS words parted by single spaces, the last one of a source perhaps fewer. ``documents``
    and ``draws`` are the results of ``mix`` over ``docs``. Write it partitioned by output_shard to get the shards.
    """
    hashed = [F.col(f"`{n}`") for n, kind in docs.dtypes if not kind.startswith("map")]
    texts = docs.select(F.xxhash64(*hashed).alias("tie"), "text").dropDuplicates(["tie"])
    words = documents.where("taken > 0").join(texts, "tie").withColumn(
        "word", F.regexp_extract_all("text", F.lit(f"([^{SPACES}]+)"), F.lit(1)))
    pieces = words.select("source_rank", "source", "chunk", "nth", F.explode(F.expr(
        "transform(spans, s -> struct(s.block, array_join(slice(word, cast(s.from + 1 as int), cast(s.words as int)), ' ') AS text))")).alias("piece"))
    blocks = pieces.groupBy("source_rank", F.col("piece.block").alias("block")).agg(
        F.first("source").alias("source"), F.array_sort(F.collect_list(F.struct("chunk", "nth", "piece.text"))).alias("pieces"))
    return draws.join(blocks.hint("merge"), ["source_rank", "block"]).select(
        "output_shard", "source", "block", F.array_join("pieces.text", " ").alias("text"))


def mixed_texts(docs: DataFrame, documents: DataFrame) -> DataFrame:
    """The mix as rows with the columns of ``docs``: a document once for each time it is taken.

    A copy of which all parts are taken has the whole text as it was; another has the words of its taken
    parts. ``documents`` is the first result of ``mix`` over the same rows; documents taken nowhere drop
    out. ``n_chars``, where present, is set to the new length.
    """
    names = docs.columns
    hashed = [F.col(f"`{n}`") for n, kind in docs.dtypes if not kind.startswith("map")]
    # Equal rows share one text; each still has a row of its own in documents.
    texts = docs.select(F.xxhash64(*hashed).alias("tie"), F.struct(*[F.col(f"`{n}`") for n in names]).alias("doc")).groupBy("tie").agg(
        F.first("doc").alias("doc"))
    copies = documents.where("taken > 0").select("tie", "size", "spans", F.explode(
        F.sequence(F.lit(1).cast("long"), F.array_max(F.col("spans.times")))).alias("copy"))
    copies = copies.select("tie", "size", F.expr("filter(spans, s -> s.times >= copy)").alias("spans"))
    joined = copies.join(texts, "tie").withColumn(
        "whole", F.expr("aggregate(spans, 0L, (n, s) -> n + s.words)") == F.col("size"))
    words = joined.withColumn("word", F.when(~F.col("whole"), F.regexp_extract_all(
        F.col("doc.text"), F.lit(f"([^{SPACES}]+[{SPACES}]*)"), F.lit(1))))
    text = F.when(F.col("whole"), F.col("doc.text")).otherwise(
        F.expr("array_join(flatten(transform(spans, s -> slice(word, cast(s.from + 1 as int), cast(s.words as int)))), '')"))
    out = words.withColumn("mixed", text)
    new = {"text": F.col("mixed"), "n_chars": F.length("mixed").cast("long")}
    return out.select(*[new.get(n, F.col("doc")[n]).alias(n) for n in names])
