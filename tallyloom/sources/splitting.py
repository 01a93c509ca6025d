"""Reading one large CSV file by many tasks.

A file is cut behind line breaks. A cut may fall into a quoted field, which no task can see from its own chunk.
So each chunk is probed under both assumptions: that it starts a record, and that it starts inside quotes. One
short pass over the probes of a file, a row per chunk, then settles which holds. The beginning of a chunk that
still belongs to an earlier record is moved there, and every chunk is read on its own. Records, line numbers and
faults are those of reading the file from its start.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import bounded_broadcast
from ..session import reliable_checkpoint
from .csv_records import FAULT, OK, OPEN, RECORD_SCHEMA, read_record, records_of_sections

CHUNK_BYTES = 32 << 20
BOM = b"\xef\xbb\xbf"
PROBE = "file_id bigint, chunk bigint, size bigint, n_lines bigint, state string, head bigint, head_lines bigint, head_state string"
SETTLED = "file_id bigint, chunk bigint, size bigint, head bigint, owner bigint, line_no bigint, faulty boolean"


def end_state(text: str, i: int) -> str:
    """How a text ends that starts a record at ``i``: OK behind a record, OPEN inside quotes, or at a FAULT."""
    state = OK
    while i < len(text) and state == OK:
        _, _, i, state = read_record(text, i)
    return state


def probe(text: str) -> tuple[str, int, str]:
    """The end state if ``text`` starts a record; and if it starts inside quotes, where that record ends, and the end state.

    The place is the text's length where the quotes don't close, and -1 where the record has a fault.
    """
    _, _, first, state = read_record('"' + text, 0)
    if state == OPEN:
        return end_state(text, 0), len(text), OPEN
    return end_state(text, 0), *((-1, FAULT) if state == FAULT else (first - 1, end_state(text, first - 1)))


def probe_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for file_id, chunk, content in zip(batch["file_id"], batch["chunk"], batch["content"], strict=True):
            # Quotes, commas and line breaks are single bytes in all encodings, so bytes serve as characters.
            content = bytes(content)
            skipped = len(BOM) if chunk == 0 and content.startswith(BOM) else 0
            text = content[skipped:].decode("latin-1")
            state, head, head_state = probe(text)
            rows.append((file_id, chunk, len(content), text.count("\n"), state, head, text.count("\n", 0, max(head, 0)), head_state))
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in PROBE.split(", ")])


def settle(chunks: pd.DataFrame) -> pd.DataFrame:
    """From one file's probes: where each chunk's own records start, on which line, and whose record comes before them."""
    chunks = chunks.sort_values("chunk").reset_index(drop=True)
    head, owner, faulty = [0] * len(chunks), chunks["chunk"].tolist(), [False] * len(chunks)
    lines = (chunks["n_lines"].cumsum() - chunks["n_lines"] + 1).tolist()
    state, opened, inside = OK, 0, []
    for i, c in enumerate(chunks.itertuples()):
        if state == OPEN and c.head >= 0:
            head[i], owner[i] = c.head, opened
            lines[i] += c.head_lines
            inside.append(i)
            if c.head_state == OPEN and c.head == c.size:
                continue
            state, opened, inside = c.head_state, c.chunk, []
        elif state == OK:
            state, opened = c.state, c.chunk
        else:
            # The record that an earlier chunk opened has a fault, or there was one before.
            inside.append(i)
            state = FAULT
        if state == FAULT:
            faulty[i + 1:] = [True] * (len(chunks) - i - 1)
            break
    for i in inside:  # never closed, or at fault
        lines[i] -= chunks["head_lines"][i] if head[i] else 0
        head[i], owner[i], faulty[i] = 0, chunks["chunk"][i], True
    return pd.DataFrame({"file_id": chunks["file_id"], "chunk": chunks["chunk"], "size": chunks["size"], "head": head, "owner": owner,
                         "line_no": lines, "faulty": faulty})


def split_contents(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """(file_id, encoding, chunk, content): files cut behind the first line break after each ``chunk_bytes``."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_id, encoding, content in zip(batch["file_id"], batch["encoding"], batch["content"], strict=True):
                start, chunk = 0, 0
                while start < len(content):
                    end = content.find(b"\n", start + chunk_bytes) + 1 or len(content)
                    yield pd.DataFrame({"file_id": [file_id], "encoding": [encoding], "chunk": [chunk], "content": [content[start:end]]})
                    start, chunk = end, chunk + 1

    return files.select("file_id", "encoding", "content").mapInPandas(split, "file_id bigint, encoding string, chunk bigint, content binary")


def chunk_records(chunks: DataFrame) -> DataFrame:
    """The records of files given in chunks (file_id, encoding, chunk, content), as ``file_records`` returns them.

    ``chunk`` grows along a file, from 0, and every chunk but a file's last ends with a line break. One record has to fit
    into a task's memory.
    """
    chunks = reliable_checkpoint(chunks.repartition("file_id", "chunk"))
    probes = chunks.select("file_id", "chunk", "content").mapInPandas(probe_chunks, PROBE)
    settled = reliable_checkpoint(probes.groupBy("file_id").applyInPandas(settle, SETTLED))
    placed = chunks.join(bounded_broadcast(settled), ["file_id", "chunk"])

    heads = placed.filter("head > 0").groupBy("file_id", F.col("owner").alias("chunk")).agg(
        F.array_sort(F.collect_list(F.struct("chunk", F.expr("substring(content, 1, int(head))").alias("part")))).alias("rest"))
    rest = F.aggregate("rest", F.lit(b""), lambda whole, r: F.concat(whole, r["part"]))
    sections = placed.join(heads, ["file_id", "chunk"], "left").select(
        "file_id", "chunk", "encoding", "line_no", "faulty",
        F.concat(F.expr("substring(content, int(head) + 1)"), F.coalesce(rest, F.lit(b""))).alias("content"))
    read = reliable_checkpoint(sections.mapInPandas(records_of_sections, f"{RECORD_SCHEMA}, chunk bigint"))

    before = Window.partitionBy("file_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    counts = read.groupBy("file_id", "chunk").agg(F.count("*").alias("n"))
    offsets = counts.select("file_id", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    return read.join(bounded_broadcast(offsets), ["file_id", "chunk"]).withColumn(
        "record_no", (F.col("record_no") + F.col("earlier")).cast("int")).select(*[c.split()[0] for c in RECORD_SCHEMA.split(", ")])


def stored_chunks(spark: SparkSession, paths: list[str], encoding: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """(file_id, encoding, chunk, content) of files on storage; several tasks read a large file.

    ``file_id`` is a hash of the path. Spark deals out a file in blocks; ``chunk`` is the block's start and a running number.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.xxhash64("_metadata.file_path").alias("file_id"), F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("line"))

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[bytes] = []
        size, of, n = 0, None, 0

        def chunk() -> pd.DataFrame:
            file_id, block = of
            return pd.DataFrame({"file_id": [file_id], "encoding": [encoding], "chunk": [block * 4096 + n],
                                 "content": [b"\n".join(held) + b"\n"]})

        for batch in batches:
            for *place, line in zip(batch["file_id"], batch["block"], batch["line"], strict=True):
                if held and (place != of or size >= chunk_bytes):
                    yield chunk()
                    n = n + 1 if place == of else 0
                    held, size = [], 0
                of = place
                held.append(line)
                size += len(line) + 1
        if held:
            yield chunk()

    return lines.mapInPandas(gather, "file_id bigint, encoding string, chunk bigint, content binary")
