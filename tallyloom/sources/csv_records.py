"""Tokenising delivered CSV shards into records.

Spark spreads the files of the extract table, and the chunks of large ones, over tasks (``mapInPandas``).
Everything after the tokenising - header matching, typing, quarantine and counts - runs as DataFrame work.
"""

from __future__ import annotations

import re

import pandas as pd

_DELIM = re.compile(r",|\r?\n")

OK, QUOTING = "ok", "quoting"
OPEN, FAULT = "open", "fault"

RECORD_SCHEMA = (
    "file_id bigint, record_no int, line_no int, fields array<string>, n_fields int, raw_line string, status string"
)


def decode(content: bytes, encoding: str) -> str:
    if encoding == "utf-8-sig":
        return content.decode("utf-8-sig", errors="replace")
    if encoding == "utf-8":
        return content.decode("utf-8", errors="replace")
    return content.decode("cp1252", errors="replace")


def read_record(text: str, i: int) -> tuple[list[str], int, int, str]:
    """The record at ``i``: its fields, where it ends, where the next one starts, and its status.

    The status is OK, OPEN where a quote never closes, or FAULT where a closing quote is followed by anything
    but a comma or the record's end.
    """
    n, fields = len(text), []
    while True:
        if i < n and text[i] == '"':
            parts = []
            while True:
                k = text.find('"', i + 1)
                if k < 0:
                    return fields, n, n, OPEN
                parts.append(text[i + 1:k])
                if not text.startswith('"', k + 1):
                    break
                parts.append('"')
                i = k + 1
            fields.append("".join(parts))
            i = k + 1
            if i >= n:
                return fields, n, n, OK
            m = _DELIM.match(text, i)
            if m is None:
                return fields, i, i, FAULT
        else:
            m = _DELIM.search(text, i)
            if m is None:
                fields.append(text[i:])
                return fields, n, n, OK
            fields.append(text[i:m.start()])
        i = m.end()
        if m.group() != ",":
            return fields, m.start(), i, OK


def lines_from(text: str, record_no: int, line_no: int):
    """Every physical line as a record of its own, for what follows a quoting fault."""
    lines = text.split("\n")
    for offset, raw in enumerate(lines[:-1] if text.endswith("\n") else lines):
        yield record_no + offset, line_no + offset, None, raw[:-1] if raw.endswith("\r") else raw, QUOTING


def tokenize(text: str, line: int = 1):
    """Yield (record_no, line_no, fields, raw_line, status) for every record of a text that starts with one.

    Comma separated, double-quote quoting with doubled quotes inside, records ended by CRLF or LF outside
    quotes. From the first quoting fault on, every physical line is a record with status 'quoting'.
    """
    i, record_no = 0, 0
    while i < len(text):
        fields, end, after, status = read_record(text, i)
        if status != OK:
            yield from lines_from(text[i:], record_no, line)
            return
        yield record_no, line, fields, text[i:end], OK
        line += text.count("\n", i, after)
        i, record_no = after, record_no + 1


_COLUMNS = ("file_id", "record_no", "line_no", "fields", "n_fields", "raw_line", "status")


def _frame(out: dict) -> pd.DataFrame:
    frame = pd.DataFrame(out)
    frame["n_fields"] = frame["n_fields"].astype("Int32")
    return frame


def records_of_sections(batches, chunk_rows: int = 50_000):
    """mapInPandas body: sections that start with a record to record rows, in bounded chunks.

    A section has file_id, chunk, encoding, content, the line_no it starts on, and whether it is faulty, that is, behind a
    quoting fault. Record numbers count from 0 in each section.
    """
    columns = (*_COLUMNS, "chunk")
    out = {k: [] for k in columns}
    for batch in batches:
        for section in batch.itertuples():
            text = decode(bytes(section.content) if section.content is not None else b"", section.encoding)
            line = int(section.line_no)
            for record_no, line_no, fields, raw, status in lines_from(text, 0, line) if section.faulty else tokenize(text, line):
                n_fields = len(fields) if fields is not None else None
                for k, v in zip(columns, (section.file_id, record_no, line_no, fields, n_fields, raw, status, section.chunk), strict=True):
                    out[k].append(v)
                if len(out["file_id"]) >= chunk_rows:
                    yield _frame(out)
                    out = {k: [] for k in columns}
    if out["file_id"]:
        yield _frame(out)
