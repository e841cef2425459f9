"""Splitting text that holds JSON values written back to back.

Rating-band dump files hold whole match documents with no separator between
them.  Spark's JSON reader stops after the first value, so the boundaries
are found here with the standard decoder, which never mistakes a brace or
``}{`` inside a string for a boundary.  Only the boundaries are found in
Python; the document text is handed back to Spark for typed parsing.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import types as T

_WHITESPACE = " \t\n\r"
# Documents leave a task in batches of about this many characters.
BATCH_CHARS = 1 << 22

SPLIT_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("doc_pos", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("is_tail", T.BooleanType()),
])


def read_values(text: str) -> Iterator[tuple[int, str, bool]]:
    """The JSON values of ``text``, read one after another from the start, as
    ``(offset, text, is_tail)``; an unreadable rest comes last, as the tail."""
    decoder = json.JSONDecoder()
    pos, end = 0, len(text)
    while True:
        while pos < end and text[pos] in _WHITESPACE:
            pos += 1
        if pos >= end:
            return
        try:
            _, stop = decoder.raw_decode(text, pos)
        except (ValueError, RecursionError):  # cut off, or nested beyond reading
            yield pos, text[pos:], True
            return
        yield pos, text[pos:stop], False
        pos = stop


def split_values(text: str) -> tuple[list[tuple[int, str]], int | None]:
    """The complete JSON values of ``text`` as ``(offset, text)``, and the
    offset of an unreadable tail (None when the text ends cleanly)."""
    values = list(read_values(text))
    tail = values.pop()[0] if values and values[-1][2] else None
    return [(offset, value) for offset, value, _ in values], tail


def _split_rows(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
    """Output rows from tuples of the file's row in ``batch``, position, offset, text and ``is_tail``."""
    file, *columns = zip(*rows, strict=True)
    file = pa.array(file, pa.int64())
    kinds = (pa.int32(), pa.int64(), pa.string(), pa.bool_())
    return pa.RecordBatch.from_arrays(
        [batch["path"].take(file), batch["landed_at"].take(file),
         *[pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]], SPLIT_SCHEMA.fieldNames())


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: one output row per value and per unreadable tail.

    Files are split one at a time, and their values leave in batches of about
    BATCH_CHARS characters, so memory doesn't grow with the files of a batch.
    """
    for batch in batches:
        rows, chars = [], 0
        for file, content in enumerate(batch["content"]):
            for i, value in enumerate(read_values(content.as_py() or "")):
                rows.append((file, i, *value))
                chars += len(value[1])
                if chars >= BATCH_CHARS:
                    yield _split_rows(batch, rows)
                    rows, chars = [], 0
        if rows:
            yield _split_rows(batch, rows)
