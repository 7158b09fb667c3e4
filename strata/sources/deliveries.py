"""Gzip-compressed objects delivered as bytes: their lines, and which of them can't be read.

An object is read as a whole or not at all, so it is unpacked once to check it and once for its lines.
Both passes stream, and hold no more than the packed bytes and a batch of lines. For objects of many
megabytes, lower ``spark.sql.execution.arrow.maxRecordsPerBatch``.
"""

from __future__ import annotations

import codecs
import gzip
import io
import zlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.csv import INVALID_BYTES

LINES_PER_BATCH = 10_000
_CHUNK_BYTES = 1 << 20


def unpack_error(content: bytes) -> str | None:
    """Why the bytes are no complete, undamaged gzip data; None if they are, or if there are none."""
    if not content:
        return None
    try:
        with gzip.GzipFile(fileobj=io.BytesIO(content)) as f:
            while f.read(_CHUNK_BYTES):
                pass
    except (OSError, EOFError, zlib.error) as e:
        return f"{type(e).__name__}: {e}"
    return None


codecs.register_error("strata-invalid-bytes", lambda e: (INVALID_BYTES, e.end))


def text_of(line: bytes) -> str:
    """A line as text, with :data:`INVALID_BYTES` wherever its bytes are not UTF-8."""
    return line.decode("utf-8", "strata-invalid-bytes")


def checked(objects: DataFrame) -> DataFrame:
    """``file_id``, ``error`` (NULL for readable objects) of objects given as ``file_id`` and ``content``."""
    def check(batches):
        for pdf in batches:
            yield pd.DataFrame({"file_id": pdf["file_id"], "error": [unpack_error(c) for c in pdf["content"]]})

    return objects.select("file_id", "content").mapInPandas(check, "file_id long, error string")


def lines(objects: DataFrame) -> DataFrame:
    """``file_id``, ``line_no`` (1-based) and ``text`` of readable objects; several gzip members are one text."""
    def unpack(batches):
        for pdf in batches:
            for file_id, content in zip(pdf["file_id"], pdf["content"]):
                texts, first = [], 1
                with gzip.GzipFile(fileobj=io.BytesIO(content or b"")) as f:
                    for line in f:
                        texts.append(text_of(line.removesuffix(b"\n")))
                        if len(texts) == LINES_PER_BATCH:
                            yield _numbered(file_id, first, texts)
                            texts, first = [], first + LINES_PER_BATCH
                if texts:
                    yield _numbered(file_id, first, texts)

    readable = objects.where(F.length("content") > 0)
    return readable.select("file_id", "content").mapInPandas(unpack, "file_id long, line_no long, text string")


def _numbered(file_id: int, first: int, texts: list[str]) -> pd.DataFrame:
    return pd.DataFrame({"file_id": file_id, "line_no": range(first, first + len(texts)), "text": texts})
