"""Drop lines that many documents repeat, with two Bloom filters before any exact check."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import stored, table

#: Lines with shorter keys (in code points) are never dropped.
MIN_CHARS = 40
#: A key in at least so many documents loses all its lines but those of one document.
MIN_DOCS = 5
#: Bits of each filter. This alone bounds what is broadcast (8 MB). A fuller filter lets more
#: lines through to the exact check and never loses one.
FILTER_BITS = 1 << 26
HASHES = 3
SEGMENT_BYTES = 1 << 16
WHITE = " \t\n\x0b\x0c\r"


def line_keys(text: str | None, min_chars: int = MIN_CHARS) -> dict[bytes, list[int]]:
    """Line numbers by key: the line without outer white space, ASCII letters lower-cased."""
    keys: dict[bytes, list[int]] = {}
    for number, line in enumerate((text or "").split("\n")):
        if len(line) >= min_chars and len(line := line.strip(WHITE)) >= min_chars:
            keys.setdefault(line.encode().lower(), []).append(number)
    return keys


def bit_positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    """HASHES positions for each 64-bit hash."""
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return (hashes + np.arange(HASHES, dtype=np.uint64)[:, None] * step) % np.uint64(bits)


def contains(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = bit_positions(hashes, len(bits) * 8)
    return ((bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)


def insert(bits: np.ndarray, hashes: np.ndarray) -> None:
    at = bit_positions(hashes, len(bits) * 8).ravel()
    np.bitwise_or.at(bits, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))


def repeat_filter(docs: DataFrame, min_chars: int = MIN_CHARS, bits: int = FILTER_BITS) -> np.ndarray:
    """A Bloom filter that holds the hash of every key that two or more documents may share.

    Each task fills one filter with the keys it has seen and another with those seen twice. Two
    tasks' filters merge bit by bit: seen twice is what either has twice or both have once. A key
    that recurs is thus never missed. Filters travel in segments, merged one at a time.
    """
    segment = min(SEGMENT_BYTES, bits // 8)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            found = [xxhash.xxh3_64_intdigest(k) for t in batch.column(0).to_pylist() for k in line_keys(t, min_chars)]
            keys, times = np.unique(np.array(found, dtype=np.uint64), return_counts=True)
            insert(twice, keys[(times > 1) | contains(once, keys)])
            insert(once, keys)
        for i in range(bits // 8 // segment):
            part = slice(i * segment, (i + 1) * segment)
            if once[part].any():
                yield pa.record_batch([pa.array([i], pa.int32()), pa.array([once[part].tobytes()]), pa.array([twice[part].tobytes()])],
                                      names=["segment", "once", "twice"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, once, twice = None, None, None

        def done() -> pa.RecordBatch:
            return pa.record_batch([pa.array([at], pa.int32()), pa.array([twice.tobytes()])], names=["segment", "twice"])

        for batch in batches:
            for i, a, b in zip(*(c.to_pylist() for c in batch.columns)):
                a, b = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
                if i != at:
                    if at is not None:
                        yield done()
                    at, once, twice = i, a, b
                else:
                    once, twice = once | a, twice | b | (once & a)
        if at is not None:
            yield done()

    parts = (docs.select("text").mapInArrow(fill, "segment int, once binary, twice binary")
             .repartition("segment").sortWithinPartitions("segment").mapInArrow(merge, "segment int, twice binary"))
    whole = np.zeros(bits // 8, np.uint8)
    for row in parts.toLocalIterator():
        whole[row.segment * segment:(row.segment + 1) * segment] = np.frombuffer(row.twice, np.uint8)
    return whole


def suspects(docs: DataFrame, min_chars: int = MIN_CHARS, bits: int = FILTER_BITS) -> DataFrame:
    """(``doc``, ``mark``, ``key``, ``lines``) for the keys of each document that pass the filter.

    ``key`` is a 128-bit cryptographic digest, so equal digests mean equal keys.
    """
    filled = docs.sparkSession.sparkContext.broadcast(repeat_filter(docs, min_chars, bits).tobytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = np.frombuffer(filled.value, np.uint8)
        for batch in batches:
            rows = [(doc, mark, key, lines) for doc, mark, text in zip(*(c.to_pylist() for c in batch.columns))
                    for key, lines in line_keys(text, min_chars).items()]
            passed = contains(twice, np.array([xxhash.xxh3_64_intdigest(r[2]) for r in rows], dtype=np.uint64))
            rows = [rows[i] for i in np.flatnonzero(passed)]
            yield pa.record_batch([
                pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                pa.array([blake2b(r[2], digest_size=16).digest() for r in rows], pa.binary()),
                pa.array([r[3] for r in rows], pa.list_(pa.int32()))], names=["doc", "mark", "key", "lines"])

    return docs.select("doc", "mark", "text").mapInArrow(run, "doc bigint, mark bigint, key binary, lines array<int>")


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS,
                        bits: int = FILTER_BITS) -> DataFrame:
    """(``doc_id``, ``text``, ``n_lines``, ``n_dropped``) for each row of ``docs`` (``doc_id``, ``text``).

    A key of at least ``min_chars`` code points found in at least ``min_docs`` documents loses its
    lines everywhere except in the document with the largest ``doc_id``. Only lines that the
    filter suspects are shuffled, as digests, for the exact count. ``n_lines`` counts the lines
    before dropping. A null or empty text is one empty line. A null ``doc_id`` ranks below all ids,
    and all rows without an id count as one document, as do rows that share an id.
    """
    lowest = F.lit(-(1 << 63)).cast("bigint")
    own = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text",
                      F.coalesce(F.col("doc_id").cast("bigint"), lowest).alias("doc"), F.xxhash64("text").alias("mark"))
    maybe = stored(suspects(own, min_chars, bits), "suspects")
    # stored, so that the join below can split a key that very many documents share
    repeated = stored(maybe.groupBy("key").agg(F.count_distinct("doc").alias("n"), F.max("doc").alias("keeper"))
                      .filter(F.col("n") >= min_docs).select("key", "keeper"), "repeated")
    drops = (maybe.join(repeated, "key").filter("doc <> keeper").groupBy("doc", "mark")
             .agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("lines")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, gone = [], [], []
            for text, dropped in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                lines = (text or "").split("\n")
                drop = set(dropped or ())
                texts.append("\n".join(x for i, x in enumerate(lines) if i not in drop) if drop else text or "")
                counts.append(len(lines))
                gone.append(len(drop))
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64()),
                                   pa.array(gone, pa.int64())], names=["doc_id", "text", "n_lines", "n_dropped"])

    return (own.join(drops, ["doc", "mark"], "left").select("doc_id", "text", "lines")
            .mapInArrow(run, "doc_id bigint, text string, n_lines bigint, n_dropped bigint"))


def documents_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove boilerplate lines that documents share; report what each document lost."""
    return drop_repeated_lines(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
