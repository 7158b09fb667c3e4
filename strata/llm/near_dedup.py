"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import components, stored, table

#: Fingerprints that differ in at most this many bits are linked.
MAX_BITS = 2
SHINGLE_WORDS = 3
#: The 64 bits are cut into this many bytes. Two fingerprints that differ in MAX_BITS bits
#: agree on all but MAX_BITS of them.
PARTS = 8


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of UTF-8 text: a bit is set if it is set in over half the shingle hashes.

    ASCII letters are lower-cased and words end at ASCII white space. A text of fewer words than
    a shingle has is one shingle; a text without words gives 0.
    """
    found = text.lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) > words else [b" ".join(found)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start:start + 65536].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(``doc_id``, ``fp``: the fingerprint as bigint) for each row of ``docs``; a null text is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(t or b"", words) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(np.array(fps, dtype=np.uint64).view(np.int64))],
                                  names=["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, fp bigint")


class BKTree:
    """Fingerprints by Hamming distance: a child hangs under its distance to its parent."""

    def __init__(self) -> None:
        self._root: tuple | None = None

    def add(self, fp: int, value: int) -> None:
        if self._root is None:
            self._root = (fp, value, {})
            return
        node = self._root
        while True:
            d = (node[0] ^ fp).bit_count()
            child = node[2].get(d)
            if child is None:
                node[2][d] = (fp, value, {})
                return
            node = child

    def within(self, fp: int, radius: int) -> Iterator[int]:
        """Values of the fingerprints at most ``radius`` bits away.

        By the triangle inequality only edges from d - radius to d + radius can lead to one.
        """
        todo = [self._root] if self._root else []
        while todo:
            other, value, children = todo.pop()
            d = (other ^ fp).bit_count()
            if d <= radius:
                yield value
            for edge in range(d - radius, d + radius + 1):
                if edge in children:
                    todo.append(children[edge])


def shard_links(fps: list[int], docs: list[int], radius: int) -> list[tuple[int, int]]:
    """(document, smallest linked document) within one shard, by a search of its BK-tree."""
    root = {d: d for d in docs}

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    tree = BKTree()
    for fp, doc in zip(fps, docs):
        for other in tree.within(fp, radius):
            a, b = find(doc), find(other)
            if a != b:
                root[max(a, b)] = min(a, b)
        tree.add(fp, doc)
    return [(d, r) for d in docs if (r := find(d)) != d]


def links(fps: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Edges (``a``, ``b``) that connect all fingerprints within ``radius`` bits of each other.

    ``fps``: distinct ``fp`` with one document ``doc`` each. A tree over all fingerprints would
    grow with the data, so it is neither built nor broadcast. Two fingerprints within the radius agree
    on at least 8 - radius of their bytes. Each choice of that many bytes is a shard key, and a
    fingerprint goes to the shards it shares with its neighbours. Those of a shard differ in
    8 * radius bits at most: for radius 2 a shard's tree has at most 65,536 nodes, whatever the data.
    """
    masks = [sum(0xFF << (8 * i) for i in kept) for kept in combinations(range(PARTS), PARTS - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = fps.select("fp", "doc", F.explode(F.array(*[
        F.struct(F.lit(i).cast("tinyint").alias("t"), F.col("fp").bitwiseAND(F.lit(m)).alias("k"))
        for i, m in enumerate(signed)])).alias("s")).select("s.t", "s.k", "fp", "doc")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((4, 0), dtype=np.int64)
        for batch in (*batches, None):
            if batch is not None:
                rest = np.hstack([rest, np.array([c.to_numpy(zero_copy_only=False) for c in batch.columns], dtype=np.int64)])
            cuts = np.flatnonzero((np.diff(rest[0]) != 0) | (np.diff(rest[1]) != 0)) + 1
            whole = rest.shape[1] if batch is None else int(cuts[-1]) if len(cuts) else 0
            edges = [0, *cuts.tolist(), rest.shape[1]]
            found: list[tuple[int, int]] = []
            for i in np.flatnonzero(np.diff(edges) > 1):
                lo, hi = edges[i], edges[i + 1]
                if hi <= whole:
                    found += shard_links((rest[2, lo:hi].view(np.uint64)).tolist(), rest[3, lo:hi].tolist(), radius)
            rest = rest[:, whole:]
            if found:
                a, b = zip(*found)
                yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return keyed.repartition("t", "k").sortWithinPartitions("t", "k").mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """(``doc_id``, ``fingerprint``, ``component_id``) for each row of ``docs`` (``doc_id``, ``text``).

    Documents are linked if their fingerprints differ in at most ``radius`` bits; the component is
    the smallest ``doc_id`` reachable. Exact copies meet as one fingerprint before any search.
    Null and empty texts have fingerprint 0 and are linked like others. Repeated rows each come
    out. A null ``doc_id`` belongs to the component of its fingerprint and never names one; the
    component is null if no document of it has an id. Other columns are ignored.
    """
    marked = stored(fingerprints(docs, words), "fingerprints")
    reps = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("doc")), "representatives")
    roots = components(links(reps.filter("doc is not null"), radius))
    named = reps.join(roots, reps.doc == roots.node, "left").select("fp", F.coalesce("root", "doc").alias("component_id"))
    return marked.join(named, "fp", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` names its component: one document of each group.

    Rows that share a ``doc_id`` count as one document and stay or go together; rows of a component
    without any id stay.
    """
    gone = near_duplicates(docs, words, radius).filter("doc_id <> component_id or (doc_id is null and component_id is not null)")
    return docs.join(gone.select(F.col("doc_id").alias("__gone")).distinct(), F.col("doc_id").eqNullSafe(F.col("__gone")), "left_anti")


def documents_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-duplicate documents, so that a corpus can keep one of each group."""
    return near_duplicates(table(spark, tables_dir, "documents"))
