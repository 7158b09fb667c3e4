"""A Merkle tree over a dataset: one root digest that vouches for every row, and a short proof for each.

Rows are leaves. Each source has a tree of its own, whose root (the subroot) is a leaf of the tree of sources. The trees
are built by time-forward processing. A node's label is its tree, level and place. Every digest is a message to the label of
the node's parent, and a priority queue hands messages out in the order of labels, so a node finds all its children's
digests when its turn comes. Across tasks, Spark's sorted shuffle is that queue: it spills to disk and survives lost
executors. Within a block of :data:`BLOCK` neighbouring leaves, it is a heap. A second sweep, in reverse order, hands every
node the siblings between it and the root.

A tree of ``n`` leaves takes one pass for every factor of :data:`BLOCK` in ``n``, and no task ever holds more than one block.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import stored, table
from strata.operators.indexing import dense_index

#: Children of a node.
FAN_OUT = 16
#: Levels that one pass builds, and the leaves below a node so many levels up.
LEVELS = 3
BLOCK = FAN_OUT ** LEVELS

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: What travels between passes. A row without ``digest`` is the proof for the whole block it is sent to.
NODE = "tree bigint, place bigint, size bigint, digest string"
PROOF = "proof array<string>, subroot string"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values, each with its length in bytes, so that values can't run into each other.

    A null is ``-``; any other value is its number of UTF-8 bytes, ``:`` and its text.
    """
    def part(c: Column) -> Column:
        text = c.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def digest(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def height(size: int) -> int:
    """Levels above ``size`` leaves."""
    levels = 0
    while size > 1:
        size, levels = -(-size // FAN_OUT), levels + 1
    return levels


def block_levels(leaves: list[str], steps: int) -> list[list[str]]:
    """The digests of a block's nodes, level by level from its leaves up."""
    levels = [leaves] + [[] for _ in range(steps)]
    queue = [(1, i // FAN_OUT, i, leaf) for i, leaf in enumerate(leaves)] if steps else []
    while queue:
        label, children = queue[0][:2], []
        while queue and queue[0][:2] == label:
            children.append(heapq.heappop(queue)[3])
        level, place = label
        levels[level].append(digest(children))
        if level < steps:
            heapq.heappush(queue, (level + 1, place // FAN_OUT, place, levels[level][-1]))
    return levels


def block_proofs(levels: list[list[str]], above: list[str]) -> list[list[str]]:
    """For each leaf of a block, the siblings on its way to the root; ``above`` is the part from the block's top.

    Two texts for each level: the digests before the node, joined, and those after it.
    """
    found = [above]
    for nodes in reversed(levels[:-1]):
        found = [["".join(nodes[i - i % FAN_OUT:i]), "".join(nodes[i + 1:i - i % FAN_OUT + FAN_OUT]), *found[i // FAN_OUT]]
                 for i in range(len(nodes))]
    return found


def by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of each block; a block's rows follow each other."""
    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and (held[0]["tree"], held[0]["block"]) != (row["tree"], row["block"]):
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def _blocks(nodes: DataFrame) -> DataFrame:
    """``nodes`` dealt by block, each block in the order of its leaves; a row without a place comes first."""
    order = ["tree", "block", "place"]
    return nodes.repartition("tree", "block").sortWithinPartitions(*order)


def rise(nodes: DataFrame) -> DataFrame:
    """Replace every block of ``nodes`` by the node above it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in by_block(batches):
            first = rows[0]
            top = block_levels([r["digest"] for r in rows], min(LEVELS, height(first["size"])))[-1][0]
            yield pa.RecordBatch.from_pylist([{"tree": first["tree"], "place": first["block"], "size": -(-first["size"] // BLOCK), "digest": top}],
                                             pa.schema([("tree", pa.int64()), ("place", pa.int64()), ("size", pa.int64()), ("digest", pa.string())]))

    blocks = nodes.select("tree", "place", "size", "digest", (F.col("place") / BLOCK).cast("bigint").alias("block"))
    return _blocks(blocks).mapInArrow(run, NODE)


def fall(nodes: DataFrame, proofs: DataFrame, row_id: str = "place") -> DataFrame:
    """Hand every node of ``nodes`` its proof, given the ``proofs`` of the nodes one pass above.

    Returns ``tree``, ``row_id``, ``digest``, ``proof``, ``subroot`` and the nodes' ``note``, if they have one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for above, *rows in by_block(batches):
            levels = block_levels([r["digest"] for r in rows], min(LEVELS, height(rows[0]["size"])))
            found = block_proofs(levels, above["proof"])
            for i in range(0, len(rows), 256):  # a proof is far larger than its leaf
                some = rows[i:i + 256]
                yield pa.record_batch([pa.array([r["tree"] for r in some], pa.int64()), pa.array([r["row"] for r in some], pa.int64()),
                                       pa.array([r["digest"] for r in some]), pa.array(found[i:i + 256], pa.list_(pa.string())),
                                       pa.array([above["subroot"]] * len(some), pa.string()), pa.array([r["note"] for r in some], pa.string())],
                                      names=["tree", row_id, "digest", "proof", "subroot", "note"])

    down = nodes.select("tree", (F.col("place") / BLOCK).cast("bigint").alias("block"), "place", "size", "digest",
                        F.col(row_id).alias("row"), F.col("note") if "note" in nodes.columns else F.lit(None).cast("string").alias("note"))
    messages = proofs.select("tree", F.col("place").alias("block"), "proof", "subroot")
    return (_blocks(down.unionByName(messages, allowMissingColumns=True))
            .mapInArrow(run, f"tree bigint, {row_id} bigint, digest string, {PROOF}, note string"))


def passes(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """``nodes``, and the nodes that remain after each pass, until every tree has one."""
    found = [nodes]
    while largest > 1:
        found.append(stored(rise(found[-1]), "merkle-nodes"))
        largest = -(-largest // BLOCK)
    return found


def manifest(rows: DataFrame) -> DataFrame:
    """Prove that each of ``rows`` (``row_id`` bigint, ``source`` string, ``leaf`` digest) belongs to the dataset.

    Returns ``row_id``, ``leaf``, ``subroot``, ``root`` and ``proof``: two texts for each level up to the root, the joined digests
    of the siblings before and after the node. :func:`folded` recomputes the root from them.

    A ``note`` column (string) is handed through. Other columns are ignored.

    Leaves of a source ascend by ``row_id``, nulls first; rows that share an id ascend by digest, so reruns agree. Sources ascend
    by their UTF-8 bytes, the null source first. An empty table gives no rows.
    """
    order = [F.col("source").asc_nulls_first(), F.col("row_id").asc_nulls_first(), F.col("leaf")]
    note = F.col("note") if "note" in rows.columns else F.lit(None).cast("string").alias("note")
    placed = dense_index(rows.select("row_id", "source", "leaf", note), order, "at")
    # the place of a source's first row numbers its tree, in the order of sources
    trees = stored(placed.groupBy("source").agg(F.min("at").alias("tree"), F.count("*").alias("size")), "merkle-trees")
    largest, sources = trees.agg(F.coalesce(F.max("size"), F.lit(0)), F.count("*")).first()
    leaves = placed.join(trees, placed["source"].eqNullSafe(trees["source"])).select(
        "tree", (F.col("at") - F.col("tree")).alias("place"), "size", F.col("leaf").alias("digest"), "row_id", "note")
    lower = passes(leaves, largest)

    tops = dense_index(lower[-1].select("tree", "digest"), ["tree"], "place").select(
        F.lit(0).cast("bigint").alias("tree"), "place", F.lit(sources).cast("bigint").alias("size"), "digest",
        F.col("tree").alias("source_tree"))
    upper = passes(tops, sources)
    top = upper[-1].first()
    root = top["digest"] if top else None

    proofs = upper[-1].select("tree", "place", F.array().cast("array<string>").alias("proof"), F.lit("").alias("subroot"))
    for nodes in reversed(upper[1:-1]):
        proofs = fall(nodes, proofs)
    if len(upper) > 1:
        proofs = fall(upper[0], proofs, "source_tree").select(
            F.col("source_tree").alias("tree"), F.lit(0).cast("bigint").alias("place"), "proof", F.col("digest").alias("subroot"))
    else:  # one source
        proofs = tops.select(F.col("source_tree").alias("tree"), F.lit(0).cast("bigint").alias("place"),
                             F.array().cast("array<string>").alias("proof"), F.col("digest").alias("subroot"))
    for nodes in reversed(lower[1:-1]):
        proofs = fall(nodes, proofs)
    if len(lower) > 1:
        found = fall(leaves, proofs, "row_id")
    else:  # every source has one row
        found = leaves.join(proofs.drop("place"), "tree")
    return found.select("row_id", F.col("digest").alias("leaf"), "subroot", F.lit(root).cast("string").alias("root"), "proof", "note")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from ``leaf`` and a ``proof`` of :func:`manifest`; another than the true one if either was changed."""
    levels = F.sequence(F.lit(1), F.size(proof), F.lit(2))
    up = F.aggregate(levels, leaf, lambda node, i: F.sha2(F.concat(F.get(proof, i - 1), node, F.get(proof, i)), 256))
    return F.when(F.size(proof) == 0, leaf).otherwise(up)


def documents_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prove every document, and show that a proof fails once the text was changed.

    In a fifth of the documents the text is lower-cased after the manifest was made, as a faulty cleaning step might do.
    """
    docs = table(spark, tables_dir, "documents")
    rest = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    tampered = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    found = manifest(docs.select(F.col("doc_id").cast("bigint").alias("row_id"), "source", row_digest(*rest, F.col("text")).alias("leaf"),
                                 F.when(tampered, row_digest(*rest, F.translate("text", UPPER, LOWER))).alias("note")))
    return found.select(F.col("row_id").alias("doc_id"), "leaf", "subroot", "root", F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"),
                        folded(F.coalesce("note", "leaf"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
