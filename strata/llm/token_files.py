"""Write documents as token ids in compressed blocks, and read them back."""

from __future__ import annotations

import json
import os
import re
import sys
import uuid
from collections.abc import Iterator
from types import ModuleType
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.common import table
from strata.llm.range_coder import BLOCK, decode, encode
from strata.plans.fs import work_dir

VOCABULARY = "word_bpe_49k.json"
END = 2
#: Blocks coded side by side. A frame closes after the document that fills so many.
BLOCKS = 1024
#: Pieces of words whose ids a worker remembers.
REMEMBERED = 1 << 18
#: Pieces encoded in one call.
TOGETHER = 100
LETTERS = "".join(chr(c) for c in [*range(65, 91), *range(97, 123), *range(0xC0, 0x100)] if chr(c).isalpha())
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: Latin letters with ASCII punctuation behind them, apostrophes aside.
SIMPLE = f"^[{LETTERS}]+[{re.escape(MARKS)}]*$"

FRAME = ("part int, first bigint, doc_ids array<bigint>, sizes array<bigint>, largest bigint, blocks array<binary>, checksums array<bigint>")


class WordIds:
    """Ids of texts from a tokenizer that splits at white space and between letters and punctuation.

    The words of many texts are reduced to distinct ones in Arrow, and simple words to lower-case letters and the
    punctuation behind them. Each such piece is encoded once and then remembered.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
        self.encode = Tokenizer.from_str(vocabulary).encode_batch_fast
        definition = json.loads(vocabulary)
        suffix = definition["model"].get("end_of_word_suffix")
        ids = definition["model"]["vocab"]
        self.closes = np.zeros(max(ids.values()) + 1, bool)  # ids that end a piece, where the vocabulary marks them
        self.closes[[i for word, i in ids.items() if suffix and word.endswith(suffix)]] = True
        self.encode_plain = Tokenizer.from_str(json.dumps(definition | {"normalizer": None})).encode_batch_fast
        self.pieces = {"": b""}

    @classmethod
    def kept(cls, vocabulary: str) -> WordIds:
        """The one of this worker process, which outlives a task."""
        store = vars(sys.modules.setdefault("strata_word_ids", ModuleType("strata_word_ids")))
        mark = f"{crc32(vocabulary.encode()):x}-{len(vocabulary)}"
        if mark not in store:
            store[mark] = cls(vocabulary)
        return store[mark]

    def ids(self, texts: pa.Array) -> list[np.ndarray]:
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = split.flatten().dictionary_encode()
        simple = pc.match_substring_regex(words.dictionary, SIMPLE)
        heads = pc.if_else(simple, pc.utf8_lower(pc.utf8_rtrim(words.dictionary, MARKS)), words.dictionary)
        tails = pc.if_else(simple, pc.utf8_ltrim(words.dictionary, LETTERS), "")
        pieces = pa.concat_arrays([heads, tails]).dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(distinct, heads.filter(pc.invert(simple)).to_pylist())
        found = list(map(self.pieces.__getitem__, distinct))

        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts = np.cumsum(sizes) - sizes
        parts = pieces.indices.to_numpy().reshape(2, -1).T[words.indices.to_numpy()].ravel()  # head and tail of every word
        ends = np.cumsum(sizes[parts])
        total = int(ends[-1]) if len(ends) else 0
        at = np.arange(total) + np.repeat(starts[parts] - ends + sizes[parts], sizes[parts])
        ids = np.frombuffer(b"".join(found), "<u4")[at]
        last = 2 * np.cumsum(pc.list_value_length(split).to_numpy())
        return np.split(ids, np.concatenate([[0], ends])[last[:-1]])[:len(texts)]

    def _learn(self, pieces: list[str], odd: list[str]) -> None:
        """Remember the ids of new ``pieces``. Those in ``odd`` go through the whole tokenizer, one by one."""
        if len(self.pieces) > REMEMBERED:
            self.pieces = {"": b""}
        whole = set(odd).difference(self.pieces)
        plain = [p for p in pieces if p not in self.pieces and p not in whole]
        for i in range(0, len(plain), TOGETHER):
            some = plain[i:i + TOGETHER]
            ids = np.array(self.encode_plain([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            ends = ((np.flatnonzero(self.closes[ids]) + 1) * 4).tolist()
            if len(ends) == len(some):
                raw = ids.tobytes()
                self.pieces.update(zip(some, map(raw.__getitem__, map(slice, [0, *ends], ends))))
            else:
                whole.update(some)
        each = list(whole)
        for i in range(0, len(each), 10_000):
            some = each[i:i + 10_000]
            self.pieces.update((p, np.array(e.ids, "<u4").tobytes()) for p, e in zip(some, self.encode(some, add_special_tokens=False)))


def write(docs: DataFrame, path: str, vocabulary: str, end: int = END) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) in ascending ``doc_id`` order into ``path``, each text followed by ``end``.

    The files are Parquet, so any store that Spark writes to will do. A row is a frame: whole documents, their ids
    coded in blocks of BLOCK, each readable on its own and with the CRC-32 of its ids. ``part`` and ``first``
    place a frame: the range of documents it belongs to, and the ids of that range before it.

    ``vocabulary`` is the path of a tokenizer that splits at white space; only the Spark driver reads it. A null text is
    empty; null ids come first; rows that share an id come in the order of their text.
    """
    with open(vocabulary, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, first = WordIds.kept(definition.value), TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        held: list[np.ndarray] = []
        total = 0
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                some = batch.slice(start, 1000)
                for doc_id, ids in zip(some.column(0).to_pylist(), words.ids(some.column(1))):
                    doc_ids.append(doc_id)
                    held.append(np.append(ids, np.uint32(end)))
                    total += len(held[-1])
                    if total >= BLOCKS * BLOCK:
                        yield frame(part, first, doc_ids, held)
                        first, total, doc_ids, held = first + total, 0, [], []
        if held:
            yield frame(part, first, doc_ids, held)

    (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, FRAME).write.option("compression", "uncompressed").parquet(path))


def frame(part: int, first: int, doc_ids: list[int | None], docs: list[np.ndarray]) -> pa.RecordBatch:
    ids = np.concatenate(docs)
    blocks = [ids[i:i + BLOCK] for i in range(0, len(ids), BLOCK)]
    largest = int(ids.max())
    coded = [b for i in range(0, len(blocks), BLOCKS) for b in encode(blocks[i:i + BLOCKS], largest)]
    row = {"part": part, "first": first, "doc_ids": doc_ids, "sizes": [len(d) for d in docs], "largest": largest,
           "blocks": coded, "checksums": [crc32(b.astype("<u4", copy=False)) for b in blocks]}
    kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.list_(pa.binary()), pa.list_(pa.int64())]
    return pa.record_batch([pa.array([v], kind) for v, kind in zip(row.values(), kinds)], names=list(row))


def frame_ids(sizes: list[int], largest: int, blocks: list[bytes], checksums: list[int]) -> list[np.ndarray]:
    """The ids of each document of a frame. Raises an error if a block's checksum is wrong."""
    total, found = sum(sizes), []
    lengths = [min(BLOCK, total - i) for i in range(0, total, BLOCK)]
    for i in range(0, len(blocks), BLOCKS):
        found += decode(blocks[i:i + BLOCKS], lengths[i:i + BLOCKS], largest)
    for i, (block, checksum) in enumerate(zip(found, checksums, strict=True)):
        if crc32(block) != checksum:
            raise ValueError(f"block {i} is damaged")
    return np.split(np.concatenate(found), np.cumsum(sizes)[:-1])


def read(spark: SparkSession, path: str, ids: bool = True) -> DataFrame:
    """(``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``, ``ids``) for each document in the files under ``path``.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is taken over the ids as little-endian
    unsigned 32-bit integers; ``ids`` is left out on request. Blocks with a wrong checksum raise an error.
    """
    frames = spark.read.parquet(path)
    names = ["doc_id", "part", "begin", "n_tokens", "ids_crc32"] + ["ids"] * ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                docs = frame_ids(row["sizes"], row["largest"], row["blocks"], row["checksums"])
                begins = row["first"] + np.cumsum([0, *row["sizes"][:-1]])
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array([row["part"]] * len(docs), pa.int32()), pa.array(begins, pa.int64()),
                           pa.array(row["sizes"], pa.int64()), pa.array([crc32(np.ascontiguousarray(d, "<u4")) for d in docs], pa.int64())]
                yield pa.record_batch(columns + [pa.array(docs, pa.list_(pa.int64()))] * ids, names=names)

    each = frames.mapInArrow(run, "doc_id bigint, part int, begin bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<bigint>" * ids)
    sums = frames.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("n"))
    before = F.coalesce(F.sum("n").over(W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))  # one row for each part
    return (each.join(F.broadcast(sums.select("part", before.alias("before"))), "part")
            .select("doc_id", (F.col("before") + F.col("begin")).alias("start"), *names[3:]))


def encoded(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Write ``docs`` to new files in the shared work folder and list what they hold, as read back from them."""
    spark = docs.sparkSession
    path = f"{work_dir(spark)}/token-ids-{uuid.uuid4().hex}"
    write(docs, path, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return read(spark, path, ids=False)


def documents_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode the corpus for training, and index every document's ids in the files."""
    return encoded(table(spark, tables_dir, "documents"))
