"""Physical lines -> CSV records, exactly and without a task per file.

An object's content arrives as numbered physical lines. A record may span
lines when an enclosed field holds a newline, so whether a line starts a
record depends on every line before it. At a line boundary the parser is in
one of two states, outside (0) or inside (1) an enclosed field, and each line
maps the state it starts in to the state it ends in: a constant, the identity
or a negation. Those maps compose associatively, so the state before each line
is a prefix composition, computed in two levels:

1. Lines are cut into chunks of ``chunk_lines`` per file. Within a chunk, running
   window aggregates give each line's composed map from the chunk's start
   state; the partition is (file, chunk), so a very large file is spread over
   many tasks.
2. The per-chunk maps (one row per chunk) are composed per file the same way,
   giving each chunk's true start state, record offset and last record start.

Most objects never leave a quote open at a line end. For those, every line is a
record by itself (by induction from the first line), so they skip the scan: a
per-file aggregate finds them and their lines pass through map-side, with no
shuffle of the text. Only objects with an open quote somewhere take the two-level
scan, and within those only the lines of multi-line records are grouped.

A quote that never closes would make one record of the rest of its object. Instead, each of these lines is a record of its own that
begins with :data:`strata.functions.csv.UNTERMINATED`, so a load rejects and lists every one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import csv as C
from strata.plans.fs import stored

CHUNK_LINES = 1 << 20


def _compose(win: Window, f0: str, f1: str, prefix: str) -> list[Column]:
    """Running composition of per-row state maps (f(0), f(1)) over ``win``.

    Adds ``{prefix}0`` / ``{prefix}1``: the composed map applied to start
    states 0 and 1. Uses the last constant map so far and the parity of the
    negations after it.
    """
    const = F.col(f0) == F.col(f1)
    neg = (F.col(f0) == 1) & (F.col(f1) == 0)
    return [
        F.sum(neg.cast("int")).over(win).alias(f"{prefix}_neg"),
        F.last(F.when(const, F.struct(
            F.sum(neg.cast("int")).over(win).alias("neg_at"), F.col(f0).alias("value"))), True)
        .over(win).alias(f"{prefix}_const"),
    ]


def _apply(prefix: str) -> tuple[Column, Column]:
    c = F.col(f"{prefix}_const")
    parity = F.col(f"{prefix}_neg") % 2
    after = (F.col(f"{prefix}_neg") - c["neg_at"]) % 2
    v = (c["value"] + after) % 2
    g0 = F.when(c.isNull(), parity).otherwise(v)
    g1 = F.when(c.isNull(), 1 - parity).otherwise(v)
    return g0.cast("int"), g1.cast("int")


def records(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """CSV records of numbered lines.

    ``lines`` has ``file_id``, ``line_no`` (1-based, contiguous) and ``text``;
    copies of a (file_id, line_no) row count once. Returns ``file_id``,
    ``record_no`` (0-based ordinal: 0 is the header) and ``text`` (the record,
    lines joined by ``\\n``).

    Which files are plain is written to the shared work folder, so that its size in
    bytes decides between a broadcast and a shuffle join.
    """
    base = lines.select("file_id", "line_no", "text")
    info = base.groupBy("file_id").agg(
        F.max(C.ends_inside_quotes(F.col("text"), False).cast("int")).alias("open"),
        F.count(F.lit(1)).alias("n"), F.min("line_no").alias("lo"), F.max("line_no").alias("hi"))
    plain = (F.col("open") == 0) & (F.col("lo") == 1) & (F.col("hi") == F.col("n"))
    kinds = stored(info.select("file_id", F.coalesce(plain, F.lit(False)).alias("plain")), "plain-files")
    ids = kinds.where("plain").select("file_id")
    simple = base.join(ids, "file_id", "left_semi").select(
        "file_id", (F.col("line_no") - 1).alias("record_no"), "text")
    if kinds.where("NOT plain").isEmpty():
        return simple
    rest = base.join(ids, "file_id", "left_anti")
    return simple.unionByName(scanned_records(rest, chunk_lines))


def scanned_records(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """:func:`records` by the two-level quote-state scan, for objects that need it."""
    # shuffle by (file, chunk) before the regexes so they run in parallel after the
    # exchange; the windows below reuse this partitioning
    base = (lines.select("file_id", "line_no", "text")
            .withColumn("chunk", F.floor((F.col("line_no") - 1) / F.lit(chunk_lines)))
            .repartition("file_id", "chunk")
            .withColumn("e0", C.ends_inside_quotes(F.col("text"), False).cast("int"))
            .withColumn("e1", C.ends_inside_quotes(F.col("text"), True).cast("int")))
    in_chunk = Window.partitionBy("file_id", "chunk").orderBy("line_no")
    running = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # copies of a line are adjacent in this order; keep one
    base = base.withColumn("__prev", F.lag("line_no").over(in_chunk)) \
        .where(F.col("__prev").isNull() | (F.col("__prev") != F.col("line_no"))).drop("__prev")
    step1 = base.select("*", *_compose(running, "e0", "e1", "g"))
    g0, g1 = _apply("g")
    step2 = step1.select("file_id", "chunk", "line_no", "text", "e0", "e1", g0.alias("g0"), g1.alias("g1"))
    # start state of each line under both hypotheses for the chunk's start state
    step3 = step2.select(
        "*",
        F.coalesce(F.lag("g0").over(in_chunk), F.lit(0)).alias("h0"),
        F.coalesce(F.lag("g1").over(in_chunk), F.lit(1)).alias("h1"))
    step4 = step3.select(
        "*",
        F.sum((F.col("h0") == 0).cast("int")).over(running).alias("n0"),
        F.sum((F.col("h1") == 0).cast("int")).over(running).alias("n1"),
        F.max(F.when(F.col("h0") == 0, F.col("line_no"))).over(running).alias("m0"),
        F.max(F.when(F.col("h1") == 0, F.col("line_no"))).over(running).alias("m1"))

    chunks = step4.groupBy("file_id", "chunk").agg(
        F.max_by(F.struct("g0", "g1", "n0", "n1", "m0", "m1"), "line_no").alias("s")
    ).select("file_id", "chunk", "s.*")
    per_file = Window.partitionBy("file_id").orderBy("chunk")
    upto = per_file.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    c1 = chunks.select("*", *_compose(upto, "g0", "g1", "c"))
    cg0, cg1 = _apply("c")
    c2 = c1.select("file_id", "chunk", "n0", "n1", "m0", "m1", cg0.alias("cg0"), cg1.alias("cg1"))
    # start state of a chunk = composed map of earlier chunks applied to 0 (file start)
    c3 = c2.select("*", F.coalesce(F.lag("cg0").over(per_file), F.lit(0)).alias("start"))
    c4 = c3.select(
        "file_id", "chunk", "start", "cg0",
        F.when(F.col("start") == 0, F.col("n0")).otherwise(F.col("n1")).alias("n"),
        F.when(F.col("start") == 0, F.col("m0")).otherwise(F.col("m1")).alias("m"))
    before = per_file.rowsBetween(Window.unboundedPreceding, -1)
    # an object that ends inside quotes has a record that never closes; it begins at the last start of a record
    whole = Window.partitionBy("file_id")
    chunk_info = c4.select(
        "file_id", "chunk", "start",
        F.when(F.max_by("cg0", "chunk").over(whole) == 1, F.max("m").over(whole)).alias("unclosed"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"),
        F.max("m").over(before).alias("prev_start"))

    j = step4.join(chunk_info, ["file_id", "chunk"])
    s0 = F.col("start") == 0
    line_start = F.when(s0, F.col("h0")).otherwise(F.col("h1"))
    line_end = F.when(line_start == 0, F.col("e0")).otherwise(F.col("e1"))
    ordinal = F.col("offset") + F.when(s0, F.col("n0")).otherwise(F.col("n1")) - 1
    first_line = F.coalesce(F.when(s0, F.col("m0")).otherwise(F.col("m1")), F.col("prev_start"))
    lost = F.coalesce(F.col("line_no") >= F.col("unclosed"), F.lit(False))
    tagged = j.select("file_id", "line_no", F.when(lost, F.concat(F.lit(C.UNTERMINATED), "text")).otherwise(F.col("text")).alias("text"),
                      F.when(lost, ordinal + F.col("line_no") - F.col("unclosed")).otherwise(ordinal).alias("record_no"),
                      (lost | ((line_start == 0) & (line_end == 0))).alias("single"))
    single = tagged.where("single").select("file_id", "record_no", "text")
    multi = (tagged.where(~F.col("single"))
             .groupBy("file_id", "record_no")
             .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "text"))),
                                           lambda x: x["text"]), "\n").alias("text"))
             .withColumn("text", F.when(F.col("text").rlike(C.SOUND_RECORD), F.col("text")).otherwise(F.concat(F.lit(C.UNTERMINATED), "text"))))
    return single.unionByName(multi).withColumn("record_no", F.col("record_no").cast("bigint"))


def fields(recs: DataFrame) -> DataFrame:
    """Add ``fields``: the field texts of each record under the dialect."""
    return recs.withColumn("fields", C.split_fields(F.col("text")))
