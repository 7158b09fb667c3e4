"""Schema inference for RAW from landed CSV objects.

A column takes the first of bigint, double, boolean, timestamp_ntz whose text
form every non-NULL value has, else string; configured overrides win. All of
it is one aggregation over (column, value) pairs; only the resulting column
list (names, types, nullability) reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.typing import INFERENCE_ORDER
from strata.functions import csv as C
from strata.plans.fs import stored
from strata.sources.load import data_records, file_headers, headers, parsed_records
from strata.sources.records import CHUNK_LINES


@dataclass(frozen=True)
class InferredColumn:
    position: int
    name: str
    inferred: T.DataType
    final: T.DataType
    nullable: bool

    @property
    def overridden(self) -> bool:
        return self.inferred != self.final


ALL_FILES = "\u0000files"


def profile(recs: DataFrame, files: DataFrame, skip: list[str] | None = None, heads: DataFrame | None = None) -> DataFrame:
    """One aggregation over (file, column, value): per column name its first
    appearance (path, position), files whose header has it, NULL count and
    whether every non-NULL value fits each candidate type. ``skip`` names
    columns whose values need no profile (known columns); ``heads`` may give the
    files' headers, which are otherwise taken from the records."""
    h = (headers(recs) if heads is None else heads).join(files.select("file_id", "path"), "file_id")
    data = data_records(recs).select("file_id", "fields")
    per_header = h.select("file_id", "path", F.posexplode("columns").alias("pos", "name"))
    values = data.join(h.select("file_id", "columns"), "file_id").select(
        "file_id", F.posexplode("columns").alias("pos", "name"), "fields").select(
        "name", F.get(F.col("fields"), F.col("pos")).alias("text"))
    if skip:
        values = values.where(~F.col("name").isin(*skip))
    marks = per_header.select("name", F.struct("path", "pos").alias("at"), F.col("file_id"),
                              F.lit(None).cast("string").alias("text"), F.lit(True).alias("is_header"))
    vals = values.select("name", F.lit(None).cast("struct<path:string,pos:int>").alias("at"),
                         F.lit(None).cast("long").alias("file_id"), "text", F.lit(False).alias("is_header"))
    # one extra group counts the files that have a header at all
    every = h.select(F.lit(ALL_FILES).alias("name"), F.lit(None).cast("struct<path:string,pos:int>").alias("at"),
                     "file_id", F.lit(None).cast("string").alias("text"), F.lit(True).alias("is_header"))
    u = marks.unionByName(vals).unionByName(every)
    fits = [F.bool_and(F.col("is_header") | F.col("text").isNull() | F.col("text").rlike(rx)).alias(f"fit{i}")
            for i, (_, rx) in enumerate(INFERENCE_ORDER)]
    return u.groupBy("name").agg(
        F.min("at").alias("at"), F.count_distinct("file_id").alias("files"),
        F.count_if(~F.col("is_header") & F.col("text").isNull()).alias("nulls"),
        F.count_if(~F.col("is_header")).alias("values"), *fits)


def infer(recs: DataFrame, files: DataFrame, overrides: dict[str, T.DataType],
          only_new_of: list[str] | None = None, heads: DataFrame | None = None) -> list[InferredColumn]:
    """Columns of the given files' records, typed and with nullability, in header order.

    With ``only_new_of``, the values of those (already known) columns are not profiled.
    """
    rows = profile(recs, files, only_new_of, heads).collect()
    n_files = next((r["files"] for r in rows if r["name"] == ALL_FILES), 0)
    rows = [r for r in rows if r["name"] != ALL_FILES]
    out = []
    for i, r in enumerate(sorted(rows, key=lambda r: (r["at"]["path"], r["at"]["pos"]))):
        inferred = T.StringType()
        for j, (t, _) in enumerate(INFERENCE_ORDER):
            if r[f"fit{j}"] is None or r[f"fit{j}"]:
                inferred = t
                break
        final = overrides.get(r["name"].upper(), inferred)
        nullable = not (r["files"] == n_files and (r["nulls"] or 0) == 0)
        out.append(InferredColumn(i + 1, r["name"], inferred, final, nullable))
    return out


def sample_files(sources: DataFrame, lines: DataFrame, count: int, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """The first ``count`` files by path (byte order) that hold at least one data record.

    Files are examined in growing prefixes of the path order, so a large
    listing is not parsed just to pick a few files.
    """
    total = sources.count()
    k = max(count, 1)
    while True:
        head = sources.orderBy("path").limit(k)
        recs = parsed_records(head, lines, chunk_lines)
        with_data = recs.where(F.col("record_no") > 0).select("file_id").distinct()
        chosen = head.join(with_data, "file_id", "left_semi").orderBy("path").limit(count).collect()
        if len(chosen) >= count or k >= total:
            # a handful of listing rows: keep them as a literal frame, not a plan that re-parses
            return sources.sparkSession.createDataFrame(chosen, sources.schema)
        k *= 2


def new_columns(files: DataFrame, lines: DataFrame, existing: list[str],
                chunk_lines: int = CHUNK_LINES) -> list[InferredColumn]:
    """Header columns of the files that ``existing`` lacks, typed over every file carrying them.

    The distinct header layouts are aggregated first (a handful of rows); only
    when one holds a new column are the files carrying it parsed, and only the
    new columns profiled.
    """
    have = [c.upper() for c in existing]
    first = (lines.where(F.col("line_no") == 1).join(files.select("file_id"), "file_id", "left_semi")
             .dropDuplicates(["file_id"]))
    layouts = first.groupBy(
        C.ends_inside_quotes(F.col("text"), False).alias("open"),
        F.transform(C.split_fields(F.col("text")), lambda f: F.upper(f)).alias("columns")).count().collect()
    known = set(have)
    if not any(r.open for r in layouts) and all(set(r.columns) <= known for r in layouts):
        return []
    h = stored(file_headers(files, lines, chunk_lines), "headers")
    # the carrier list is used by several jobs below
    carriers = stored(h.where(F.exists("columns", lambda c: ~c.isin(*have))).select("file_id")
                      .join(files.select("file_id", "path"), "file_id"), "new-column-files")
    recs = parsed_records(carriers, lines, chunk_lines)
    cols = [c for c in infer(recs, carriers, {}, only_new_of=have, heads=h) if c.name.upper() not in known]
    return [InferredColumn(i + 1, c.name, c.inferred, c.final, True) for i, c in enumerate(cols)]
