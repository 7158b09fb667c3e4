"""Typed loads of CSV objects into RAW.

Records are parsed from the objects' lines (:mod:`strata.sources.records`),
null tokens applied, and each data field mapped to a RAW column by its header
name (case-insensitive), so files with reordered or partial headers load the
same values. A record is rejected when a non-NULL field fails its column's
type, if any field holds bytes that are not UTF-8, or if its quotes don't close; the rest of the file loads. Short records read NULL for missing trailing
columns and fields beyond the header are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import spec
from strata.functions import csv as C
from strata.functions.typing import convert
from strata.plans.fs import stored
from strata.sources import landing
from strata.sources.records import CHUNK_LINES, records

HEADER_RECORD = 0


def parsed_records(files: DataFrame, lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """``file_id``, ``record_no``, ``fields`` (dialect-split, before null tokens) of the given files."""
    mine = lines.join(files.select("file_id"), "file_id", "left_semi")
    return records(mine, chunk_lines).select("file_id", "record_no", C.split_fields(F.col("text")).alias("fields"))


def headers(recs: DataFrame) -> DataFrame:
    """Per file with a header: ``header_text`` (trimmed fields) and ``columns`` (upper-cased)."""
    return recs.where(F.col("record_no") == HEADER_RECORD).select(
        "file_id", F.col("fields").alias("header_text"),
        F.transform("fields", lambda f: F.upper(f)).alias("columns"))


def data_records(recs: DataFrame) -> DataFrame:
    """Data records with null tokens applied."""
    return recs.where(F.col("record_no") > HEADER_RECORD).withColumn("fields", C.null_tokens(F.col("fields")))


def file_headers(files: DataFrame, lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """``file_id``, ``header_text`` and ``columns`` (its names upper-cased) of each file with a header.

    A header is the file's first line whenever that line closes all its quotes;
    only files whose header spans lines are parsed in full.
    """
    first = (lines.where(F.col("line_no") == 1).join(files.select("file_id"), "file_id", "left_semi")
             .dropDuplicates(["file_id"])
             .withColumn("__open", C.ends_inside_quotes(F.col("text"), False)))
    simple = first.where(~F.col("__open")).select("file_id", C.split_fields(F.col("text")).alias("header_text")).withColumn(
        "columns", F.transform("header_text", lambda f: F.upper(f)))
    spanning = stored(first.where(F.col("__open")).select("file_id"), "spanning-headers")
    if spanning.isEmpty():
        return simple
    return simple.unionByName(headers(parsed_records(spanning, lines, chunk_lines)))


def with_headers(recs: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Data records joined to their file's header (one small row per file).

    ``heads`` may give the headers, as :func:`file_headers` finds them; otherwise they are taken from the records.
    """
    return data_records(recs).join((headers(recs) if heads is None else heads).select("file_id", "columns"), "file_id")


def column_text(column: str) -> Column:
    """The field of a record under header name ``column`` (NULL if the file or record lacks it)."""
    pos = F.array_position(F.col("columns"), F.lit(column.upper()))
    return F.get(F.col("fields"), (pos - 1).cast("int"))


def typed(data: DataFrame, schema: Sequence[T.StructField], json_columns: Sequence[str]) -> DataFrame:
    """Add typed values, reject flag, first failing column and its text.

    ``schema`` lists the data columns in RAW order (new columns last).
    """
    js = {c.upper() for c in json_columns}
    values, failures = [], []
    for f in schema:
        t = column_text(f.name)
        v, ok = convert(t, f.dataType, f.name.upper() in js)
        values.append(v.cast(f.dataType if f.name.upper() not in js else T.StringType()).alias(f.name))
        failures.append(F.when(~ok, _failure(F.lit(f.name), t)))
    # bytes that are no text reject a record wherever they stand, also in fields without a column
    bad_text = F.get(F.filter("fields", lambda f: f.contains(C.INVALID_BYTES) | f.startswith(C.UNTERMINATED)), F.lit(0))
    unterminated = F.get("fields", F.lit(0)).startswith(C.UNTERMINATED)
    failure = F.when(unterminated, _failure(F.lit("*"), F.replace(bad_text, F.lit(C.UNTERMINATED), F.lit("unterminated: ")))).otherwise(
        F.coalesce(*failures, F.when(bad_text.isNotNull(), _failure(F.lit("*"), bad_text))))
    # a column of its own, so that every field is checked once however often the outcome is used
    checked = data.select("file_id", "record_no", "fields", *values, F.col("columns").alias("__columns"), failure.alias("__failure"))
    return checked.select("file_id", "record_no", "fields", *[F.col(f"`{f.name}`") for f in schema],
                          F.when(F.col("__failure").isNotNull(), F.col("__columns")).alias("__columns"),
                          F.col("__failure")["column"].alias("__first_bad_column"),
                          F.replace(F.col("__failure")["text"], F.lit(C.INVALID_BYTES), F.lit("\ufffd")).alias("__bad_value"))


def _failure(column: Column, text: Column) -> Column:
    return F.struct(column.alias("column"), text.alias("text"))


def load_facts(ingested_at: Column) -> dict[str, Column]:
    """What the expressions of lineage columns may use, by name."""
    return {
        spec.LOAD_TIME: ingested_at.cast("timestamp"),
        spec.FILE_NAME: F.col("__path"),
        spec.FILE_ROW_NUMBER: F.col("record_no").cast("decimal(38,0)"),
        spec.FILE_CHECKSUM: F.col("__checksum"),
        spec.FILE_LAST_MODIFIED: F.col("__last_modified_ntz"),
        spec.FILE_SIZE: F.col("__size_bytes"),
    }


def raw_rows(good: DataFrame, raw_schema: T.StructType, system_columns: Iterable[spec.SystemColumn], ingested_at: Column) -> DataFrame:
    """RAW's rows from typed records and the facts of their files."""
    system = {c.name: c for c in system_columns}
    cols = [F.expr(system[f.name].sql).cast(f.dataType).alias(f.name) if f.name in system else F.col(f"`{f.name}`") for f in raw_schema.fields]
    return good.withColumns(load_facts(ingested_at)).select(*cols)


def rejected_rows(bad: DataFrame) -> DataFrame:
    """The quarantine's rows from typed records that failed."""
    return bad.select(F.col("__path").alias("path"), "record_no", F.col("__first_bad_column").alias("first_bad_column"),
                      F.col("__bad_value").alias("bad_value"), "fields", F.col("__columns").alias("columns"))


class FileLoad:
    """The outputs of loading a set of files into a RAW schema.

    ``files`` has file_id, path, size_bytes, last_modified; ``raw_schema`` is RAW's full
    physical schema (data columns and lineage columns, new columns included). ``records`` gives the typed
    records of files that aren't CSV, as :func:`typed` does; their ``checksums`` must be given too.
    """

    def __init__(self, files: DataFrame, lines: DataFrame | None, raw_schema: T.StructType,
                 json_columns: Sequence[str], ingested_at: Column, chunk_lines: int = CHUNK_LINES,
                 checksums: DataFrame | None = None,
                 system_columns: Sequence[spec.SystemColumn] = spec.SYSTEM_COLUMNS,
                 records: Callable[..., DataFrame] | None = None):
        self.files = files
        self.raw_schema = raw_schema
        self.system_columns = {c.name: c for c in system_columns}
        lineage_names = set(self.system_columns)
        self.data_fields = [f for f in raw_schema.fields if f.name not in lineage_names]
        if records is None:
            heads = stored(file_headers(files, lines, chunk_lines), "headers")  # small, so that records needn't move to join them
            found = typed(with_headers(parsed_records(files, lines, chunk_lines), heads), self.data_fields, json_columns)
        else:
            found = records(files, self.data_fields, json_columns)
        meta = landing.lineage(files.select("file_id", "path", "size_bytes", "last_modified"), lines, checksums).select(
            "file_id", F.col("path").alias("__path"), F.col("size_bytes").alias("__size_bytes"), F.col("checksum").alias("__checksum"),
            F.col("last_modified_ntz").alias("__last_modified_ntz"))
        if "ingested_at" in files.columns:
            # one ingest time per file (file streams); otherwise one for the whole load
            meta = meta.join(files.select("file_id", F.col("ingested_at").alias("__ingested_at")), "file_id")
            ingested_at = F.col("__ingested_at")
        self.meta = meta = stored(meta, "file-facts")  # every object is hashed once
        self.typed = found.join(meta, "file_id")
        self.ingested_at = ingested_at

    def accepted(self) -> DataFrame:
        good = self.typed.where(F.col("__first_bad_column").isNull())
        return raw_rows(good, self.raw_schema, self.system_columns.values(), self.ingested_at)

    def rejected(self) -> DataFrame:
        return rejected_rows(self.typed.where(F.col("__first_bad_column").isNotNull()))

    def per_file(self) -> DataFrame:
        """Per file: data records, loaded and rejected counts and the first error (files
        without data records included)."""
        stats = self.typed.groupBy("file_id").agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("__first_bad_column").isNull()).alias("loaded"),
            F.min_by(F.when(F.col("__first_bad_column").isNotNull(),
                            F.concat(F.lit("Column "), F.col("__first_bad_column"), F.lit(": cannot convert '"),
                                     F.col("__bad_value"), F.lit("'"))),
                     F.when(F.col("__first_bad_column").isNotNull(), F.col("record_no"))).alias("first_error"))
        out = self.files.join(stats, "file_id", "left").select(
            "*",
            F.coalesce(F.col("records"), F.lit(0)).alias("__records"),
            F.coalesce(F.col("loaded"), F.lit(0)).alias("__loaded")).drop("records", "loaded")
        return out.withColumnsRenamed({"__records": "records", "__loaded": "loaded"}).withColumn(
            "rejected", F.col("records") - F.col("loaded"))


def status(records: Column, rejected: Column) -> Column:
    """Load status of a file from its data-record and rejected counts."""
    return (F.when(records == 0, F.lit("EMPTY"))
            .when(rejected == 0, F.lit("LOADED"))
            .when(rejected == records, F.lit("LOAD_FAILED"))
            .otherwise(F.lit("PARTIALLY_LOADED")))


def log_status(records: Column, rejected: Column) -> Column:
    """Status written to the load log (an empty file is logged as LOADED with no rows)."""
    return F.when(records == 0, F.lit("LOADED")).otherwise(status(records, rejected))


def file_lineage_frame(files: DataFrame, lines: DataFrame) -> DataFrame:
    return landing.lineage(files, lines).select("path", "checksum", "last_modified_ntz")

