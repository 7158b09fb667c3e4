"""The landing bucket: which objects belong to a dataset, which are pending, and
the lineage values (checksum, last-modified) of each object.

The bucket is given as two tables: a listing (``landed_files``: file_id,
bucket, path, size_bytes, last_modified) and the content (``landed_lines``:
file_id, line_no, text), an object's bytes being its lines in order, each
followed by ``\\n``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.time import utc_wall_clock
from strata.spec import DatasetSpec

LOADED_STATUSES = ("LOADED", "PARTIALLY_LOADED")
FAILED_STATUS = "LOAD_FAILED"
EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def glob_regex(pattern: str) -> str:
    """Java regex for a file-name glob (``*``, ``?``), matched against the last path segment."""
    out = []
    for ch in pattern:
        out.append("[^/]*" if ch == "*" else "[^/]" if ch == "?" else re.escape(ch))
    return "(^|/)" + "".join(out) + "$"


def source_files(files: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Objects of the dataset: under its directory (at any depth) and matching its pattern.

    The prefix is a directory, so a sibling prefix such as ``events_archive/``
    does not match; matching is case-sensitive; objects with the same base name
    in different folders stay distinct.
    """
    d = spec.directory
    rel = F.substring(F.col("path"), len(d) + 1, 1 << 30)
    return (files.where((F.col("bucket") == spec.bucket) & F.col("path").startswith(d)
                        & rel.rlike(glob_regex(spec.file_pattern)))
            .select("file_id", "path", rel.alias("relative_path"), "size_bytes", "last_modified"))


def loaded_paths(load_log: DataFrame, spec: DatasetSpec) -> DataFrame:
    return (load_log.where((F.col("dataset") == spec.dataset) & F.col("status").isin(*LOADED_STATUSES))
            .select(F.col("file_path").alias("path")).distinct())


def pending_files(sources: DataFrame, load_log: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Listed files never loaded: no LOADED or PARTIALLY_LOADED log row for the path,
    whatever the file's content now. ``previously_failed`` flags a LOAD_FAILED row."""
    failed = (load_log.where((F.col("dataset") == spec.dataset) & (F.col("status") == FAILED_STATUS))
              .select(F.col("file_path").alias("path")).distinct().withColumn("previously_failed", F.lit(True)))
    return (sources.join(loaded_paths(load_log, spec), "path", "left_anti")
            .join(failed, "path", "left")
            .withColumn("previously_failed", F.coalesce(F.col("previously_failed"), F.lit(False))))


def checksums(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``file_id``, ``checksum``: lower-case hex SHA-256 of each object's bytes.

    A hash is sequential over a file's bytes, so each file is hashed by one
    task, streaming its lines in order through Arrow batches (bounded memory);
    files are spread over tasks by id. Empty objects hash no bytes.
    """
    def sha256_stream(batches):
        # defined here so it is shipped to the Python workers by value
        import hashlib

        import pandas as pd

        current, h, last = None, None, None
        for pdf in batches:
            ids, sums = [], []
            for fid, line, text in zip(pdf["file_id"].tolist(), pdf["line_no"].tolist(), pdf["text"].tolist()):
                if (fid, line) == last:  # a copy of the line before
                    continue
                last = fid, line
                if fid != current:
                    if current is not None:
                        ids.append(current)
                        sums.append(h.hexdigest())
                    current, h = fid, hashlib.sha256()
                h.update(text.encode("utf-8"))
                h.update(b"\n")
            if ids:
                yield pd.DataFrame({"file_id": ids, "checksum": sums})
        if current is not None:
            yield pd.DataFrame({"file_id": [current], "checksum": [h.hexdigest()]})

    ids = files.select("file_id")
    mine = lines.join(ids, "file_id", "left_semi")
    hashed = (mine.repartition("file_id").sortWithinPartitions("file_id", "line_no")
              .select("file_id", "line_no", "text")
              .mapInPandas(sha256_stream, "file_id long, checksum string"))
    return ids.join(hashed, "file_id", "left").select(
        "file_id", F.coalesce(F.col("checksum"), F.lit(EMPTY_SHA256)).alias("checksum"))


def lineage(files: DataFrame, lines: DataFrame, sums: DataFrame | None = None) -> DataFrame:
    """Per file: path, size, checksum and last-modified as UTC wall-clock time.

    ``sums`` (file_id, checksum) may be given when the object bytes are not the
    lines themselves (compressed objects); otherwise the lines are hashed.
    """
    sums = checksums(files, lines) if sums is None else sums.join(files.select("file_id"), "file_id", "left_semi")
    return files.join(sums, "file_id").select(
        "file_id", "path", "size_bytes", "checksum", utc_wall_clock(F.col("last_modified")).alias("last_modified_ntz"))
