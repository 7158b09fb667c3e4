"""Where a dataset's layers live, and how writes become visible.

Layout under a root folder (one per deployment), per dataset ``SCHEMA/TABLE``::

    raw/SCHEMA/TABLE/data/batch=B/part=P/       appended RAW rows of one load part
    raw/SCHEMA/TABLE/_schema/NNNNNNNN.json      RAW schema versions (evolution)
    raw/SCHEMA/TABLE/_intents/B.json, B.files/  a load batch: ingest time and its files
    raw/SCHEMA/TABLE/_commits/B-P               a load part is visible once this exists
    raw/SCHEMA/TABLE/_versions/N                RAW as last rewritten: its files, and the load parts in them
    quarantine/SCHEMA/TABLE/batch=B/part=P/     rejected records of that part
    load_log/SCHEMA/TABLE/batch=B/part=P/       one log row per file read in that part
    staging/SCHEMA/TABLE/v=N/ + _versions/N     STAGING versions, partitioned by key; the newest marker wins
    staging/SCHEMA/TABLE/winners/N/             what each key's row in version N was chosen by
    staging/SCHEMA/TABLE/_changes/N             partitions about to be replaced (see strata.plans.keyed_table)
    curated/SCHEMA/SUBSET/v=N/ + _versions/N    snapshot subsets, versioned the same way

A load part's RAW rows, rejects and log rows are written first and become
visible together when its commit marker is written, so an interrupted load
leaves nothing half-visible and a rerun overwrites the uncommitted part. Snapshot
subsets, and STAGING when it is built from all of RAW, are replaced by writing a new
version and then its marker: readers see the old or the new version, never half of one.
A refresh replaces only the partitions of STAGING whose keys changed.

When rows leave RAW (a file is loaded again, an account is erased), only the data
files that hold them are written anew, and one marker lists the files that RAW then
consists of. Files it no longer lists are kept, for the store's retention rules to
remove; :meth:`DatasetStore.superseded` lists them.

Tables that existed before this deployment (a RAW, STAGING or load log written
elsewhere) are read in place as seeds and never modified.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import unquote
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.plans.fs import FileSystem, work_dir
from strata.spec import FILE_NAME, LOAD_TIME, DatasetSpec

#: Partition column of STAGING's files; no part of its rows.
PARTITION = "strata_partition"
#: Aim for the size of a STAGING partition.
PARTITION_BYTES = 256 << 20

LOAD_LOG_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("file_checksum", T.StringType()),
    T.StructField("file_last_modified", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_parsed", T.LongType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("first_error", T.StringType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("record_no", T.LongType()),
    T.StructField("first_bad_column", T.StringType()),
    T.StructField("bad_value", T.StringType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
    T.StructField("columns", T.ArrayType(T.StringType())),
])

BATCH_LOG_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("stream_id", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("file_landed_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_parsed", T.LongType()),
    T.StructField("rows_loaded", T.LongType()),
])


@dataclass
class Batch:
    """One load run: its id, its single ingest time and how many parts it has."""

    batch_id: str
    ingested_at: str  # ISO-8601 UTC instant, microsecond precision
    parts: int
    last_ingested_at: str | None = None  # latest per-file time when files get their own times
    number: int = 0  # counts the dataset's batches, on demand and from streams alike
    stream_id: str | None = None  # the file stream whose micro-batch this is
    replaces: bool = False  # the files' earlier RAW rows make way for the new ones


def data_file(uri: str) -> str:
    """The path to read a data file by, from the encoded address that Spark gives."""
    return re.sub(r"^file:/+", "file:/", unquote(uri))


def by_partition(rows: DataFrame) -> DataFrame:
    """``rows`` brought together by their partition of STAGING. Several tasks share a large partition, each writing a file of it."""
    return rows.hint("rebalance", F.col(PARTITION))


def new_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one deployment under the session's shared work folder."""
    return f"{work_dir(spark)}/strata/{name}-{uuid.uuid4().hex[:12]}"


class DatasetStore:
    """Read and write the layers of one dataset under a root folder."""

    def __init__(self, spark: SparkSession, root: str, spec: DatasetSpec, *,
                 raw_seed: str | None = None, staging_seed: str | None = None,
                 load_log_seed: str | None = None, partition_bytes: int = PARTITION_BYTES):
        self.spark = spark
        self.fs = FileSystem(spark)
        self.root = root.rstrip("/")
        self.spec = spec
        rel = f"{spec.schema}/{spec.namespace}"
        self.raw_dir = f"{self.root}/raw/{rel}"
        self.quarantine_dir = f"{self.root}/quarantine/{rel}"
        self.log_dir = f"{self.root}/load_log/{rel}"
        self.staging_dir = f"{self.root}/staging/{rel}"
        self.curated_dir = f"{self.root}/curated/{spec.schema}"
        self.checkpoint_dir = f"{self.root}/checkpoints/{rel}"
        self.raw_seed = raw_seed
        self.staging_seed = staging_seed
        self.load_log_seed = load_log_seed
        self.partition_bytes = partition_bytes
        self.still_held = lambda: None  # raises an error once another run holds the dataset
        self._rewritten: tuple[int, dict | None] = (0, None)

    # ---- RAW schema -------------------------------------------------------------------
    def raw_schema(self) -> T.StructType | None:
        versions = [n for n in self.fs.list_names(f"{self.raw_dir}/_schema") if n.endswith(".json")]
        retyped = (self.rewritten() or {}).get("retyped")
        if retyped and retyped["after"] == len(versions):
            return T.StructType.fromJson(retyped["schema"])
        if versions:
            return T.StructType.fromJson(json.loads(self.fs.read_text(f"{self.raw_dir}/_schema/{versions[-1]}")))
        if self.raw_seed:
            return self.spark.read.parquet(self.raw_seed).schema
        return None

    def set_raw_schema(self, schema: T.StructType) -> None:
        versions = [n for n in self.fs.list_names(f"{self.raw_dir}/_schema") if n.endswith(".json")]
        n = int(versions[-1].split(".")[0]) + 1 if versions else 1
        self.fs.write_text(f"{self.raw_dir}/_schema/{n:08d}.json", schema.json())

    # ---- batches ------------------------------------------------------------------------
    def _committed(self) -> list[tuple[str, int]]:
        out = []
        for name in self.fs.list_names(f"{self.raw_dir}/_commits"):
            if name.endswith(".tmp"):
                continue
            b, p = name.rsplit("-", 1)
            out.append((b, int(p)))
        return sorted({*out, *self._covered()})

    def rewritten(self) -> dict | None:
        """The marker of RAW's last rewrite, if there was one."""
        versions = self._versions(self.raw_dir)
        if versions and self._rewritten[0] != versions[-1]:
            text = self.fs.read_text(f"{self.raw_dir}/_versions/{versions[-1]:08d}")
            self._rewritten = versions[-1], json.loads(text)
        return self._rewritten[1]

    def _covered(self) -> set[tuple[str, int]]:
        """Load parts whose rows are in the files of the last rewrite."""
        return {(b, p) for b, p in (self.rewritten() or {}).get("parts", ())}

    def committed_parts(self, batch_id: str) -> set[int]:
        return {p for b, p in self._committed() if b == batch_id}

    def _part_paths(self, base: str) -> list[str]:
        return [f"{base}/batch={b}/part={p}" for b, p in self._committed()]

    def open_batch(self) -> Batch | None:
        """A batch begun but not fully committed (an interrupted load), if any."""
        for name in self.fs.list_names(f"{self.raw_dir}/_intents"):
            if not name.endswith(".json"):
                continue
            b = Batch(**json.loads(self.fs.read_text(f"{self.raw_dir}/_intents/{name}")))
            if len(self.committed_parts(b.batch_id)) < b.parts:
                return b
        return None

    def batches(self) -> list[Batch]:
        return [Batch(**json.loads(self.fs.read_text(f"{self.raw_dir}/_intents/{n}")))
                for n in self.fs.list_names(f"{self.raw_dir}/_intents") if n.endswith(".json")]

    def find_batch(self, batch_id: str) -> Batch | None:
        path = f"{self.raw_dir}/_intents/{batch_id}.json"
        return Batch(**json.loads(self.fs.read_text(path))) if self.fs.exists(path) else None

    def latest_ingest_time(self) -> str | None:
        """Latest ingest time in RAW, from batch intents and a cached figure for the seed.

        The seed's maximum is computed once (a one-column scan) and kept in a
        marker, so later loads do not rescan RAW.
        """
        times = [b.last_ingested_at or b.ingested_at for b in self.batches()]
        if self.raw_seed:
            marker = f"{self.raw_dir}/_seed_latest_ingest"
            if self.fs.exists(marker):
                seed = self.fs.read_text(marker).strip() or None
            else:
                column = self.spec.lineage_column(LOAD_TIME)
                v = self.spark.read.parquet(self.raw_seed).agg(F.max(column)).first()[0] if column else None
                seed = v.astimezone(timezone.utc).isoformat() if v is not None else None
                self.fs.write_text(marker, seed or "")
            if seed:
                times.append(seed)
        return max(times, key=lambda t: datetime.fromisoformat(t)) if times else None

    def begin_batch(self, files: DataFrame, ingested_at: str, parts: int, batch_id: str | None = None,
                    last_ingested_at: str | None = None, stream_id: str | None = None, replaces: bool = False) -> Batch:
        """Record a batch's file list and ingest time before anything is loaded."""
        existing = [n for n in self.fs.list_names(f"{self.raw_dir}/_intents") if n.endswith(".json")]
        batch_id = batch_id or f"{len(existing) + 1:08d}"
        files.write.mode("overwrite").parquet(self.batch_files_path(batch_id))
        b = Batch(batch_id, ingested_at, parts, last_ingested_at, len(existing) + 1, stream_id, replaces)
        self.fs.write_text(f"{self.raw_dir}/_intents/{batch_id}.json", json.dumps(b.__dict__))
        return b

    def batch_files_path(self, batch_id: str) -> str:
        return f"{self.raw_dir}/_intents/{batch_id}.files"

    def batch_files(self, batch: Batch) -> DataFrame:
        return self.spark.read.parquet(self.batch_files_path(batch.batch_id))

    def write_part(self, batch: Batch, part: int, raw_rows: DataFrame, rejects: DataFrame,
                   log_rows: DataFrame, before_commit=lambda: None) -> None:
        """Write one part's outputs, then its commit marker.

        The marker of a batch that replaces rows is that of the rewritten RAW: old rows go as the new ones come.
        """
        sub = f"batch={batch.batch_id}/part={part}"
        raw_rows.write.mode("overwrite").parquet(f"{self.raw_dir}/data/{sub}")
        rejects.write.mode("overwrite").parquet(f"{self.quarantine_dir}/{sub}")
        log_rows.write.mode("overwrite").parquet(f"{self.log_dir}/{sub}")
        kept = None
        if batch.replaces:
            names = self.batch_files(batch).where(F.col("part") == part).select(
                F.col("path").alias(self.spec.lineage_column(FILE_NAME)))
            kept = self.raw_files_without(names)
        before_commit()
        self.still_held()
        if kept is None:
            self.fs.write_text(f"{self.raw_dir}/_commits/{batch.batch_id}-{part}", "")
        else:
            self.mark_rewritten(*kept, new_part=(batch.batch_id, part))

    def raw_files_without(self, doomed: DataFrame) -> tuple[list[str], list[str]]:
        """RAW's files once the rows whose value is in ``doomed`` (one column, named as in RAW) are gone.

        Only files that hold such rows are written anew. Returns RAW's new files and those they supersede.
        """
        if not self.raw_paths():
            return [], []
        raw, column = self.raw(), doomed.columns[0]
        where = raw.select(column, F.col("_metadata.file_path").alias("__file"))
        touched = sorted(data_file(r[0]) for r in where.join(doomed, column, "left_semi").select("__file").distinct().collect())
        files = [data_file(f) for f in raw.inputFiles()]
        if not set(touched) <= set(files):
            raise RuntimeError(f"data files of {self.spec.dataset} can't be told apart by name")
        kept = sorted(set(files) - set(touched))
        if touched:
            path = f"{self.raw_dir}/rewritten/{uuid.uuid4().hex}"
            rows = self.spark.read.schema(raw.schema).parquet(*touched)
            rows.join(doomed, column, "left_anti").select(*raw.columns).write.parquet(path)
            kept.append(path)
        return kept, touched

    def mark_rewritten(self, files: list[str], superseded: list[str], new_part: tuple[str, int] | None = None,
                       quarantine: str | None = None, schema: T.StructType | None = None) -> None:
        """Make ``files``, and the rows of ``new_part``, the whole of RAW; ``quarantine`` replaces all rejects so far.

        ``schema`` gives RAW's columns new types, in which ``files`` and ``new_part`` are written.
        """
        self.still_held()
        parts = self._committed()
        body = self.rewritten() or {}
        rejects = {"quarantine": body.get("quarantine"), "quarantined_parts": body.get("quarantined_parts", [])}
        if quarantine:
            rejects = {"quarantine": quarantine, "quarantined_parts": parts}
        retyped = body.get("retyped")
        if schema is not None:  # holds until RAW's next schema version
            versions = [n for n in self.fs.list_names(f"{self.raw_dir}/_schema") if n.endswith(".json")]
            retyped = {"after": len(versions), "schema": json.loads(schema.json())}
        if new_part:
            files = [*files, f"{self.raw_dir}/data/batch={new_part[0]}/part={new_part[1]}"]
            parts = [*parts, new_part]
        n = max(self._versions(self.raw_dir), default=0) + 1
        self.fs.write_text(f"{self.raw_dir}/_versions/{n:08d}",
                           json.dumps({"files": files, "parts": parts, "superseded": superseded, "retyped": retyped, **rejects}))

    def superseded(self) -> list[str]:
        """Files and folders of this dataset that hold data but are no longer read, all versions since the first included."""
        old = set()
        for n in self._versions(self.raw_dir):
            old.update(json.loads(self.fs.read_text(f"{self.raw_dir}/_versions/{n:08d}"))["superseded"])
        body = self.rewritten() or {}
        old.update(f"{self.quarantine_dir}/batch={b}/part={p}" for b, p in body.get("quarantined_parts", ()))
        old.update(f"{self.quarantine_dir}/rewritten/{n}" for n in self.fs.list_names(f"{self.quarantine_dir}/rewritten"))
        for base, seed in [(self.staging_dir, self.staging_seed), *((self.subset_dir(s.name), None) for s in self.spec.subsets)]:
            old.update(f"{base}/{n}" for n in self.fs.list_names(base) if n.startswith("v="))
            old.update(f"{base}/{sub}/{n}" for sub in ("winners", "changes") for n in self.fs.list_names(f"{base}/{sub}"))
            old.update([seed] if seed else [])
            old -= {self.current_version_path(base, seed), self.version_note(base).get("winners")}
        return sorted(old - {body.get("quarantine"), *self.raw_paths()})

    # ---- reads ----------------------------------------------------------------------------
    def raw_paths(self) -> list[str]:
        body = self.rewritten()
        first = body["files"] if body else [self.raw_seed] if self.raw_seed else []
        covered = self._covered()
        return first + [f"{self.raw_dir}/data/batch={b}/part={p}" for b, p in self._committed() if (b, p) not in covered]

    def raw(self) -> DataFrame:
        schema = self.raw_schema()
        if schema is None:
            raise ValueError(f"RAW of {self.spec.dataset} does not exist yet")
        paths = self.raw_paths()
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def raw_batch(self, batch: Batch) -> DataFrame:
        """The committed RAW rows of one batch."""
        return self.raw_parts([(batch.batch_id, p) for p in sorted(self.committed_parts(batch.batch_id))])

    def raw_parts(self, parts: list[tuple[str, int]]) -> DataFrame:
        """The RAW rows of the given (batch id, part) pairs."""
        schema = self.raw_schema()
        paths = [f"{self.raw_dir}/data/batch={b}/part={p}" for b, p in parts]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def load_log(self) -> DataFrame:
        parts = self._part_paths(self.log_dir)
        frames = [self.spark.read.schema(LOAD_LOG_SCHEMA).parquet(*parts)] if parts else []
        if self.load_log_seed:
            seed = self.spark.read.parquet(self.load_log_seed)
            frames.insert(0, seed.select(*[F.col(f.name).cast(f.dataType) for f in LOAD_LOG_SCHEMA.fields]))
        if not frames:
            return self.spark.createDataFrame([], LOAD_LOG_SCHEMA)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out.where(F.col("dataset") == self.spec.dataset)

    def batch_log(self) -> DataFrame:
        """One row per file that a load batch of this deployment read, as the load reports take it."""
        parts = self._part_paths(self.log_dir)
        log = self.spark.read.schema(BATCH_LOG_SCHEMA).parquet(*parts) if parts \
            else self.spark.createDataFrame([], BATCH_LOG_SCHEMA)
        return log.withColumnRenamed("file_landed_at", "file_last_modified")

    def erased_dir(self, column: str) -> str:
        return f"{self.raw_dir}/_erased/{column}"

    def without_erased(self, rows: DataFrame) -> DataFrame:
        """``rows`` without those of erased key values, such as accounts."""
        for column in self.fs.list_names(f"{self.raw_dir}/_erased"):
            erased = self.spark.read.parquet(self.erased_dir(column))
            # in the column's type of today
            rows = rows.join(erased.select(F.col(column).cast(rows.schema[column].dataType)), column, "left_anti")
        return rows

    def quarantine(self) -> DataFrame:
        body = self.rewritten() or {}
        done = {(b, p) for b, p in body.get("quarantined_parts", ())}
        parts = [f"{self.quarantine_dir}/batch={b}/part={p}" for b, p in self._committed() if (b, p) not in done]
        if body.get("quarantine"):
            parts.append(body["quarantine"])
        if not parts:
            return self.spark.createDataFrame([], QUARANTINE_SCHEMA)
        return self.spark.read.schema(QUARANTINE_SCHEMA).parquet(*parts)

    # ---- versioned tables (STAGING, snapshot subsets) --------------------------------------
    def _versions(self, base: str) -> list[int]:
        return sorted(int(n) for n in self.fs.list_names(f"{base}/_versions") if n.isdigit())

    def current_version(self, base: str, seed: str | None = None) -> tuple[str, T.StructType | None] | None:
        """(data path, schema or None) of a versioned table's current version."""
        v = self._versions(base)
        if v:
            marker = json.loads(self.fs.read_text(f"{base}/_versions/{v[-1]:08d}"))
            schema = T.StructType.fromJson(marker["schema"]) if marker.get("schema") else None
            return marker["path"], schema
        return (seed, None) if seed else None

    def current_version_path(self, base: str, seed: str | None = None) -> str | None:
        cur = self.current_version(base, seed)
        return cur[0] if cur else None

    def read_version(self, base: str, seed: str | None = None) -> DataFrame | None:
        cur = self.current_version(base, seed)
        if cur is None:
            return None
        path, schema = cur
        # the folders of a partitioned version add no column
        reader = self.spark.read.option("recursiveFileLookup", "true")
        return (reader.schema(schema) if schema is not None else reader).parquet(path)

    def _mark(self, base: str, path: str, schema: T.StructType | None, note: dict | None = None) -> None:
        self.still_held()
        v = self._versions(base)
        n = (v[-1] + 1) if v else 1
        body = {"path": path, "schema": json.loads(schema.json()) if schema is not None else None,
                "note": note or {}}
        self.fs.write_text(f"{base}/_versions/{n:08d}", json.dumps(body))

    def version_note(self, base: str) -> dict:
        v = self._versions(base)
        if not v:
            return {}
        return json.loads(self.fs.read_text(f"{base}/_versions/{v[-1]:08d}")).get("note") or {}

    def publish(self, base: str, df: DataFrame, note: dict | None = None, before_mark=lambda: None) -> str:
        """Write ``df`` as the next version of the table at ``base`` and make it current."""
        v = self._versions(base)
        n = (v[-1] + 1) if v else 1
        path = f"{base}/v={n}"
        df.write.mode("overwrite").parquet(path)
        before_mark()
        self._mark(base, path, None, note)
        return path

    def raw_commits(self) -> list[str]:
        """Names of the committed RAW parts, the RAW state a STAGING version was built from."""
        return sorted(f"{b}-{p}" for b, p in self._committed())

    def add_columns(self, base: str, seed: str | None, fields: list[T.StructField]) -> None:
        """Widen the current version's schema in place: same data files, new columns read NULL."""
        cur = self.current_version(base, seed)
        path, schema = cur
        schema = schema or self.spark.read.parquet(path).schema
        for f in fields:
            schema = schema.add(T.StructField(f.name, f.dataType, True))
        self._mark(base, path, schema, self.version_note(base))

    def staging_path(self) -> str | None:
        return self.current_version_path(self.staging_dir, self.staging_seed)

    def staging(self) -> DataFrame | None:
        return self.read_version(self.staging_dir, self.staging_seed)

    def merged_note(self) -> dict:
        """Says that a STAGING version reflects all committed RAW parts under this configuration."""
        return {"raw_commits": self.raw_commits(), "config": self._config_mark()}

    def publish_staging(self, df: DataFrame, before_mark=lambda: None, merged: bool = True, partitions: int = 1,
                        partition: Column | None = None, winners: DataFrame | None = None) -> str:
        """Make ``df`` the current STAGING; ``merged`` says that it reflects all committed RAW parts.

        ``partition`` deals rows of ``df`` and of ``winners``, the record of each key's winner, to ``partitions``.
        """
        n = max(self._versions(self.staging_dir), default=0) + 1
        path, note = f"{self.staging_dir}/v={n}", self.merged_note() if merged else {}
        rows = [(df, path)]
        if winners is not None:
            note |= {"partitions": partitions, "winners": f"{self.staging_dir}/winners/{n}"}
            rows.append((winners, note["winners"]))
        for frame, home in rows:
            dealt = frame.withColumn(PARTITION, F.lit(0) if partition is None else partition)
            if partitions > 1:
                dealt = by_partition(dealt)
            dealt.write.mode("overwrite").partitionBy(PARTITION).parquet(home)
        before_mark()
        self._mark(self.staging_dir, path, df.schema, note)
        return path

    def partitions(self, path: str, wanted: list[int], schema: T.StructType | None = None) -> DataFrame:
        """Rows of the ``wanted`` partitions of a table that :meth:`publish_staging` wrote, with their partition."""
        schema = schema or self.spark.read.option("recursiveFileLookup", "true").parquet(path).schema
        whole = T.StructType([*schema.fields, T.StructField(PARTITION, T.IntegerType())])
        return self.spark.read.schema(whole).parquet(path).where(F.col(PARTITION).isin(wanted))

    def plan_change(self, change: dict) -> None:
        """Record partitions to be replaced: ``moves`` from one folder to another, and the ``note`` and ``schema`` of STAGING afterwards."""
        self.still_held()
        n = max(self._versions(self.staging_dir), default=0) + 1
        self.fs.write_text(f"{self.staging_dir}/_changes/{n:08d}", json.dumps(change))

    def finish_change(self) -> None:
        """Replace the partitions that a run has planned, also if it stopped before or while it did."""
        n = max(self._versions(self.staging_dir), default=0) + 1
        plan = f"{self.staging_dir}/_changes/{n:08d}"
        if not self.fs.exists(plan):
            return
        change = json.loads(self.fs.read_text(plan))
        for path, home in change["moves"]:
            self.still_held()
            (by_partition(self.spark.read.parquet(path)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION).parquet(home))
        self._mark(self.staging_dir, self.staging_path(), T.StructType.fromJson(change["schema"]), change["note"])

    def _config_mark(self) -> int:
        """Changes with the dataset's configuration, such as an added flatten field."""
        return crc32(repr(self.spec).encode())

    def staging_is_current(self) -> bool:
        """True when the current STAGING was merged from exactly the committed RAW parts under this configuration."""
        note = self.version_note(self.staging_dir) if self._versions(self.staging_dir) else {}
        return note.get("raw_commits") == self.raw_commits() and note.get("config") == self._config_mark()

    def unmerged_parts(self) -> list[tuple[str, int]] | None:
        """RAW parts committed since the current STAGING was merged; None if it must be built from all of RAW."""
        note = self.version_note(self.staging_dir)
        merged, now = set(note.get("raw_commits") or ()), self._committed()
        if note.get("raw_commits") is None or not note.get("winners") or note.get("config") != self._config_mark() or merged - set(self.raw_commits()):
            return None
        new = [(b, p) for b, p in now if f"{b}-{p}" not in merged]
        return None if self._covered() & set(new) else new

    def evolve_staging(self, fields: list[T.StructField]) -> None:
        if fields:
            self.add_columns(self.staging_dir, self.staging_seed, fields)

    def subset_dir(self, subset_name: str) -> str:
        return f"{self.curated_dir}/{subset_name}"
