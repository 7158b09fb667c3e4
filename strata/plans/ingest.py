"""Loading a dataset's pending files from the landing bucket into RAW.

A load run is one batch with a single ingest time. The batch's file list and
time are recorded before anything is read (an intent); the files are loaded in
parts, each part writing its RAW rows, rejected records and one load-log row
per file, then a commit marker. A stopped run is resumed by the next run: the
open batch is finished with its recorded time and files, and parts already
committed are not read again.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.typing import physical
from strata.operators.indexing import dense_index
from strata.plans.fs import stored
from strata.plans.lake import Batch, DatasetStore
from strata.sources import inference, landing, objects, parquet
from strata.sources.load import FileLoad, file_headers, log_status, parsed_records
from strata.sources.records import CHUNK_LINES
from strata.spec import config_type

Hook = Callable[[str], None]


def _no_hook(_: str) -> None:
    return None


def log_rows(per_file: DataFrame, dataset: str, batch: int, stream_id: str | None, loaded_at: Column, status: Column) -> DataFrame:
    """The load log's rows of the files that a batch read."""
    error = F.coalesce("error", "first_error") if "first_error" in per_file.columns else F.col("error")
    return per_file.select(
        "load_id", F.lit(dataset).alias("dataset"), F.col("__path").alias("file_path"), F.col("__checksum").alias("file_checksum"),
        F.col("__last_modified_ntz").alias("file_last_modified"), loaded_at.cast("timestamp").alias("loaded_at"), status.alias("status"),
        F.col("records").cast("bigint").alias("rows_parsed"), F.col("loaded").cast("bigint").alias("rows_loaded"),
        error.alias("first_error"), F.col("load_id").alias("entry_id"), F.lit(batch).cast("bigint").alias("batch_id"),
        F.lit(stream_id).cast("string").alias("stream_id"), loaded_at.cast("timestamp").alias("started_at"),
        F.col("last_modified").alias("file_landed_at"))


class Ingest:
    """Load pending files of one dataset from a bucket (listing + content tables) into RAW."""

    typed_records = None  # how to get typed records of files that aren't CSV

    def __init__(self, store: DatasetStore, landed_files: DataFrame, landed_lines: DataFrame,
                 chunk_lines: int = CHUNK_LINES, checksums: DataFrame | None = None,
                 unreadable: DataFrame | None = None):
        self.store = store
        self.spec = store.spec
        self.landed_files = landed_files
        self.lines = landed_lines
        self.chunk_lines = chunk_lines
        self.checksums = checksums
        self.unreadable = unreadable  # file_id and error of objects that fail as a whole

    # ---- selection ---------------------------------------------------------------------
    def sources(self) -> DataFrame:
        return landing.source_files(self.landed_files, self.spec)

    def pending(self) -> DataFrame:
        """The files to load, stored: their size then lets joins send them to the lines, rather than shuffle all text."""
        return stored(landing.pending_files(self.sources(), self.store.load_log(), self.spec), "pending-files")

    def records(self, files: DataFrame) -> DataFrame:
        return parsed_records(files, self.lines, self.chunk_lines)

    # ---- schema --------------------------------------------------------------------------
    def infer_columns(self) -> list[inference.InferredColumn]:
        """RAW's data columns from the first ``max_file_count`` files with data."""
        sample = inference.sample_files(self.sources(), self.lines, self.spec.max_file_count, self.chunk_lines)
        heads = stored(file_headers(sample, self.lines, self.chunk_lines), "headers")
        return inference.infer(self.records(sample), sample, self.spec.overrides, heads=heads)

    def create_raw(self) -> T.StructType:
        """Create RAW with the inferred schema, unless it exists."""
        existing = self.store.raw_schema()
        if existing is not None:
            return existing
        cols = self.infer_columns()
        fields = [T.StructField(c.name, physical(c.final), c.nullable) for c in cols]
        fields += [T.StructField(s.name, config_type(s.type_name), False) for s in self.spec.system_columns]
        schema = T.StructType(fields)
        self.store.set_raw_schema(schema)
        return schema

    def new_columns(self, pending: DataFrame) -> list[inference.InferredColumn]:
        schema = self.store.raw_schema()
        return inference.new_columns(pending, self.lines, schema.fieldNames(), self.chunk_lines)

    def evolve_raw(self, pending: DataFrame) -> list[inference.InferredColumn]:
        """Add the new header columns of the pending files to RAW (typed by inference), and new lineage columns."""
        added = self.new_columns(pending)
        if added:
            schema = self.store.raw_schema()
            for c in added:
                schema = schema.add(T.StructField(c.name, physical(c.final), True))
            self.store.set_raw_schema(schema)
        self.add_lineage_columns()
        return added

    def add_lineage_columns(self) -> None:
        """Add lineage columns to RAW that the configuration has gained since RAW was created; older rows read NULL."""
        schema = self.store.raw_schema()
        new = [c for c in self.spec.system_columns if c.name not in schema.fieldNames()]
        if new:
            self.store.set_raw_schema(T.StructType([*schema.fields, *(T.StructField(c.name, config_type(c.type_name), True) for c in new)]))

    def evolved_schema(self, pending: DataFrame) -> T.StructType:
        schema = self.store.raw_schema()
        for c in self.new_columns(pending):
            schema = schema.add(T.StructField(c.name, physical(c.final), True))
        return schema

    # ---- batches ------------------------------------------------------------------------
    def next_ingest_time(self) -> str:
        """Now, or just after the latest ingest time already in RAW if that is later."""
        now = datetime.now(timezone.utc)
        latest = self.store.latest_ingest_time()
        if latest is not None:
            now = max(now, datetime.fromisoformat(latest) + timedelta(milliseconds=1))
        return now.astimezone(timezone.utc).isoformat()

    def begin(self, parts: int = 1, hook: Hook = _no_hook) -> Batch | None:
        """Start a batch over the pending files (evolving RAW first); None when nothing is pending."""
        pending = self.pending()
        if pending.limit(1).count() == 0:
            return None
        self.evolve_raw(pending)
        hook("evolved")
        base = self.store.load_log().agg(F.max("load_id")).first()[0] or 0
        files = dense_index(pending.select("file_id", "path", "size_bytes", "last_modified"), ["path"], "ordinal")
        files = files.select("*", (F.lit(base) + F.col("ordinal") + 1).alias("load_id"),
                             F.pmod(F.xxhash64("path"), F.lit(parts)).alias("part")).drop("ordinal")
        return self.store.begin_batch(files, self.next_ingest_time(), parts)

    def reload(self, files: DataFrame) -> Batch | None:
        """Load the given source files again, in place of the RAW rows they gave before; None if there are none."""
        if files.limit(1).count() == 0:
            return None
        self.evolve_raw(files)
        base = self.store.load_log().agg(F.max("load_id")).first()[0] or 0
        listed = dense_index(files.select("file_id", "path", "size_bytes", "last_modified"), ["path"], "ordinal")
        listed = listed.select("*", (F.lit(base) + F.col("ordinal") + 1).alias("load_id"), F.lit(0).alias("part"))
        batch = self.store.begin_batch(listed.drop("ordinal"), self.next_ingest_time(), 1, replaces=True)
        self.load_part(batch, 0)
        return batch

    def run_files(self, files: DataFrame, batch_id: str, parts: int = 1,
                  per_file_times: bool = True, stream_id: str | None = None) -> Batch | None:
        """Load the given listing rows as the batch ``batch_id``, once.

        Files already recorded as loaded are skipped; a batch already begun is
        finished (or left alone when complete), so redelivering the same files
        under the same id loads nothing twice. With ``per_file_times`` each file
        gets its own ingest time, increasing in (last_modified, path) order
        after the batch time; otherwise the batch shares one.
        """
        batch = self.store.find_batch(batch_id)
        if batch is None:
            todo = stored(files.join(landing.loaded_paths(self.store.load_log(), self.spec), "path", "left_anti"), "pending-files")
            if todo.limit(1).count() == 0:
                return None
            self.evolve_raw(todo)
            base = self.store.load_log().agg(F.max("load_id")).first()[0] or 0
            start = datetime.fromisoformat(self.next_ingest_time())
            ranked = dense_index(todo.select("file_id", "path", "size_bytes", "last_modified"),
                                 ["last_modified", "path"], "ordinal")
            ranked = ranked.select(
                "file_id", "path", "size_bytes", "last_modified",
                (F.lit(base) + F.col("ordinal") + 1).alias("load_id"),
                F.pmod(F.xxhash64("path"), F.lit(parts)).alias("part"),
                (F.lit(start) + F.make_dt_interval(secs=F.col("ordinal") / F.lit(1000.0))).alias("ingested_at"))
            if not per_file_times:
                ranked = ranked.drop("ingested_at")
            count = ranked.count() if per_file_times else 1
            last = start + timedelta(milliseconds=max(count - 1, 0))
            batch = self.store.begin_batch(ranked, start.isoformat(), parts, batch_id, last.isoformat(),
                                           stream_id)
        done = self.store.committed_parts(batch.batch_id)
        for p in range(batch.parts):
            if p not in done:
                self.load_part(batch, p)
        return batch

    def load_part(self, batch: Batch, part: int, hook: Hook = _no_hook) -> None:
        files = self.store.batch_files(batch).where(F.col("part") == part)
        ingested = F.lit(datetime.fromisoformat(batch.ingested_at))
        fl = FileLoad(files, self.lines, self.store.raw_schema(), self.spec_json_columns(), ingested,
                      self.chunk_lines, self.checksums, self.spec.system_columns, self.typed_records)
        fl.typed = self.store.without_erased(fl.typed)
        fl.typed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            per_file = fl.per_file().join(fl.meta, "file_id")
            if self.unreadable is None:
                per_file = per_file.withColumn("error", F.lit(None).cast("string"))
            else:
                per_file = per_file.join(self.unreadable, "file_id", "left")
            loaded_at = F.col("ingested_at") if "ingested_at" in files.columns else ingested
            status = F.when(F.col("error").isNotNull(), F.lit(landing.FAILED_STATUS)).otherwise(log_status(F.col("records"), F.col("rejected")))
            log = log_rows(per_file, self.spec.dataset, batch.number, batch.stream_id, loaded_at, status)
            self.store.write_part(batch, part, fl.accepted(), fl.rejected(), log,
                                  before_commit=lambda: hook(f"written:{part}"))
        finally:
            fl.typed.unpersist()
        hook(f"committed:{part}")

    def spec_json_columns(self) -> list[str]:
        return [c for c, t in self.spec.overrides.items() if isinstance(t, T.VariantType)]

    def run(self, parts: int = 1, hook: Hook = _no_hook) -> Batch | None:
        """Finish an interrupted batch if there is one, else load the pending files."""
        batch = self.store.open_batch()
        if batch is None:
            batch = self.begin(parts, hook)
            if batch is None:
                return None
        hook("begun")
        done = self.store.committed_parts(batch.batch_id)
        for p in range(batch.parts):
            if p not in done:
                self.load_part(batch, p, hook)
        return batch


class ParquetIngest(Ingest):
    """Load pending Parquet files of one dataset from a bucket kept as files into RAW."""

    def __init__(self, store: DatasetStore, landed_files: DataFrame, bucket_dir: str, checksums: DataFrame):
        super().__init__(store, landed_files, None, checksums=checksums)
        self.bucket_dir = bucket_dir
        self.typed_records = parquet.typed_records(bucket_dir)

    def infer_columns(self) -> list[inference.InferredColumn]:
        first = self.sources().orderBy("path").limit(self.spec.max_file_count)
        return parquet.columns(parquet.read(self.store.spark, self.bucket_dir, first), self.spec.overrides)

    def new_columns(self, pending: DataFrame) -> list[inference.InferredColumn]:
        return parquet.columns(parquet.read(self.store.spark, self.bucket_dir, pending), {}, self.store.raw_schema().fieldNames())


def bucket_ingest(store: DatasetStore, bucket_dir: str, listing: DataFrame | None = None) -> Ingest:
    """Load a dataset from a bucket kept as files, in the file format of its configuration.

    ``listing`` may name some of the bucket's files only. Of those, the content of pending ones is read.
    """
    spark, spec = store.spark, store.spec
    listing = objects.listing(spark, bucket_dir, spec.bucket) if listing is None else listing
    pending = landing.pending_files(landing.source_files(listing, spec), store.load_log(), spec)
    sums = objects.checksums(spark, bucket_dir, pending)
    if spec.file_format == "PARQUET":
        return ParquetIngest(store, listing, bucket_dir, sums)
    return Ingest(store, listing, objects.lines(spark, bucket_dir, pending), checksums=sums)
