"""Landing and RAW-load jobs over a folder of tables.

Every function takes ``(spark, tables_dir)``; ``tables_dir`` holds
``landed_files``, ``landed_lines``, ``load_log``, ``raw_user_events`` and
``staging_user_events``. The given RAW, STAGING and load log are read in place
as the state left by earlier runs; jobs that write keep their own state in a
fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import datasets, tables
from strata.functions import csv as C
from strata.operators import staging as S
from strata.plans.ingest import Ingest
from strata.plans.lake import DatasetStore, new_root
from strata.sources import landing
from strata.sources.load import FileLoad, file_headers, headers, status


class Stop(RuntimeError):
    """Raised by a test hook to stop a run part way, as a lost driver would."""


def ingest_for(spark: SparkSession, d: str, name: str, spec=None, *, with_state: bool = True) -> Ingest:
    spec = spec or datasets.user_events()
    seeds = dict(raw_seed=tables.table_path(d, tables.RAW_USER_EVENTS),
                 staging_seed=tables.table_path(d, tables.STAGING_USER_EVENTS),
                 load_log_seed=tables.table_path(d, tables.LOAD_LOG)) if with_state else {}
    store = DatasetStore(spark, new_root(spark, name), spec, **seeds)
    return Ingest(store, tables.read(spark, d, tables.LANDED_FILES), tables.read(spark, d, tables.LANDED_LINES))


def source_file_scan(spark: SparkSession, d: str) -> DataFrame:
    """The events dataset's objects in the bucket, as a load selects them."""
    return ingest_for(spark, d, "scan").sources().select("path", "relative_path", "size_bytes", "last_modified")


def pending_files(spark: SparkSession, d: str) -> DataFrame:
    """Listed events files never loaded before, whatever their current content."""
    return ingest_for(spark, d, "pending").pending().select("path", "size_bytes", "last_modified",
                                                            "previously_failed")


def file_lineage(spark: SparkSession, d: str) -> DataFrame:
    """Per source file: the __FILE_NAME, __FILE_CHECKSUM and __FILE_LAST_MODIFIED values its rows carry."""
    ing = ingest_for(spark, d, "lineage")
    return landing.lineage(ing.sources(), ing.lines).select("path", "checksum", "last_modified_ntz")


def rewritten_files(spark: SparkSession, d: str) -> DataFrame:
    """Source files whose path was loaded before with other content."""
    return rewritten(ingest_for(spark, d, "rewritten"))


def rewritten(ing: Ingest) -> DataFrame:
    """Per source file whose content is no longer what was last loaded: both checksums and times."""
    log = ing.store.load_log().where(F.col("status").isin(*landing.LOADED_STATUSES))
    last = log.groupBy(F.col("file_path").alias("path")).agg(
        F.max_by(F.struct("file_checksum", "file_last_modified", "loaded_at"),
                 F.struct("loaded_at", "load_id")).alias("l"))
    src = ing.sources()
    cur = landing.lineage(src.join(last, "path", "left_semi"), ing.lines)
    return cur.join(last, "path").where(F.col("checksum") != F.col("l.file_checksum")).select(
        "path", F.col("l.file_checksum").alias("logged_checksum"), F.col("checksum").alias("current_checksum"),
        F.col("l.file_last_modified").alias("logged_last_modified"),
        F.col("last_modified_ntz").alias("current_last_modified"), F.col("l.loaded_at").alias("loaded_at"))


def load_status(spark: SparkSession, d: str) -> DataFrame:
    """One row: pending files and bytes, the last successful load, and files that only ever failed."""
    ing = ingest_for(spark, d, "status")
    spec = ing.spec
    log = ing.store.load_log()
    ok = F.col("status").isin(*landing.LOADED_STATUSES)
    pend = ing.pending().select(F.lit(1).alias("pending"), F.col("size_bytes"),
                                F.lit(None).cast("struct<loaded_at:timestamp,load_id:bigint>").alias("ord"),
                                F.lit(None).cast("string").alias("path"), F.lit(None).cast("boolean").alias("failed"))
    loaded = log.where(ok).select(F.lit(0).alias("pending"), F.lit(0).cast("bigint").alias("size_bytes"),
                                  F.struct("loaded_at", "load_id").alias("ord"), F.col("file_path").alias("path"),
                                  F.lit(None).cast("boolean").alias("failed"))
    failed = log.groupBy("file_path").agg(F.bool_and(F.col("status") == landing.FAILED_STATUS).alias("failed")) \
        .select(F.lit(0).alias("pending"), F.lit(0).cast("bigint").alias("size_bytes"),
                F.lit(None).cast("struct<loaded_at:timestamp,load_id:bigint>").alias("ord"),
                F.lit(None).cast("string").alias("path"), "failed")
    u = pend.unionByName(loaded).unionByName(failed)
    last = F.max_by(F.struct("path", F.col("ord.loaded_at").alias("at")), "ord")
    return u.agg(F.sum("pending").cast("bigint").alias("pending_files"),
                 F.coalesce(F.sum(F.when(F.col("pending") == 1, F.col("size_bytes"))), F.lit(0)).cast("bigint")
                 .alias("pending_bytes"),
                 last.alias("last"),
                 F.count_if(F.coalesce(F.col("failed"), F.lit(False))).alias("failed_files")).select(
        F.lit(spec.dataset).alias("dataset"), "pending_files", "pending_bytes",
        F.col("last.path").alias("last_loaded_path"), F.col("last.at").alias("last_loaded_at"), "failed_files")


def _source_records(spark, d, name):
    ing = ingest_for(spark, d, name)
    src = ing.sources()
    return ing, src, ing.records(src).join(src.select("file_id", "path"), "file_id")


def csv_dialect_scan(spark: SparkSession, d: str) -> DataFrame:
    """Every events file split into records and fields under the dataset's dialect."""
    _, _, recs = _source_records(spark, d, "dialect")
    return recs.select("path", "record_no", "fields")


def csv_null_tokens(spark: SparkSession, d: str) -> DataFrame:
    """Data records with the dialect's null tokens turned into NULL."""
    _, _, recs = _source_records(spark, d, "nulls")
    return recs.where(F.col("record_no") >= 1).select("path", "record_no", C.null_tokens(F.col("fields")).alias("fields"))


def csv_ragged_rows(spark: SparkSession, d: str) -> DataFrame:
    """Data records whose field count differs from their file's header, and what the load does."""
    _, _, recs = _source_records(spark, d, "ragged")
    h = headers(recs).select("file_id", F.size("columns").alias("header_fields"))
    data = recs.where(F.col("record_no") >= 1).join(h, "file_id")
    n = F.size("fields")
    return data.where(n != F.col("header_fields")).select(
        "path", "record_no", F.col("header_fields").cast("int"), n.cast("int").alias("record_fields"),
        F.when(n < F.col("header_fields"), F.lit("padded")).otherwise(F.lit("truncated")).alias("action"))


def header_variants(spark: SparkSession, d: str) -> DataFrame:
    """Distinct header layouts among the events files, with columns RAW does not have yet."""
    ing = ingest_for(spark, d, "headers")
    src = ing.sources()
    raw_cols = [c.upper() for c in ing.store.raw_schema().fieldNames()]
    h = file_headers(src, ing.lines).join(src.select("file_id", "path"), "file_id")
    g = h.groupBy("columns").agg(F.count(F.lit(1)).alias("files"), F.min("path").alias("first_path"))
    known = F.array(*[F.lit(c) for c in raw_cols])
    return g.select("columns", "files", "first_path",
                    F.filter("columns", lambda c: ~F.array_contains(known, c)).alias("new_columns"))


def load_by_name(spark: SparkSession, d: str) -> DataFrame:
    """Header fields of each pending file, mapped to RAW columns by name."""
    ing = ingest_for(spark, d, "by-name")
    pend = ing.pending()
    raw_cols = [c.upper() for c in ing.store.raw_schema().fieldNames()]
    h = file_headers(pend, ing.lines).join(pend.select("file_id", "path"), "file_id")
    e = h.select("path", F.posexplode("header_text").alias("pos", "header_text"))
    name = F.upper("header_text")
    return e.select("path", (F.col("pos") + 1).cast("int").alias("position"), "header_text",
                    name.alias("column_name"), name.isin(*raw_cols).alias("known"))


def _file_load(ing: Ingest) -> tuple[FileLoad, DataFrame]:
    pend = ing.pending()
    schema = ing.evolved_schema(pend)
    fl = FileLoad(pend, ing.lines, schema, ing.spec_json_columns(), F.current_timestamp(),
                  system_columns=ing.spec.system_columns)
    return fl, pend


def reject_summary_by_file(spark: SparkSession, d: str) -> DataFrame:
    """Per pending file: data records, loaded rows, rejected records and a status."""
    fl, _ = _file_load(ingest_for(spark, d, "reject-summary"))
    pf = fl.per_file()
    return pf.select("path", F.col("records").cast("bigint"), F.col("loaded").cast("bigint"),
                     F.col("rejected").cast("bigint"), status(F.col("records"), F.col("rejected")).alias("status"))


def load_rejects(spark: SparkSession, d: str) -> DataFrame:
    """Run the load and return the records it quarantined."""
    ing = ingest_for(spark, d, "rejects")
    ing.run()
    return ing.store.quarantine().select("path", "record_no", "first_bad_column", "bad_value")


def value_shape(text: F.Column) -> F.Column:
    """The shape of a value: digits become 9, letters a, everything else is kept."""
    return F.regexp_replace(F.regexp_replace(text, r"[0-9]", "9"), r"\p{L}", "a")


def reject_patterns(spark: SparkSession, d: str) -> DataFrame:
    """Rejected records of a load grouped by failing column and value shape, with a sample
    location, so producers can see which malformed values they send and how often."""
    rej = load_rejects(spark, d)
    return rej.groupBy("first_bad_column", value_shape(F.col("bad_value")).alias("value_shape")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("path").alias("files"),
        F.min(F.struct("path", "record_no")).alias("first"),
    ).select("first_bad_column", "value_shape", "records", "files",
             F.col("first.path").alias("example_path"), F.col("first.record_no").alias("example_record_no"))


def raw_load_incremental(spark: SparkSession, d: str) -> DataFrame:
    """Append every pending events file to RAW; return the appended rows."""
    ing = ingest_for(spark, d, "load")
    batch = ing.run()
    return ing.store.raw_batch(batch) if batch else ing.store.raw().limit(0)


def raw_load_restart(spark: SparkSession, d: str) -> DataFrame:
    """Stop a load after RAW is altered, then again after a part is written but before its
    commit; the third run finishes the batch. Returns the batch's appended rows."""
    ing = ingest_for(spark, d, "restart")
    for stop_at in ("evolved", "written:0"):
        def hook(point: str, stop_at=stop_at) -> None:
            if point == stop_at:
                raise Stop(point)
        try:
            ing.run(hook=hook)
        except Stop:
            pass
    batch = ing.run() or ing.store.batches()[-1]
    return ing.store.raw_batch(batch)


def infer_raw_schema(spark: SparkSession, d: str) -> DataFrame:
    """RAW's columns inferred from the first five events files with data; creates RAW if absent."""
    ing = ingest_for(spark, d, "infer", with_state=False)
    cols = ing.infer_columns()
    ing.create_raw()
    return spark.createDataFrame([(c.position, c.name, c.final.simpleString(), c.nullable) for c in cols],
                                 "position int, column_name string, data_type string, nullable boolean")


def column_overrides(spark: SparkSession, d: str) -> DataFrame:
    """Inferred and final type per column, with the configured overrides applied."""
    cols = ingest_for(spark, d, "overrides", with_state=False).infer_columns()
    return spark.createDataFrame(
        [(c.name.upper(), c.inferred.simpleString(), c.final.simpleString(), c.overridden) for c in cols],
        "column_name string, inferred_type string, final_type string, overridden boolean")


def raw_schema_evolution(spark: SparkSession, d: str) -> DataFrame:
    """Alter RAW with the new header columns of the pending files; list RAW's columns after."""
    ing = ingest_for(spark, d, "evolve-raw")
    before = set(ing.store.raw_schema().fieldNames())
    ing.evolve_raw(ing.pending())
    schema = ing.store.raw_schema()
    return spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString(), f.name not in before) for i, f in enumerate(schema.fields)],
        "position int, column_name string, data_type string, added boolean")


def _staging_missing(ing: Ingest) -> list[T.StructField]:
    raw_schema = ing.evolved_schema(ing.pending())
    return S.missing_columns(ing.store.staging().schema, S.wanted_schema(raw_schema, ing.spec))


def staging_schema_diff(spark: SparkSession, d: str) -> DataFrame:
    """Columns STAGING lacks: RAW's (after evolution, minus exclusions) and missing flatten fields."""
    missing = _staging_missing(ingest_for(spark, d, "staging-diff"))
    return spark.createDataFrame([(i + 1, f.name.upper(), f.dataType.simpleString()) for i, f in enumerate(missing)],
                                 "position int, column_name string, data_type string")


def staging_evolve(spark: SparkSession, d: str) -> DataFrame:
    """Add the missing columns to STAGING in place (no rows rewritten); twice, the second a no-op."""
    ing = ingest_for(spark, d, "staging-evolve")
    ing.evolve_raw(ing.pending())
    for _ in range(2):
        store: DatasetStore = ing.store
        store.evolve_staging(S.missing_columns(store.staging().schema,
                                               S.wanted_schema(store.raw_schema(), ing.spec)))
    return ing.store.staging()




# DuckDB statements of what the landing jobs return, over views named after the tables.
SOURCE_FILES_SQL = """
SELECT path, substr(path, length('user_activity/user_events/') + 1) AS relative_path, size_bytes, last_modified
FROM landed_files
WHERE bucket = 'landing' AND starts_with(path, 'user_activity/user_events/')
  AND regexp_matches(substr(path, length('user_activity/user_events/') + 1), '(^|/)[^/]*\\.csv$')
"""

PENDING_FILES_SQL = f"""
SELECT f.path, f.size_bytes, f.last_modified,
       EXISTS (SELECT 1 FROM load_log l WHERE l.file_path = f.path AND l.status = 'LOAD_FAILED'
               AND l.dataset = 'USER_ACTIVITY.USER_EVENTS') AS previously_failed
FROM ({SOURCE_FILES_SQL}) f
WHERE NOT EXISTS (SELECT 1 FROM load_log l WHERE l.file_path = f.path
                  AND l.status IN ('LOADED', 'PARTIALLY_LOADED') AND l.dataset = 'USER_ACTIVITY.USER_EVENTS')
"""

FILE_LINEAGE_SQL = f"""
WITH content AS (
  SELECT file_id, sha256(string_agg(text || chr(10), '' ORDER BY line_no)) AS checksum
  FROM (SELECT DISTINCT file_id, line_no, text FROM landed_lines) GROUP BY file_id)
SELECT f.path, coalesce(c.checksum, sha256('')) AS checksum,
       (f.last_modified AT TIME ZONE 'UTC') AS last_modified_ntz
FROM landed_files f JOIN ({SOURCE_FILES_SQL}) s ON s.path = f.path LEFT JOIN content c ON c.file_id = f.file_id
"""

REWRITTEN_FILES_SQL = f"""
WITH last AS (
  SELECT file_path, arg_max(file_checksum, (loaded_at, load_id)) AS logged_checksum,
         arg_max(file_last_modified, (loaded_at, load_id)) AS logged_last_modified, max(loaded_at) AS loaded_at
  FROM load_log WHERE status IN ('LOADED', 'PARTIALLY_LOADED') AND dataset = 'USER_ACTIVITY.USER_EVENTS'
  GROUP BY file_path)
SELECT c.path, l.logged_checksum, c.checksum AS current_checksum, l.logged_last_modified,
       c.last_modified_ntz AS current_last_modified, l.loaded_at
FROM ({FILE_LINEAGE_SQL}) c JOIN last l ON l.file_path = c.path
WHERE c.checksum <> l.logged_checksum
"""

LOAD_STATUS_SQL = f"""
WITH p AS (SELECT count(*) AS n, coalesce(sum(size_bytes), 0) AS b FROM ({PENDING_FILES_SQL})),
last AS (SELECT arg_max(file_path, (loaded_at, load_id)) AS path, max(loaded_at) AS at FROM load_log
         WHERE status IN ('LOADED', 'PARTIALLY_LOADED') AND dataset = 'USER_ACTIVITY.USER_EVENTS'),
failed AS (SELECT count(*) AS n FROM (SELECT file_path FROM load_log WHERE dataset = 'USER_ACTIVITY.USER_EVENTS'
                                     GROUP BY file_path HAVING bool_and(status = 'LOAD_FAILED')))
SELECT 'USER_ACTIVITY.USER_EVENTS' AS dataset, p.n AS pending_files, p.b AS pending_bytes,
       last.path AS last_loaded_path, last.at AS last_loaded_at, failed.n AS failed_files
FROM p, last, failed
"""
