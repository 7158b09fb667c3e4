"""Reports over RAW and the load log: JSON health, NULLs, duplicates, lateness,
case variants, ignored corrections, reconciliations and cardinality estimates.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame; all of
them are single-pass aggregations or generators planned by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import datasets, tables
from strata.functions import json as J
from strata.functions.time import utc_day, utc_wall_clock

KEY = ("ID", "EVENT_TYPE", "EVENT_DATE")
VERSION_COLUMNS = ("NAME", "COUNTRY", "EVENT_METADATA", "SOURCE_PLATFORM")


def _raw(spark, d):
    return tables.read(spark, d, tables.RAW_USER_EVENTS)


def json_invalid_rows(spark: SparkSession, d: str) -> DataFrame:
    """RAW rows whose EVENT_METADATA holds no JSON object or array content, with the reason."""
    raw = _raw(spark, d)
    kind = J.json_kind(F.col("EVENT_METADATA"))
    return (raw.select("__FILE_NAME", "__FILE_ROW_NUMBER", "ID", "EVENT_TYPE", "EVENT_DATE", kind.alias("reason"))
            .where(F.col("reason").isin(J.NULL, J.EMPTY_OBJECT, J.EMPTY_ARRAY, J.SCALAR)))


def json_key_profile(spark: SparkSession, d: str) -> DataFrame:
    """Per top-level key of EVENT_METADATA objects: rows having it, JSON-null rows, value types."""
    as_map, _ = J.entries(J.parse(F.col("EVENT_METADATA")))
    kv = _raw(spark, d).select(F.explode(as_map).alias("json_key", "v"))
    t = J.value_type(F.col("v"))
    return kv.groupBy("json_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(t == "null").alias("null_rows"),
        F.array_sort(F.collect_set(F.when(t != "null", t))).alias("types"))


def column_null_profile(spark: SparkSession, d: str) -> DataFrame:
    """Rows and NULL rows per RAW column, in one aggregation pass."""
    raw = _raw(spark, d)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(raw.columns)]
    counts = raw.agg(*aggs)
    pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(raw.columns))
    return counts.selectExpr(f"stack({len(raw.columns)}, {pairs}) as (column_name, null_rows)", "__rows") \
        .select("column_name", F.col("__rows").alias("rows"), "null_rows")


def duplicate_key_groups(spark: SparkSession, d: str) -> DataFrame:
    """Merge keys found more than once in RAW, with their distinct versions and files."""
    raw = _raw(spark, d)
    g = raw.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*VERSION_COLUMNS)).alias("versions"),
        F.count_distinct("__FILE_NAME").alias("files"),
        F.min("__INGESTED_TIMESTAMP").alias("first_ingested"),
        F.max("__INGESTED_TIMESTAMP").alias("last_ingested"))
    return g.where(F.col("rows") >= 2)


def late_events(spark: SparkSession, d: str) -> DataFrame:
    """Per loaded file: rows, rows more than seven days older than their load, oldest event."""
    raw = _raw(spark, d)
    limit = utc_wall_clock(F.col("__INGESTED_TIMESTAMP")) - F.expr("INTERVAL 604800 SECONDS")
    return raw.groupBy("__FILE_NAME").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("EVENT_DATE") < limit).alias("late_rows"),
        F.min("EVENT_DATE").alias("oldest_event"))


def approx_key_cardinality(spark: SparkSession, d: str) -> DataFrame:
    """Per UTC ingest day: exact rows and a HyperLogLog++ estimate of distinct merge keys.

    The estimate's relative standard deviation is 1%, so the 5% bound holds with
    overwhelming probability; sketches merge map-side, so a hot day costs no
    more than its partial sketches.
    """
    raw = _raw(spark, d)
    return raw.groupBy(utc_day(F.col("__INGESTED_TIMESTAMP")).alias("ingest_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.struct(*KEY), rsd=0.01).cast("double").alias("approx_keys"))


def ignored_corrections(spark: SparkSession, d: str) -> DataFrame:
    """Keys whose latest RAW row differs from the earliest-ingested winner."""
    raw = _raw(spark, d)
    order = F.struct("__INGESTED_TIMESTAMP", "__FILE_NAME", "__FILE_ROW_NUMBER")
    row = F.struct("__INGESTED_TIMESTAMP", "__FILE_NAME", *VERSION_COLUMNS)
    g = raw.groupBy(*KEY).agg(F.min_by(row, order).alias("w"), F.max_by(row, order).alias("l"))
    changed = F.filter(
        F.array(*[F.when(~F.col(f"w.{c}").eqNullSafe(F.col(f"l.{c}")), F.lit(c)) for c in VERSION_COLUMNS]),
        lambda x: x.isNotNull())
    return g.select(*KEY,
                    F.col("w.__INGESTED_TIMESTAMP").alias("winner_ingested"),
                    F.col("l.__INGESTED_TIMESTAMP").alias("latest_ingested"),
                    F.col("w.__FILE_NAME").alias("winner_file"),
                    F.col("l.__FILE_NAME").alias("latest_file"),
                    changed.alias("changed")).where(F.size("changed") > 0)


def case_variant_values(spark: SparkSession, d: str) -> DataFrame:
    """EVENT_TYPE and COUNTRY values that differ only by case or surrounding space."""
    raw = _raw(spark, d)
    long = raw.select(F.explode(F.array(
        F.struct(F.lit("EVENT_TYPE").alias("column_name"), F.col("EVENT_TYPE").alias("value")),
        F.struct(F.lit("COUNTRY").alias("column_name"), F.col("COUNTRY").alias("value")))).alias("e")) \
        .select("e.*").where(F.col("value").isNotNull())
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    g = per_value.groupBy("column_name", F.lower(F.trim(F.col("value"))).alias("normal_form")).agg(
        F.array_sort(F.collect_list("value")).alias("spellings"), F.sum("n").alias("rows"))
    return g.where(F.size("spellings") >= 2).select("column_name", "normal_form", "spellings",
                                                    F.col("rows").cast("bigint"))


def lateral_flatten(spark: SparkSession, d: str) -> DataFrame:
    """One row per top-level key of an object or element of an array in EVENT_METADATA."""
    row = ["ID", "EVENT_TYPE", "EVENT_DATE", "__FILE_NAME", "__FILE_ROW_NUMBER"]
    items = J.entry_list(J.parse(F.col("EVENT_METADATA")))
    return _raw(spark, d).select(*row, F.inline(items)).toDF(*row, "entry_key", "entry_index", "entry_value")


def raw_load_log_reconcile(spark: SparkSession, d: str) -> DataFrame:
    """Per logged (file, checksum): logged rows against the RAW rows that carry it."""
    log = tables.read(spark, d, tables.LOAD_LOG).where(
        (F.col("dataset") == datasets.user_events().dataset) & F.col("status").isin("LOADED", "PARTIALLY_LOADED"))
    logged = log.groupBy("file_path", "file_checksum").agg(
        F.max_by("rows_loaded", F.struct("loaded_at", "load_id")).alias("logged_rows"))
    raw = _raw(spark, d).groupBy(F.col("__FILE_NAME").alias("file_path"),
                                 F.col("__FILE_CHECKSUM").alias("file_checksum")) \
        .agg(F.count(F.lit(1)).alias("raw_rows"))
    j = logged.join(raw, ["file_path", "file_checksum"], "full_outer")
    raw_rows = F.coalesce(F.col("raw_rows"), F.lit(0)).cast("bigint")
    status = (F.when(F.col("logged_rows").isNull(), F.lit("unlogged"))
              .when(raw_rows == F.col("logged_rows"), F.lit("ok"))
              .when(raw_rows == 0, F.lit("missing"))
              .when(raw_rows > F.col("logged_rows"), F.lit("extra"))
              .otherwise(F.lit("short")))
    return j.select("file_path", "file_checksum", "logged_rows", raw_rows.alias("raw_rows"), status.alias("status"))


# DuckDB statements of what the reports return, over views named after the tables.
JSON_INVALID_ROWS_SQL = """
SELECT __FILE_NAME, __FILE_ROW_NUMBER, ID, EVENT_TYPE, EVENT_DATE,
       CASE WHEN EVENT_METADATA IS NULL OR json_type(EVENT_METADATA) = 'NULL' THEN 'null'
            WHEN json_type(EVENT_METADATA) = 'OBJECT' THEN 'empty_object'
            WHEN json_type(EVENT_METADATA) = 'ARRAY' THEN 'empty_array'
            ELSE 'scalar' END AS reason
FROM raw_user_events
WHERE EVENT_METADATA IS NULL
   OR json_type(EVENT_METADATA) NOT IN ('OBJECT', 'ARRAY')
   OR (json_type(EVENT_METADATA) = 'OBJECT' AND len(json_keys(EVENT_METADATA)) = 0)
   OR (json_type(EVENT_METADATA) = 'ARRAY' AND json_array_length(EVENT_METADATA) = 0)
"""

COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_rows "
    "FROM raw_user_events"
    for c in ("ID", "NAME", "COUNTRY", "EVENT_TYPE", "EVENT_DATE", "EVENT_METADATA", "SOURCE_PLATFORM",
              "__INGESTED_TIMESTAMP", "__FILE_NAME", "__FILE_ROW_NUMBER", "__FILE_CHECKSUM", "__FILE_LAST_MODIFIED"))

DUPLICATE_KEY_GROUPS_SQL = """
SELECT ID, EVENT_TYPE, EVENT_DATE, count(*) AS rows,
       count(DISTINCT row(NAME, COUNTRY, EVENT_METADATA, SOURCE_PLATFORM)) AS versions,
       count(DISTINCT __FILE_NAME) AS files,
       min(__INGESTED_TIMESTAMP) AS first_ingested, max(__INGESTED_TIMESTAMP) AS last_ingested
FROM raw_user_events GROUP BY ALL HAVING count(*) >= 2
"""

LATE_EVENTS_SQL = """
SELECT __FILE_NAME, count(*) AS rows,
       count(*) FILTER (WHERE EVENT_DATE < (__INGESTED_TIMESTAMP AT TIME ZONE 'UTC') - INTERVAL 604800 SECOND)
         AS late_rows,
       min(EVENT_DATE) AS oldest_event
FROM raw_user_events GROUP BY __FILE_NAME
"""

CASE_VARIANT_VALUES_SQL = """
WITH v AS (SELECT 'EVENT_TYPE' AS column_name, EVENT_TYPE AS value FROM raw_user_events
           UNION ALL SELECT 'COUNTRY', COUNTRY FROM raw_user_events)
SELECT column_name, lower(trim(value)) AS normal_form, list_sort(list(DISTINCT value)) AS spellings,
       count(*) AS rows
FROM v WHERE value IS NOT NULL GROUP BY ALL HAVING count(DISTINCT value) >= 2
"""

RAW_LOAD_LOG_RECONCILE_SQL = """
WITH logged AS (
  SELECT file_path, file_checksum, arg_max(rows_loaded, (loaded_at, load_id)) AS logged_rows
  FROM load_log WHERE dataset = 'USER_ACTIVITY.USER_EVENTS' AND status IN ('LOADED', 'PARTIALLY_LOADED')
  GROUP BY ALL),
raw AS (SELECT __FILE_NAME AS file_path, __FILE_CHECKSUM AS file_checksum, count(*) AS raw_rows
        FROM raw_user_events GROUP BY ALL)
SELECT coalesce(l.file_path, r.file_path) AS file_path, coalesce(l.file_checksum, r.file_checksum) AS file_checksum,
       l.logged_rows, coalesce(r.raw_rows, 0) AS raw_rows,
       CASE WHEN l.logged_rows IS NULL THEN 'unlogged'
            WHEN coalesce(r.raw_rows, 0) = l.logged_rows THEN 'ok'
            WHEN coalesce(r.raw_rows, 0) = 0 THEN 'missing'
            WHEN r.raw_rows > l.logged_rows THEN 'extra' ELSE 'short' END AS status
FROM logged l FULL OUTER JOIN raw r ON l.file_path = r.file_path AND l.file_checksum = r.file_checksum
"""

IGNORED_CORRECTIONS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY ID, EVENT_TYPE, EVENT_DATE
                               ORDER BY __INGESTED_TIMESTAMP, __FILE_NAME, __FILE_ROW_NUMBER) AS fst,
            row_number() OVER (PARTITION BY ID, EVENT_TYPE, EVENT_DATE
                               ORDER BY __INGESTED_TIMESTAMP DESC, __FILE_NAME DESC, __FILE_ROW_NUMBER DESC) AS lst
  FROM raw_user_events),
w AS (SELECT * FROM r WHERE fst = 1), l AS (SELECT * FROM r WHERE lst = 1),
j AS (
  SELECT w.ID, w.EVENT_TYPE, w.EVENT_DATE, w.__INGESTED_TIMESTAMP AS winner_ingested,
         l.__INGESTED_TIMESTAMP AS latest_ingested, w.__FILE_NAME AS winner_file, l.__FILE_NAME AS latest_file,
         list_filter([CASE WHEN w.NAME IS DISTINCT FROM l.NAME THEN 'NAME' END,
                      CASE WHEN w.COUNTRY IS DISTINCT FROM l.COUNTRY THEN 'COUNTRY' END,
                      CASE WHEN w.EVENT_METADATA IS DISTINCT FROM l.EVENT_METADATA THEN 'EVENT_METADATA' END,
                      CASE WHEN w.SOURCE_PLATFORM IS DISTINCT FROM l.SOURCE_PLATFORM THEN 'SOURCE_PLATFORM' END],
                     lambda x: x IS NOT NULL) AS changed
  FROM w JOIN l ON w.ID IS NOT DISTINCT FROM l.ID AND w.EVENT_TYPE IS NOT DISTINCT FROM l.EVENT_TYPE
              AND w.EVENT_DATE IS NOT DISTINCT FROM l.EVENT_DATE)
SELECT * FROM j WHERE len(changed) > 0
"""

JSON_KEY_PROFILE_SQL = """
WITH obj AS (SELECT EVENT_METADATA AS m FROM raw_user_events
             WHERE EVENT_METADATA IS NOT NULL AND json_type(EVENT_METADATA) = 'OBJECT'),
kv AS (SELECT k AS json_key, json_type(json_extract(m, '$."' || k || '"')) AS t
       FROM obj, unnest(json_keys(m)) AS u(k))
SELECT json_key, count(*) AS rows, count(*) FILTER (WHERE t = 'NULL') AS null_rows,
       coalesce(list_sort(list(DISTINCT CASE WHEN t = 'OBJECT' THEN 'object' WHEN t = 'ARRAY' THEN 'array'
                                             WHEN t = 'BOOLEAN' THEN 'boolean' WHEN t = 'VARCHAR' THEN 'string'
                                             WHEN t = 'NULL' THEN NULL ELSE 'number' END)
                          FILTER (WHERE t <> 'NULL')), []) AS types
FROM kv GROUP BY json_key
"""


def events_file_stream_lag(spark: SparkSession, d: str) -> DataFrame:
    """How far the events file stream lags behind the bucket, per micro-batch."""
    return stream_lag(tables.read(spark, d, tables.BATCH_LOG), datasets.user_events().dataset)


def stream_lag(log: DataFrame, dataset: str) -> DataFrame:
    """Per micro-batch of a dataset's file streams: files, rows appended, and seconds from the landing of the newest
    file to its load, negative where the store's clock runs ahead.

    ``log`` has the form of :meth:`~strata.plans.lake.DatasetStore.batch_log`. Loads on demand are left out.
    A batch that was stopped part way logs some files again when it resumes; the last entry of a file counts.
    """
    last = log.where((F.col("dataset") == dataset) & F.col("stream_id").isNotNull()) \
        .groupBy("stream_id", "batch_id", "file_path") \
        .agg(F.max_by(F.struct("started_at", "file_last_modified", "rows_loaded"), "entry_id").alias("e"))
    lag = (F.unix_micros("loaded_at") - F.unix_micros("newest_landed")) / F.lit(1e6)
    return last.select("stream_id", "batch_id", "e.*").groupBy("stream_id", "batch_id").agg(
        F.count("*").alias("files"), F.sum("rows_loaded").alias("rows_appended"),
        F.max("file_last_modified").alias("newest_landed"), F.min("started_at").alias("loaded_at"),
    ).withColumn("lag_seconds", lag)


def load_history(spark: SparkSession, d: str) -> DataFrame:
    """What every load batch of every dataset brought: files, rows appended, rows rejected and ingest time."""
    return batch_history(tables.read(spark, d, tables.BATCH_LOG))


def batch_history(log: DataFrame) -> DataFrame:
    """Per dataset and load batch: ingest time, files, failed files, rows appended and rows rejected.

    A batch that was stopped part way logs some files again when it resumes; the last entry of a file counts.
    """
    last = log.groupBy("dataset", "batch_id", "file_path").agg(
        F.max_by(F.struct("started_at", "status", "rows_parsed", "rows_loaded"), "entry_id").alias("e")).select("dataset", "batch_id", "e.*")
    return last.groupBy("dataset", "batch_id").agg(
        F.min("started_at").alias("ingested_at"), F.count("*").alias("files"),
        F.count_if(F.col("status") == "LOAD_FAILED").alias("failed_files"), F.sum("rows_loaded").alias("rows_appended"),
        F.sum(F.col("rows_parsed") - F.col("rows_loaded")).alias("rows_rejected"))
