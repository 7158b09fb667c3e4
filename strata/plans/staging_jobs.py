"""STAGING jobs over a folder of tables: dedup, merge, builds, audits and subsets.

Every function takes ``(spark, tables_dir)``; ``tables_dir`` holds the Parquet
tables ``raw_user_events`` and ``staging_user_events``. Jobs that write (the
STAGING build and the curated subsets) keep their state in a fresh folder under
the session's ``spark.checkpoint.dir`` and read the given tables in place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import datasets, tables
from strata.functions import json as J
from strata.functions.time import utc_day, utc_instant
from strata.operators import staging as S
from strata.operators.dedup import first_per_key, sort_columns
from strata.operators.merge import key_condition, upsert, upsert_delta
from strata.operators.subsets import subset_filter as where_all
from strata.plans import catalog, keyed_table
from strata.plans.fs import spread, stored
from strata.plans.lake import DatasetStore, new_root

# Source cut-offs of the audit jobs (UTC).
RECENT_LOADS_FROM = "2025-03-01 00:00:00"
AS_OF = "2025-02-15 00:00:00"


def _raw(spark, d):
    return tables.read(spark, d, tables.RAW_USER_EVENTS)


def _staging(spark, d):
    return tables.read(spark, d, tables.STAGING_USER_EVENTS)


def _store(spark: SparkSession, d: str, name: str, *, with_staging: bool = True) -> DatasetStore:
    return DatasetStore(spark, new_root(spark, name), datasets.user_events(),
                        raw_seed=tables.table_path(d, tables.RAW_USER_EVENTS),
                        staging_seed=tables.table_path(d, tables.STAGING_USER_EVENTS) if with_staging else None,
                        load_log_seed=tables.table_path(d, tables.LOAD_LOG))


def dedup_first_ingested(spark: SparkSession, d: str) -> DataFrame:
    """One RAW row per key (NULL-safe): the earliest ingested, then file, then record."""
    spec = datasets.user_events()
    return first_per_key(_raw(spark, d), spec.primary_keys, sort_columns(spec.sort_key))


def dedup_latest_wins(spark: SparkSession, d: str) -> DataFrame:
    """One RAW row per key: the last record of the last load."""
    spec = datasets.user_events_latest_wins()
    return first_per_key(_raw(spark, d), spec.primary_keys, sort_columns(spec.sort_key))


def exclude_columns(spark: SparkSession, d: str) -> DataFrame:
    """RAW without the excluded columns, rows unchanged."""
    raw = _raw(spark, d)
    return raw.select(*[F.col(f"`{c}`") for c in S.projected_fields(datasets.user_events(), raw.columns)])


def json_extract_typed(spark: SparkSession, d: str) -> DataFrame:
    """The configured JSON fields of every RAW row as typed columns."""
    spec = datasets.user_events()
    parsed = {c: J.parse(F.col(c).cast("string")) for c in spec.json_columns}
    return _raw(spark, d).select("ID", "EVENT_TYPE", "EVENT_DATE", "__FILE_NAME", "__FILE_ROW_NUMBER",
                                 *[J.extract(parsed[f.column], f) for f in spec.flatten])


def merge_upsert(spark: SparkSession, d: str) -> DataFrame:
    """Upsert the deduplicated RAW rows of recent loads into STAGING."""
    spec = datasets.user_events()
    raw = _raw(spark, d).where(F.col("__INGESTED_TIMESTAMP") >= utc_instant(RECENT_LOADS_FROM))
    target = S.evolve(_staging(spark, d), S.wanted_schema(raw.schema, spec))
    return upsert(target, stored(S.merge_source(raw, spec), "merge-source"), spec.primary_keys)


def staging_as_of(spark: SparkSession, d: str) -> DataFrame:
    """STAGING as it stood at a past moment: built from the RAW rows ingested by then."""
    spec = datasets.user_events()
    raw = _raw(spark, d).where(F.col("__INGESTED_TIMESTAMP") <= utc_instant(AS_OF))
    return S.build(raw, None, spec)


def incremental_merge(raw: DataFrame, target: DataFrame, touched: DataFrame, spec) -> DataFrame:
    """Merge only the touched keys, each ranked over all of its RAW rows.

    RAW is cut to the touched keys by a semi-join before ranking, so the merge
    reads and shuffles only those keys' rows.
    """
    keys = list(spec.primary_keys)
    raw_keys = [k for k in keys if k in raw.columns]  # the others come from the JSON entries of these rows
    tk = touched.select(*raw_keys).dropDuplicates(raw_keys)
    rows = raw.join(tk, key_condition(raw, tk, raw_keys), "left_semi")
    target = S.evolve(target, S.wanted_schema(raw.schema, spec))
    return upsert_delta(target, S.merge_source(rows, spec), keys)


def staging_incremental_merge(spark: SparkSession, d: str) -> DataFrame:
    spec = datasets.user_events()
    raw = _raw(spark, d)
    touched = raw.where(F.col("__INGESTED_TIMESTAMP") >= utc_instant(RECENT_LOADS_FROM))
    return incremental_merge(raw, _staging(spark, d), touched, spec)


def replay_sources(raw: DataFrame, spec, step: F.Column) -> DataFrame:
    """The merge source of every step of a replay, computed in one pass.

    Step ``s`` merges the winners among all rows with step <= ``s``. Rows are
    first cut to the best row per key and step (a map-side top-1, so a key with
    very many rows ships one row per task); those are ranked per key in
    sort-key order, and the least rank over a running frame of steps is the
    winner as of each step. The result has one row per key and step in which
    the key has rows, holding that step's winner.
    """
    from pyspark.sql import Window

    keys = list(spec.primary_keys)
    order = sort_columns(spec.sort_key, spec.tiebreak)
    kept = raw.where(S.content_filter(raw, spec)).withColumn("__step", step)
    per_step = first_per_key(kept, [*keys, "__step"], order)
    ranked = per_step.withColumn("__rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    row = F.struct(*[F.col(f"`{c}`") for c in raw.columns])
    as_of = ranked.select("__step", *keys, F.min_by(row, "__rank").over(
        Window.partitionBy(*keys).orderBy("__step").rangeBetween(Window.unboundedPreceding, 0)).alias("__row"))
    # keys are kept as they are, so that Spark knows that their rows are together
    return as_of.select("__step", *[F.col(c) if c in keys else F.col("__row")[c].alias(c) for c in raw.columns])


def staging_batch_by_batch(spark: SparkSession, d: str) -> DataFrame:
    """Replay RAW's loads day by day (UTC ingest day), merging after each.

    Step k merges into the previous STAGING with all RAW rows up to day k as
    source. The sources of all steps come from :func:`replay_sources`; applying
    them in day order leaves each key with the source row of the last step that
    contains it, and other target rows as they were, so the replay runs as one
    merge of each key's last-step row.
    """
    from pyspark.sql import Window

    spec = datasets.user_events()
    keys = list(spec.primary_keys)
    raw = _raw(spark, d)
    steps = replay_sources(raw, spec, utc_day(F.col("__INGESTED_TIMESTAMP")))
    last = steps.withColumn("__last", F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.col("__step").desc()))).where("__last = 1").drop("__last", "__step")
    target = S.evolve(_staging(spark, d), S.wanted_schema(raw.schema, spec))
    return upsert(target, stored(S.project(last, spec), "merge-source"), keys)


def staging_build(spark: SparkSession, d: str) -> DataFrame:
    """Build STAGING from RAW into the given STAGING and publish it as the new version."""
    store = _store(spark, d, "staging-build")
    return build_staging(store)


def build_staging(store: DatasetStore, raw: DataFrame | None = None, before_mark=lambda: None) -> DataFrame:
    """Create (if absent), evolve and merge STAGING of a dataset; replace it in one step.

    Evolution widens the current version's schema in place (no rows rewritten);
    the merge writes a new version that becomes current when its marker lands.
    """
    store.finish_change()
    spark, spec = store.spark, store.spec
    raw = store.raw() if raw is None else raw
    spread(spark, *store.raw_paths())
    wanted = S.wanted_schema(raw.schema, spec)
    if store.staging() is None:
        store.publish_staging(S.empty_like(spark, wanted), merged=False)
    store.evolve_staging(S.missing_columns(store.staging().schema, wanted))
    keyed_table.build(store, raw, before_mark)
    catalog.register_staging(store)
    return store.staging()


def merge_loaded(store: DatasetStore, before_mark=lambda: None) -> DataFrame:
    """Bring STAGING up to date with the RAW parts loaded since it was last merged.

    New rows are compared with the recorded winners of their keys, and only partitions with a new winner are written
    anew. A STAGING built elsewhere, or under another configuration, is merged with the whole of RAW.
    """
    store.finish_change()
    parts = store.unmerged_parts()
    if parts is None:
        return build_staging(store, before_mark=before_mark)
    wanted = S.wanted_schema(store.raw_schema(), store.spec)
    store.evolve_staging(S.missing_columns(store.staging().schema, wanted))
    keyed_table.merge_new(store, store.raw_parts(parts), before_mark)
    catalog.register_staging(store)
    return store.staging()


def merge_change_summary(spark: SparkSession, d: str) -> DataFrame:
    """What a STAGING build does to each output row: inserted, updated, unchanged or untouched."""
    spec = datasets.user_events()
    out = S.build_with_action(_raw(spark, d), _staging(spark, d), spec)
    return out.select("ID", "EVENT_TYPE", "EVENT_DATE", "action")


def staging_add_flatten_field(spark: SparkSession, d: str) -> DataFrame:
    """Add the flatten field ``utm.source`` after STAGING exists; the merge fills it."""
    spec = datasets.user_events().with_flatten("EVENT_METADATA:utm.source::STRING AS UTM_SOURCE")
    return S.build(_raw(spark, d), _staging(spark, d), spec)


def staging_create(spark: SparkSession, d: str) -> DataFrame:
    """Create an empty STAGING shaped from RAW when none exists; list its columns."""
    store = _store(spark, d, "staging-create", with_staging=False)
    if store.staging() is None:
        store.publish_staging(S.empty_like(spark, S.wanted_schema(store.raw().schema, store.spec)))
    schema = store.staging().schema
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def raw_staging_reconcile(spark: SparkSession, d: str) -> DataFrame:
    """Keys where STAGING and RAW's winners disagree: missing, only in STAGING, or differing."""
    spec = datasets.user_events()
    keys = list(spec.primary_keys)
    winners = S.merge_source(_raw(spark, d), spec)
    stg = _staging(spark, d)
    common = [c for c in winners.columns if c in stg.columns and c not in keys]
    w = winners.withColumn("__w", F.lit(True)).alias("w")
    s = stg.withColumn("__s", F.lit(True)).alias("s")
    j = w.join(s, key_condition(w, s, keys), "full_outer")
    differs = reduce(lambda a, b: a | b, [~F.col(f"w.`{c}`").eqNullSafe(F.col(f"s.`{c}`")) for c in common],
                     F.lit(False))
    keyed = j.select(*[F.coalesce(F.col(f"w.{k}"), F.col(f"s.{k}")).alias(k) for k in keys],
                     F.col("w.__w").isNotNull().alias("has_w"), F.col("s.__s").isNotNull().alias("has_s"),
                     (F.col("w.__w").isNotNull() & F.col("s.__s").isNotNull() & differs).alias("diff"))
    g = keyed.groupBy(*keys).agg(F.max("has_w").alias("has_w"), F.max("has_s").alias("has_s"),
                                 F.max("diff").alias("diff"))
    status = (F.when(~F.col("has_s"), F.lit("missing_in_staging"))
              .when(~F.col("has_w"), F.lit("only_in_staging"))
              .when(F.col("diff"), F.lit("differs")))
    return g.select(*keys, status.alias("status")).where(F.col("status").isNotNull())


def staging_duplicate_keys(spark: SparkSession, d: str) -> DataFrame:
    """Keys held by more than one STAGING row, and whether those rows are identical.

    One aggregation: the row count is combined map-side and the distinct-row
    count is planned as a shuffle on (key, row) first, so a key with very many
    rows is spread over tasks.
    """
    keys = list(datasets.user_events().primary_keys)
    stg = _staging(spark, d)
    g = stg.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*[F.col(f"`{c}`") for c in stg.columns])).alias("__versions"))
    return g.where(F.col("rows") > 1).select(*keys, "rows", (F.col("__versions") == 1).alias("identical"))


def subset_filter(spark: SparkSession, d: str) -> DataFrame:
    """STAGING rows meeting a list of predicates, each parenthesised, all ANDed."""
    return where_all(_staging(spark, d), ["COUNTRY = 'DE' OR COUNTRY = 'AT'", "EVENT_TYPE = 'purchase'"])


def _curated(spark, d, name):
    store = _store(spark, d, "curated")
    subsets = catalog.rebuild_subsets(store)
    return subsets if name is None else subsets[name]


def curated_purchases_table(spark: SparkSession, d: str) -> DataFrame:
    """Replace the purchases snapshot table from STAGING."""
    return _curated(spark, d, "USER_EVENTS_PURCHASES")


def curated_de_signup_view(spark: SparkSession, d: str) -> DataFrame:
    """Recreate the live view of German signups over STAGING."""
    return _curated(spark, d, "USER_EVENTS_DE_SIGNUP")


def curated_rebuild(spark: SparkSession, d: str) -> DataFrame:
    """Rebuild both subsets; one row per STAGING row and subset it falls in."""
    subsets = _curated(spark, d, None)
    frames = [df.select(F.lit(name).alias("subset"), "*") for name, df in sorted(subsets.items())]
    return reduce(lambda a, b: a.unionByName(b), frames)


# DuckDB statements of what the STAGING and CURATED jobs return, over views named after the tables.
STAGING_COLUMNS = ("ID, NAME, COUNTRY, EVENT_TYPE, EVENT_DATE, SOURCE_PLATFORM, __INGESTED_TIMESTAMP, __FILE_NAME, "
                   "__FILE_ROW_NUMBER, __FILE_CHECKSUM, __FILE_LAST_MODIFIED, USER_ID, SESSION_DURATION, DEVICE, "
                   "REFERRER, AMOUNT, CURRENCY, ITEMS, PAYMENT_METHOD")

FIRST_INGESTED_PER_KEY_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ID, EVENT_TYPE, EVENT_DATE
                               ORDER BY __INGESTED_TIMESTAMP, __FILE_NAME, __FILE_ROW_NUMBER) AS rn
  FROM raw_user_events) WHERE rn = 1
"""

LATEST_INGESTED_PER_KEY_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ID, EVENT_TYPE, EVENT_DATE
                               ORDER BY __INGESTED_TIMESTAMP DESC, __FILE_NAME DESC, __FILE_ROW_NUMBER DESC) AS rn
  FROM raw_user_events) WHERE rn = 1
"""

EXCLUDE_COLUMNS_SQL = "SELECT * EXCLUDE (EVENT_METADATA) FROM raw_user_events"

SUBSET_FILTER_SQL = """
SELECT * FROM staging_user_events WHERE (COUNTRY = 'DE' OR COUNTRY = 'AT') AND (EVENT_TYPE = 'purchase')
"""

PURCHASES_SQL = "SELECT * FROM staging_user_events WHERE EVENT_TYPE = 'purchase'"

DE_SIGNUP_SQL = "SELECT * FROM staging_user_events WHERE (COUNTRY = 'DE') AND (EVENT_TYPE = 'signup')"

CURATED_REBUILD_SQL = f"""
SELECT 'USER_EVENTS_DE_SIGNUP' AS subset, * FROM ({DE_SIGNUP_SQL})
UNION ALL SELECT 'USER_EVENTS_PURCHASES' AS subset, * FROM ({PURCHASES_SQL})
"""

STAGING_DUPLICATE_KEYS_SQL = """
SELECT ID, EVENT_TYPE, EVENT_DATE, count(*) AS rows, count(DISTINCT s) = 1 AS identical
FROM staging_user_events s GROUP BY ID, EVENT_TYPE, EVENT_DATE HAVING count(*) > 1
"""


def _merge_source_sql(where: str = "TRUE") -> str:
    """Winners per key among RAW rows with JSON content, projected to STAGING's columns."""
    num = "CAST(json_extract_string(EVENT_METADATA, '$.{k}') AS DECIMAL(38,0))"
    txt = "json_extract_string(EVENT_METADATA, '$.{k}')"
    return f"""
SELECT ID, NAME, COUNTRY, EVENT_TYPE, EVENT_DATE, SOURCE_PLATFORM, __INGESTED_TIMESTAMP, __FILE_NAME,
       __FILE_ROW_NUMBER, __FILE_CHECKSUM, __FILE_LAST_MODIFIED,
       {num.format(k='user_id')} AS USER_ID, {num.format(k='session_duration')} AS SESSION_DURATION,
       {txt.format(k='device')} AS DEVICE, {txt.format(k='referrer')} AS REFERRER,
       CAST(json_extract_string(EVENT_METADATA, '$.amount') AS DOUBLE) AS AMOUNT,
       {txt.format(k='currency')} AS CURRENCY, {num.format(k='items')} AS ITEMS,
       {txt.format(k='payment_method')} AS PAYMENT_METHOD
FROM (SELECT *, row_number() OVER (PARTITION BY ID, EVENT_TYPE, EVENT_DATE
                                   ORDER BY __INGESTED_TIMESTAMP, __FILE_NAME, __FILE_ROW_NUMBER) AS rn
      FROM raw_user_events
      WHERE ({where}) AND EVENT_METADATA IS NOT NULL
        AND ((json_type(EVENT_METADATA) = 'OBJECT' AND len(json_keys(EVENT_METADATA)) > 0)
             OR (json_type(EVENT_METADATA) = 'ARRAY' AND json_array_length(EVENT_METADATA) > 0)))
WHERE rn = 1
"""


def _upsert_sql(source: str, target: str = "staging_user_events") -> str:
    cols = [c.strip() for c in STAGING_COLUMNS.split(",")]
    pick = ", ".join(f"CASE WHEN s.__src THEN s.{c} ELSE t.{c} END AS {c}" for c in cols)
    return f"""
SELECT {pick}
FROM {target} t FULL OUTER JOIN (SELECT *, TRUE AS __src FROM ({source})) s
  ON t.ID IS NOT DISTINCT FROM s.ID AND t.EVENT_TYPE IS NOT DISTINCT FROM s.EVENT_TYPE
 AND t.EVENT_DATE IS NOT DISTINCT FROM s.EVENT_DATE
"""


STAGING_BUILD_SQL = _upsert_sql(_merge_source_sql())
MERGE_RECENT_LOADS_SQL = _upsert_sql(_merge_source_sql("__INGESTED_TIMESTAMP >= TIMESTAMPTZ '2025-03-01 00:00:00+00'"))
STAGING_AS_OF_SQL = _merge_source_sql("__INGESTED_TIMESTAMP <= TIMESTAMPTZ '2025-02-15 00:00:00+00'")

_TYPED_FIELDS_SQL = """
       CAST(json_extract_string(EVENT_METADATA, '$.user_id') AS DECIMAL(38,0)) AS USER_ID,
       CAST(json_extract_string(EVENT_METADATA, '$.session_duration') AS DECIMAL(38,0)) AS SESSION_DURATION,
       json_extract_string(EVENT_METADATA, '$.device') AS DEVICE,
       json_extract_string(EVENT_METADATA, '$.referrer') AS REFERRER,
       CAST(json_extract_string(EVENT_METADATA, '$.amount') AS DOUBLE) AS AMOUNT,
       json_extract_string(EVENT_METADATA, '$.currency') AS CURRENCY,
       CAST(json_extract_string(EVENT_METADATA, '$.items') AS DECIMAL(38,0)) AS ITEMS,
       json_extract_string(EVENT_METADATA, '$.payment_method') AS PAYMENT_METHOD"""

JSON_EXTRACT_TYPED_SQL = f"""
SELECT ID, EVENT_TYPE, EVENT_DATE, __FILE_NAME, __FILE_ROW_NUMBER, {_TYPED_FIELDS_SQL}
FROM raw_user_events
"""

TOUCHED_KEYS_MERGE_SQL = _upsert_sql(_merge_source_sql(
    "EXISTS (SELECT 1 FROM raw_user_events n WHERE n.__INGESTED_TIMESTAMP >= TIMESTAMPTZ '2025-03-01 00:00:00+00' "
    "AND n.ID IS NOT DISTINCT FROM raw_user_events.ID AND n.EVENT_TYPE IS NOT DISTINCT FROM raw_user_events.EVENT_TYPE "
    "AND n.EVENT_DATE IS NOT DISTINCT FROM raw_user_events.EVENT_DATE)"))

MERGE_ACTIONS_SQL = f"""
WITH s AS ({_merge_source_sql()})
SELECT coalesce(t.ID, s.ID) AS ID, coalesce(t.EVENT_TYPE, s.EVENT_TYPE) AS EVENT_TYPE,
       coalesce(t.EVENT_DATE, s.EVENT_DATE) AS EVENT_DATE,
       CASE WHEN t.__FILE_NAME IS NULL THEN 'inserted' WHEN s.__FILE_NAME IS NULL THEN 'untouched'
            WHEN {' OR '.join(f't.{c} IS DISTINCT FROM s.{c}' for c in STAGING_COLUMNS.replace(' ', '').split(',')
                              if c not in ('ID', 'EVENT_TYPE', 'EVENT_DATE'))} THEN 'updated'
            ELSE 'unchanged' END AS action
FROM staging_user_events t FULL OUTER JOIN s
  ON t.ID IS NOT DISTINCT FROM s.ID AND t.EVENT_TYPE IS NOT DISTINCT FROM s.EVENT_TYPE
 AND t.EVENT_DATE IS NOT DISTINCT FROM s.EVENT_DATE
"""

RAW_STAGING_RECONCILE_SQL = f"""
WITH w AS ({_merge_source_sql()}),
j AS (
  SELECT coalesce(w.ID, s.ID) AS ID, coalesce(w.EVENT_TYPE, s.EVENT_TYPE) AS EVENT_TYPE,
         coalesce(w.EVENT_DATE, s.EVENT_DATE) AS EVENT_DATE,
         w.__FILE_NAME IS NOT NULL AS has_w, s.__FILE_NAME IS NOT NULL AS has_s,
         w.__FILE_NAME IS NOT NULL AND s.__FILE_NAME IS NOT NULL AND
         ({' OR '.join(f'w.{c} IS DISTINCT FROM s.{c}' for c in STAGING_COLUMNS.replace(' ', '').split(',')
                       if c not in ('ID', 'EVENT_TYPE', 'EVENT_DATE'))}) AS diff
  FROM w FULL OUTER JOIN staging_user_events s
    ON w.ID IS NOT DISTINCT FROM s.ID AND w.EVENT_TYPE IS NOT DISTINCT FROM s.EVENT_TYPE
   AND w.EVENT_DATE IS NOT DISTINCT FROM s.EVENT_DATE)
SELECT ID, EVENT_TYPE, EVENT_DATE,
       CASE WHEN NOT bool_or(has_s) THEN 'missing_in_staging' WHEN NOT bool_or(has_w) THEN 'only_in_staging'
            ELSE 'differs' END AS status
FROM j GROUP BY ID, EVENT_TYPE, EVENT_DATE
HAVING NOT bool_or(has_s) OR NOT bool_or(has_w) OR bool_or(diff)
"""


def _with_utm_source_sql() -> str:
    src = _merge_source_sql().replace(
        "{txt}".format(txt="json_extract_string(EVENT_METADATA, '$.payment_method')") + " AS PAYMENT_METHOD",
        "json_extract_string(EVENT_METADATA, '$.payment_method') AS PAYMENT_METHOD, "
        "json_extract_string(EVENT_METADATA, '$.utm.source') AS UTM_SOURCE")
    cols = [c.strip() for c in STAGING_COLUMNS.split(",")]
    pick = ", ".join(f"CASE WHEN s.__src THEN s.{c} ELSE t.{c} END AS {c}" for c in cols)
    return f"""
SELECT {pick}, CASE WHEN s.__src THEN s.UTM_SOURCE END AS UTM_SOURCE
FROM staging_user_events t FULL OUTER JOIN (SELECT *, TRUE AS __src FROM ({src})) s
  ON t.ID IS NOT DISTINCT FROM s.ID AND t.EVENT_TYPE IS NOT DISTINCT FROM s.EVENT_TYPE
 AND t.EVENT_DATE IS NOT DISTINCT FROM s.EVENT_DATE
"""


STAGING_WITH_UTM_SOURCE_SQL = _with_utm_source_sql()
