"""The DuckDB statements that state what registered queries return."""

from __future__ import annotations

from strata.plans import activity as A
from strata.plans import corrections as C
from strata.plans import load_jobs as L
from strata.plans import raw_reports as R
from strata.plans import staging_jobs as S


def all_sql() -> dict[str, str]:
    return {
        "json_invalid_rows": R.JSON_INVALID_ROWS_SQL,
        "column_null_profile": R.COLUMN_NULL_PROFILE_SQL,
        "duplicate_key_groups": R.DUPLICATE_KEY_GROUPS_SQL,
        "late_events": R.LATE_EVENTS_SQL,
        "case_variant_values": R.CASE_VARIANT_VALUES_SQL,
        "raw_load_log_reconcile": R.RAW_LOAD_LOG_RECONCILE_SQL,
        "ignored_corrections": R.IGNORED_CORRECTIONS_SQL,
        "dedup_first_ingested": S.FIRST_INGESTED_PER_KEY_SQL,
        "dedup_latest_wins": S.LATEST_INGESTED_PER_KEY_SQL,
        "exclude_columns": S.EXCLUDE_COLUMNS_SQL,
        "subset_filter": S.SUBSET_FILTER_SQL,
        "curated_purchases_table": S.PURCHASES_SQL,
        "curated_de_signup_view": S.DE_SIGNUP_SQL,
        "curated_rebuild": S.CURATED_REBUILD_SQL,
        "staging_duplicate_keys": S.STAGING_DUPLICATE_KEYS_SQL,
        "staging_build": S.STAGING_BUILD_SQL,
        "merge_upsert": S.MERGE_RECENT_LOADS_SQL,
        "staging_as_of": S.STAGING_AS_OF_SQL,
        "json_extract_typed": S.JSON_EXTRACT_TYPED_SQL,
        "staging_incremental_merge": S.TOUCHED_KEYS_MERGE_SQL,
        "staging_batch_by_batch": S.STAGING_BUILD_SQL,
        "staging_add_flatten_field": S.STAGING_WITH_UTM_SOURCE_SQL,
        "merge_change_summary": S.MERGE_ACTIONS_SQL,
        "raw_staging_reconcile": S.RAW_STAGING_RECONCILE_SQL,
        "json_key_profile": R.JSON_KEY_PROFILE_SQL,
        "source_file_scan": L.SOURCE_FILES_SQL,
        "pending_files": L.PENDING_FILES_SQL,
        "file_lineage": L.FILE_LINEAGE_SQL,
        "rewritten_files": L.REWRITTEN_FILES_SQL,
        "load_status": L.LOAD_STATUS_SQL,
        "replayed_loads_repair": C.WITHOUT_COPIES_SQL,
        "signup_conversion": A.SIGNUP_CONVERSION_SQL,
    }
