"""Reading the named input tables of a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans.fs import spread

LANDED_FILES = "landed_files"
LANDED_LINES = "landed_lines"
RAW_USER_EVENTS = "raw_user_events"
STAGING_USER_EVENTS = "staging_user_events"
LOAD_LOG = "load_log"
BATCH_LOG = "batch_log"
DELIVERED_OBJECTS = "delivered_objects"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    path = table_path(tables_dir, name)
    spread(spark, path)
    return spark.read.parquet(path)
