"""STAGING by partitions: a refresh equals a full build, rewrites only what changed, and survives a stop at any point."""

import os
import random

import pytest
from pyspark.sql import functions as F
from strata.plans.lake import PARTITION, by_partition


def events(spark, store, rows):
    """RAW rows from (account, ingest hour, user id, record number); a null account is a key of its own."""
    texts = ", ".join(f"({i or 'null'}, {hour}, '{{\"user_id\": {user}}}', {n})" for i, hour, user, n in rows)
    picked = {"ID": "i", "EVENT_TYPE": "'login'", "EVENT_DATE": "timestamp_ntz'2025-01-01'", "EVENT_METADATA": "j",
              "__INGESTED_TIMESTAMP": "timestamp'2025-01-01' + make_dt_interval(0, h)", "__FILE_NAME": "'f'", "__FILE_ROW_NUMBER": "n"}
    return spark.sql("select " + ", ".join(f"cast({picked.get(f.name, 'null')} as {f.dataType.simpleString()}) `{f.name}`"
                                           for f in store.raw_schema()) + f" from values {texts} t(i, h, j, n)")


def load(store, number, rows):
    """Commit ``rows`` as a load part of its own."""
    events(store.spark, store, rows).write.parquet(f"{store.raw_dir}/data/batch={number:08d}/part=0")
    store.fs.write_text(f"{store.raw_dir}/_commits/{number:08d}-0", "")


def users(table):
    return sorted((r.ID or 0, int(r.USER_ID)) for r in table.collect())


def files(store):
    return {os.path.join(d, f) for d, _, names in os.walk(store.staging_path()) for f in names if f.endswith(".parquet")}


def test_tasks_share_a_large_partition(spark, tmp_path):
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        rows = spark.range(0, 100_000, 1, 8).select(F.sha2(F.col("id").cast("string"), 256).alias("v"), F.lit(0).alias(PARTITION))
        by_partition(rows).write.parquet(f"{tmp_path}/rows")
        assert len(list(tmp_path.glob("rows/*.parquet"))) > 1
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
