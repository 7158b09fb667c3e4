"""STAGING as a keyed table: partitioned by a hash of its key, with the winner of every key on record.

A refresh ranks new RAW rows among themselves and compares them with the recorded winners. Old RAW rows aren't read, and only
the partitions of keys that got a new winner are written anew, by Spark's dynamic partition overwrite.

Replacing partitions takes several steps on most file systems. So the new partitions are written beside the table first, and
a plan names them. A run that stops while it replaces partitions leaves that plan, and the next run carries it out again from the start.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators import staging as S
from strata.operators.dedup import sorts_before
from strata.operators.merge import key_condition, upsert
from strata.plans.fs import stored, work_dir
from strata.plans.lake import PARTITION, DatasetStore, by_partition

MOST_PARTITIONS = 10_000


def partition_of(schema: T.StructType, keys: tuple[str, ...], partitions: int) -> Column:
    """The partition of a row's key, hashed in the types of STAGING."""
    return F.pmod(F.xxhash64(*[F.col(k).cast(schema[k].dataType) for k in keys]), F.lit(partitions)).cast("int")


def build(store: DatasetStore, raw: DataFrame, before_mark=lambda: None) -> None:
    """Merge all of ``raw`` into STAGING and write it as a new version, with the winners of its keys."""
    spec, fs = store.spec, store.fs
    path = f"{work_dir(store.spark)}/staging-source-{uuid.uuid4().hex}"
    S.ranked_source(raw, spec).write.parquet(path)
    source = store.spark.read.parquet(path)
    target = S.evolve(store.staging(), S.wanted_schema(raw.schema, spec))
    merged = upsert(target, source.drop(*S.sort_names(spec)), spec.primary_keys)
    size = fs.size(path) + (fs.size(store.staging_path()) if store.staging_path() else 0)
    partitions = max(1, min(MOST_PARTITIONS, size // store.partition_bytes))
    winners = source.select(*spec.primary_keys, *S.sort_names(spec))
    store.publish_staging(merged, before_mark, partitions=partitions, winners=winners,
                          partition=partition_of(merged.schema, spec.primary_keys, partitions))


def merge_new(store: DatasetStore, new_rows: DataFrame, before_mark=lambda: None) -> list[int]:
    """Merge ``new_rows`` of RAW into a STAGING that :func:`build` wrote. Returns the partitions that changed."""
    spec, note, keys = store.spec, store.version_note(store.staging_dir), list(store.spec.primary_keys)
    schema, names = store.staging().schema, S.sort_names(spec)
    part = partition_of(schema, spec.primary_keys, note["partitions"])
    new = stored(S.ranked_source(new_rows, spec).withColumn(PARTITION, part), "new-winners")
    known = store.partitions(note["winners"], _of_partitions(new))
    w, n = known.select(*keys, *[F.col(c).alias(f"{c}_old") for c in names]), new
    held = w.withColumn("__held", F.lit(True))
    first = sorts_before([*spec.sort_key, *spec.tiebreak], names, [f"{c}_old" for c in names])
    joined = n.join(held, key_condition(n, held, keys), "left").where(F.col("__held").isNull() | first)
    won = stored(joined.select(*[n[c] for c in n.columns]), "won-keys")
    touched = _of_partitions(won)
    moves = []
    if touched:
        target = store.partitions(store.staging_path(), touched, schema).drop(PARTITION)
        merged = upsert(target, won.drop(PARTITION, *names), keys)
        merged = merged.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields]).withColumn(PARTITION, part)
        old = store.partitions(note["winners"], touched)
        ranks = won.select(*old.columns)
        winners = old.join(ranks.select(*keys), key_condition(old, ranks, keys), "left_anti").unionByName(ranks)
        for rows, home in ((merged, store.staging_path()), (winners, note["winners"])):
            path = f"{store.staging_dir}/changes/{uuid.uuid4().hex}"
            by_partition(rows).write.partitionBy(PARTITION).parquet(path)
            moves.append((path, home))
    store.plan_change({"moves": moves, "note": note | store.merged_note(), "schema": json.loads(schema.json())})
    before_mark()
    store.finish_change()
    return touched


def erase(store: DatasetStore, doomed: DataFrame, merged: bool) -> None:
    """Write STAGING anew without the rows whose value is in ``doomed`` (one column), and forget their keys' winners.

    ``merged`` says that STAGING reflects all of RAW.
    """
    column, note, staging = doomed.columns[0], store.version_note(store.staging_dir), store.staging()
    rows = staging.join(doomed, column, "left_anti").select(*staging.columns)
    if merged and note.get("winners") and column in store.spec.primary_keys:
        winners = store.spark.read.option("recursiveFileLookup", "true").parquet(note["winners"])
        store.publish_staging(rows, partitions=note["partitions"], winners=winners.join(doomed, column, "left_anti").select(*winners.columns),
                              partition=partition_of(staging.schema, store.spec.primary_keys, note["partitions"]))
    else:  # the next refresh merges all of RAW
        store.publish_staging(rows, merged=merged)


def replace(store: DatasetStore, rows: DataFrame, merged: bool) -> None:
    """Make ``rows`` the new STAGING, in which every key keeps the winner on record. ``merged`` says that it reflects all of RAW."""
    note = store.version_note(store.staging_dir)
    if merged and note.get("winners"):
        store.publish_staging(rows, partitions=note["partitions"], winners=store.spark.read.option("recursiveFileLookup", "true").parquet(note["winners"]),
                              partition=partition_of(rows.schema, store.spec.primary_keys, note["partitions"]))
    else:  # the next refresh merges all of RAW
        store.publish_staging(rows, merged=merged)


def _of_partitions(rows: DataFrame) -> list[int]:
    """The partitions that ``rows`` fall in, at most :data:`MOST_PARTITIONS`."""
    return sorted(r[0] for r in rows.select(PARTITION).distinct().collect())
