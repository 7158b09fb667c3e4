"""STAGING: one current row per key, built from RAW.

The source of a merge is RAW with the rows that carry no JSON content dropped,
one winner per key by the configured sort key, projected to RAW's columns minus
the excluded ones plus the typed flatten fields. The target is brought to the
wanted shape (new columns appended, NULL in existing rows) and the source is
upserted into it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import json as J
from strata.operators.dedup import first_per_key, sort_column, sort_columns, sort_value
from strata.operators.merge import upsert, upsert_with_action
from strata.plans.fs import stored
from strata.spec import DatasetSpec, ExpressionField


def content_filter(raw: DataFrame, spec: DatasetSpec) -> Column:
    """Rows kept by the lateral flatten: every flattened JSON column holds a non-empty
    object or array, unless the configuration keeps rows without."""
    cond = F.lit(True)
    if spec.keep_without_content:
        return cond
    for c in spec.json_columns:
        cond = cond & J.has_content(F.col(c).cast("string"))
    return cond


def projected_fields(spec: DatasetSpec, raw_columns: Sequence[str]) -> list[str]:
    """RAW columns kept in STAGING, in RAW order (exclusions compare case-insensitively)."""
    excluded = {c.upper() for c in spec.exclude_columns}
    return [c for c in raw_columns if c.upper() not in excluded]


def project(df: DataFrame, spec: DatasetSpec, strict: bool = True) -> DataFrame:
    """RAW columns minus exclusions, then the flatten fields as typed columns."""
    parsed = {c: J.parse(F.col(c).cast("string")) for c in spec.json_columns}
    cols = [F.col(f"`{c}`") for c in projected_fields(spec, df.columns)]
    getter = "variant_get" if strict else "try_variant_get"
    cols += [F.expr(f.sql(getter)).alias(f.alias) if isinstance(f, ExpressionField)
             else J.extract(parsed[f.column], f, strict) for f in spec.flatten]
    return df.select(*cols)


def with_entries(raw: DataFrame, spec: DatasetSpec) -> DataFrame:
    """RAW with one row per combination of top-level entries of the JSON columns that the configuration flattens."""
    for e in spec.entries:
        parts = []
        items = J.entry_list(J.parse(F.col(e.column).cast("string")))
        found = raw.select("*", (F.inline_outer if e.keep else F.inline)(items).alias("__key", "__index", "__value"))
        for part, name in (("__key", e.key), ("__index", e.index), ("__value", e.value)):
            if name:
                parts.append(F.col(part).cast("string").alias(name) if e.text and part == "__value" else F.col(part).alias(name))
        raw = found.select(*[F.col(f"`{c}`") for c in raw.columns], *parts)
    return raw


def wanted_schema(raw_schema: T.StructType, spec: DatasetSpec) -> T.StructType:
    """Schema STAGING should have for a RAW schema: RAW minus exclusions, then flatten fields."""
    keep = set(projected_fields(spec, raw_schema.fieldNames()))
    fields = [f for f in raw_schema.fields if f.name in keep]
    if spec.entries or any(isinstance(f, ExpressionField) for f in spec.flatten):
        # the types of expressions are Spark's to tell
        shaped = project(with_entries(empty_like(SparkSession.active(), raw_schema), spec), spec).schema
        return T.StructType(fields + [T.StructField(f.name, f.dataType, True) for f in shaped.fields[len(fields):]])
    fields += [T.StructField(f.alias, f.data_type, True) for f in spec.flatten]
    return T.StructType(fields)


def merge_source(raw: DataFrame, spec: DatasetSpec, strict: bool = True,
                 keys: Sequence[str] | None = None) -> DataFrame:
    """Winners per key among RAW rows with JSON content, projected to STAGING's columns."""
    keys = list(keys or spec.primary_keys)
    kept = with_entries(raw.where(content_filter(raw, spec)), spec)
    winners = first_per_key(kept, keys, sort_columns(spec.sort_key, spec.tiebreak))
    return project(winners, spec, strict)


def sort_names(spec: DatasetSpec) -> list[str]:
    """Columns that hold what a key's rows are ranked by."""
    return [f"__sort_{i}" for i in range(len(spec.sort_key) + len(spec.tiebreak))]


def ranked_source(raw: DataFrame, spec: DatasetSpec) -> DataFrame:
    """:func:`merge_source` with the sort values of each winner, named by :func:`sort_names`."""
    order = dict(zip(sort_names(spec), [*spec.sort_key, *spec.tiebreak]))
    kept = with_entries(raw.where(content_filter(raw, spec)), spec)
    winners = first_per_key(kept, spec.primary_keys, [sort_column(text) for text in order.values()])
    return project(winners.withColumns({c: sort_value(text) for c, text in order.items()}), spec)


def missing_columns(target_schema: T.StructType, wanted: T.StructType) -> list[T.StructField]:
    """Wanted columns the target lacks, names compared case-insensitively, in wanted order."""
    have = {n.upper() for n in target_schema.fieldNames()}
    return [f for f in wanted.fields if f.name.upper() not in have]


def evolve(target: DataFrame, wanted: T.StructType) -> DataFrame:
    """Append the wanted columns the target lacks, NULL in every existing row."""
    add = missing_columns(target.schema, wanted)
    return target.select(*[F.col(f"`{c}`") for c in target.columns],
                         *[F.lit(None).cast(f.dataType).alias(f.name) for f in add])


def empty_like(spark, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def build(raw: DataFrame, target: DataFrame | None, spec: DatasetSpec, strict: bool = True) -> DataFrame:
    """STAGING after merging RAW into ``target`` (an empty table when None)."""
    wanted = wanted_schema(raw.schema, spec)
    if target is None:
        target = empty_like(raw.sparkSession, wanted)
    target = evolve(target, wanted)
    return upsert(target, stored(merge_source(raw, spec, strict), "merge-source"), spec.primary_keys)


def build_with_action(raw: DataFrame, target: DataFrame, spec: DatasetSpec) -> DataFrame:
    """As :func:`build`, with the merge's action per output row."""
    wanted = wanted_schema(raw.schema, spec)
    target = evolve(target, wanted)
    return upsert_with_action(target, merge_source(raw, spec), spec.primary_keys)
