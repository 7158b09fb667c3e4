"""Upsert a keyed source into a target table (MERGE semantics on DataFrames).

Matches are found by a NULL-safe equi-join on the composite key. A matched
target row takes every source value, NULLs included; unmatched target rows are
kept as they are (repeats stay repeated); source keys absent from the target
are inserted. Target columns the source lacks keep their value.

The merge is a left outer join of the target to the source (one row per key),
so adaptive execution can split a target key held by very many rows. Source keys
that the target lacks join the target as rows without values first. They are found by
keys alone, so whole source rows are shuffled only once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.plans.fs import stored

SOURCE_SIDE = "__from_source"
TARGET_SIDE = "__from_target"


def key_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def merged_columns(target: DataFrame, source: DataFrame) -> list[Column]:
    """Output columns of an upsert: target order, then source-only columns."""
    src_cols = {c.upper(): c for c in source.columns}
    tgt_cols = {c.upper(): c for c in target.columns}
    from_source = F.col(f"s.{SOURCE_SIDE}").isNotNull()
    out: list[Column] = []
    for c in target.columns:
        if c.upper() in src_cols:
            out.append(F.when(from_source, F.col(f"s.`{src_cols[c.upper()]}`"))
                       .otherwise(F.col(f"t.`{c}`")).alias(c))
        else:
            out.append(F.col(f"t.`{c}`").alias(c))
    for c in source.columns:
        if c.upper() not in tgt_cols:
            out.append(F.col(f"s.`{c}`").alias(c))
    return out


def _inserted(target: DataFrame, source: DataFrame, keys: Sequence[str], columns: list[str]) -> DataFrame:
    """Source rows whose key is not in the target, shaped to ``columns``."""
    tk = target.select(*keys).distinct()
    new = source.join(tk, key_condition(source, tk, keys), "left_anti")
    src = {c.upper(): c for c in source.columns}
    types = dict(target.dtypes)
    return new.select(*[F.col(f"`{src[c.upper()]}`").alias(c) if c.upper() in src
                        else F.lit(None).cast(types[c]).alias(c) for c in columns])


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The target after merging ``source`` (one row per key) into it.

    The source is read twice, once for its keys alone, so one that takes work to compute should be stored.
    """
    own, known = source.select(*keys), target.select(*keys).distinct()
    new = own.join(known, key_condition(own, known, keys), "left_anti")
    t = target.unionByName(new, allowMissingColumns=True).alias("t")
    s = source.withColumn(SOURCE_SIDE, F.lit(True)).alias("s")
    return t.join(s, key_condition(t, s, keys), "left").select(*merged_columns(target, source))


def upsert_delta(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """:func:`upsert` for a source that is usually small next to the target.

    The source is written once to the shared work folder, so its size in bytes is known
    to the optimizer. If its keys are small enough to broadcast, target rows of other
    keys pass through an anti-join without being shuffled; otherwise they are joined by
    shuffle. Only the target rows of source keys take part in the merge.
    """
    source = stored(source, "merge-source")
    src_keys = source.select(*keys)
    untouched = target.join(src_keys, key_condition(target, src_keys, keys), "left_anti")
    touched = target.join(src_keys, key_condition(target, src_keys, keys), "left_semi")
    merged = upsert(touched, source, keys)
    return untouched.unionByName(merged, allowMissingColumns=True).select(*merged.columns)


def upsert_with_action(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """As :func:`upsert`, plus an ``action`` column saying what the merge did to each row:
    inserted, updated (some non-key value changed, NULL-safe), unchanged or untouched."""
    t = target.withColumn(TARGET_SIDE, F.lit(True)).alias("t")
    s = source.withColumn(SOURCE_SIDE, F.lit(True)).alias("s")
    tgt_cols = {c.upper() for c in target.columns}
    key_set = {k.upper() for k in keys}
    non_key = [c for c in source.columns if c.upper() not in key_set and c.upper() in tgt_cols]
    t_names = {c.upper(): c for c in target.columns}
    differs = reduce(lambda a, b: a | b,
                     [~F.col(f"t.`{t_names[c.upper()]}`").eqNullSafe(F.col(f"s.`{c}`")) for c in non_key],
                     F.lit(False))
    action = (F.when(F.col(f"s.{SOURCE_SIDE}").isNull(), F.lit("untouched"))
              .when(differs, F.lit("updated"))
              .otherwise(F.lit("unchanged")))
    kept = t.join(s, key_condition(t, s, keys), "left").select(*merged_columns(target, source),
                                                                action.alias("action"))
    cols = [c for c in kept.columns if c != "action"]
    return kept.unionByName(_inserted(target, source, keys, cols).withColumn("action", F.lit("inserted")))
