"""What configurations do to the tables: forced types, added columns, flattened entries, several files in one run."""

import itertools
import json
import os
from dataclasses import replace

import pytest

from strata import datasets
from strata.operators import staging as S
from strata.plans import load_jobs
from strata.spec import Entries


def test_overrides_force_types_whatever_their_case(spark, data_dir):
    found = {r.column_name: r for r in load_jobs.column_overrides(spark, os.path.join(data_dir, "sf0.001")).collect()}
    metadata = found.pop("EVENT_METADATA")
    assert (metadata.inferred_type, metadata.final_type, metadata.overridden) == ("string", "variant", True)
    assert all(r.inferred_type == r.final_type and not r.overridden for r in found.values()) and "ID" in found


def test_staging_gains_columns_and_keeps_its_rows(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    before = spark.read.parquet(f"{d}/staging_user_events.parquet")
    missing = [r.column_name for r in load_jobs.staging_schema_diff(spark, d).orderBy("position").collect()]
    after = load_jobs.staging_evolve(spark, d)
    assert missing and after.columns == before.columns + missing
    assert after.select(before.columns).exceptAll(before).isEmpty() and after.count() == before.count()
    assert after.where(" or ".join(f"{c} is not null" for c in missing)).isEmpty()


def test_flattened_columns_multiply(spark):
    rows = [('["x",1,null]', '{"a":"p","b":{"c":2}}'), ('{"k":"v","k":"w"}', None), ("[]", '{"a":1}'), (None, '{"a":1}'), ('["y"]', "{}"), ('["z"]', "7")]

    def entries(text):
        value = json.loads(text) if text else None
        return list(value.items()) if isinstance(value, dict) else [(None, v) for v in value] if isinstance(value, list) else []

    def text(v):
        return v if v is None or isinstance(v, str) else json.dumps(v, separators=(",", ":"))

    expected = [(text(v), k, text(w)) for tags, utm in rows for (_, v), (k, w) in itertools.product(entries(tags), entries(utm) or [(None, None)])]
    spec = replace(datasets.user_events(), entries=(Entries("TAGS", value="TAG"), Entries("UTM", key="UTM_KEY", value="UTM_VALUE", keep=True)))
    found = S.with_entries(spark.createDataFrame(rows, "TAGS string, UTM string"), spec).select("TAG", "UTM_KEY", "UTM_VALUE").collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
