"""Schema changes and whole-dataset jobs against record-by-record counts of the landed files."""

import os
from collections import Counter

import pytest

from strata import tables
from strata.plans import load_jobs


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_overrides_change_only_the_named_column(spark, sf):
    final = {r.column_name: r.data_type for r in load_jobs.infer_raw_schema(spark, sf).collect()}
    got = {r.column_name: r for r in load_jobs.column_overrides(spark, sf).collect()}
    assert {c: r.final_type for c, r in got.items()} == final
    assert {c for c, r in got.items() if r.overridden} == {"EVENT_METADATA"}
    assert got["EVENT_METADATA"].inferred_type == "string" and got["EVENT_METADATA"].final_type == "variant"
    assert all(r.inferred_type == r.final_type for c, r in got.items() if not r.overridden)


def test_evolved_staging_keeps_its_rows(spark, sf):
    before, after = tables.read(spark, sf, tables.STAGING_USER_EVENTS), load_jobs.staging_evolve(spark, sf)
    assert after.columns == [*before.columns, "CONSENT_VERSION", "GEO_ACCURACY"]
    assert Counter(map(tuple, after.collect())) == Counter((*r, None, None) for r in before.collect())
