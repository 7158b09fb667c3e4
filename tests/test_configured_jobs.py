"""Configured builds, profile history and compressed deliveries against record-by-record Python."""

import datetime as dt
import gzip
import json
import os
import random
from collections import Counter, defaultdict

import pytest

from strata import tables
from strata.plans import profile_history, raw_reports
from strata.spec import parse_field


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


def plain(v):
    """A JSON value as text in which equal numbers look alike."""
    return json.dumps(json.loads(json.dumps(v), parse_int=float), sort_keys=True)


def test_expression_fields_leave_string_literals_alone():
    f = parse_field("CONCAT('a:b::STRING', DATA:x.y::NUMBER) AS both", "DATA")
    assert (f.alias, f.columns) == ("BOTH", ("DATA",))
    assert f.sql() == "CONCAT('a:b::STRING', variant_get(try_parse_json(CAST(DATA AS STRING)), '$.x.y', 'decimal(38,0)'))"


def test_purchases_take_the_profile_of_their_time(spark):
    """Made-up profiles and purchases over a few months, with gaps, ties and NULLs."""
    rng = random.Random(5)
    start = dt.datetime(2025, 1, 1)

    def when():
        return None if rng.random() < 0.1 else start + dt.timedelta(days=rng.randrange(120), hours=rng.choice([0, 12]))

    profiles = [(rng.choice([None, 1, 2, 3]), f"p{i}", "DE", when(), f"f{rng.randrange(3)}", i) for i in range(60)]
    purchases = [(rng.choice([None, 1, 2, 3, 4]), when(), float(i), "EUR") for i in range(200)]
    history = profile_history.versions(spark.createDataFrame(
        profiles, "ID bigint, PLAN string, COUNTRY string, UPDATED_AT timestamp_ntz, __FILE_NAME string, "
                  "__FILE_ROW_NUMBER bigint"))
    got = profile_history.with_version(spark.createDataFrame(
        purchases, "ID bigint, EVENT_DATE timestamp_ntz, AMOUNT double, CURRENCY string"), history)
    want = Counter()
    for account, at, amount, currency in purchases:
        held = [p for p in profiles if account is not None and at and p[0] == account and p[3] and p[3] <= at]
        last = [p for p in held if p[3] == max(q[3] for q in held)]
        p = min(last, key=lambda p: (p[4], p[5])) if last else (None,) * 4
        want[account, at, amount, currency, p[1], p[2], p[3]] += 1
    assert Counter(map(tuple, got.collect())) == want


def test_stream_lag_takes_the_last_entry_of_a_file(spark, sf):
    last = {}
    for r in sorted(tables.read(spark, sf, tables.BATCH_LOG).collect(), key=lambda r: r.entry_id):
        if r.stream_id is not None and r.dataset == "USER_ACTIVITY.USER_EVENTS":
            last[r.stream_id, r.batch_id, r.file_path] = r
    groups = defaultdict(list)
    for (stream, batch, _), r in last.items():
        groups[stream, batch].append(r)
    want = {}
    for key, rows in groups.items():
        landed, loaded = max(r.file_last_modified for r in rows), min(r.started_at for r in rows)
        want[key] = (len(rows), sum(r.rows_loaded for r in rows), landed, loaded, (loaded - landed).total_seconds())
    got = {(r.stream_id, r.batch_id): tuple(r)[2:] for r in raw_reports.events_file_stream_lag(spark, sf).collect()}
    assert got == want
