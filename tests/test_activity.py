"""Daily activity follows STAGING day by day, and signups are matched with the purchases after them."""

import datetime as dt
from collections import defaultdict
from pathlib import Path

from strata.plans import activity


def counted(staging):
    groups = defaultdict(list)
    for r in staging.collect():
        groups[r.EVENT_DATE and r.EVENT_DATE.date(), r.COUNTRY, r.EVENT_TYPE].append(r.ID)
    return {k: (len(v), len({i for i in v if i is not None})) for k, v in groups.items()}


def published(spark, store):
    rows = spark.table(activity.catalog.qualified(store.spec, "CURATED", activity.DAILY)).collect()
    assert len({r[:3] for r in rows}) == len(rows)
    return {r[:3]: r[3:] for r in rows}


def test_first_purchase_after_signup_counts(spark):
    def at(day, hour=0):
        return dt.datetime(2025, 1, 1, hour) + dt.timedelta(days=day)

    events = [(1, "signup", at(0, 12), "DE"), (1, "signup", at(3), "FR"), (1, "purchase", at(0, 6), None), (1, "purchase", at(0, 18), None), (1, "purchase", at(2), None),
              (2, "signup", at(1), None), (2, "signup", at(1), "DE"), (2, "purchase", at(3), "FR"), (2, "purchase", at(0), "FR"),
              (3, "signup", at(40), None), (3, "purchase", at(39), None), (4, "purchase", at(1), "DE"), (5, "Signup", at(1), "DE"),
              (None, "signup", at(1), "DE"), (6, "signup", None, "DE"), (7, "signup", at(2), "DE"), (7, "purchase", at(2), "DE")]
    df = spark.createDataFrame(events * 2, "ID bigint, EVENT_TYPE string, EVENT_DATE timestamp_ntz, COUNTRY string")
    got = {r[:2]: r[2:] for r in activity.conversion(df).collect()}
    assert got == {(dt.date(2025, 1, 1), "DE"): (3, 3, 0.75), (dt.date(2025, 2, 1), None): (1, 0, None)}
