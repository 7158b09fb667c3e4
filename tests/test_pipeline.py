"""Loads, restarts and refreshes over the sf0.001 tables, checked against brute force and laws."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.plans import load_jobs
from strata.plans.load_jobs import Stop, ingest_for


def parse_dialect(data: str) -> list[list[str]]:
    """Character-by-character parser of the dataset's CSV dialect."""
    records, fields, buf, enclosed, i = [], [], [], False, 0
    in_quotes = False
    while i < len(data):
        ch = data[i]
        if in_quotes:
            if ch == "\\" and i + 1 < len(data) and data[i + 1] in '"\\':
                buf.append(data[i + 1]); i += 2; continue
            if ch == '"' and i + 1 < len(data) and data[i + 1] == '"':
                buf.append('"'); i += 2; continue
            if ch == '"':
                in_quotes = False; i += 1
                while i < len(data) and data[i] not in ",\n":
                    i += 1
                continue
            buf.append(ch); i += 1; continue
        if ch == '"' and "".join(buf).strip(" \t\r") == "" and not enclosed:
            buf, enclosed, in_quotes = [], True, True; i += 1; continue
        if ch in ",\n":
            text = "".join(buf)
            fields.append(text if enclosed else text.strip(" \t\r"))
            buf, enclosed = [], False
            if ch == "\n":
                records.append(fields); fields = []
            i += 1; continue
        buf.append(ch); i += 1
    return records


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_dialect_scan_matches_brute_force_parser(spark, sf):
    ing = ingest_for(spark, sf, "t-dialect")
    src = ing.sources().select("file_id", "path")
    lines = ing.lines.join(src, "file_id").dropDuplicates(["file_id", "line_no"]).collect()
    content = {}
    for r in sorted(lines, key=lambda r: (r.path, r.line_no)):
        content.setdefault(r.path, []).append(r.text + "\n")
    want = Counter((p, n, tuple(f)) for p, parts in content.items()
                   for n, f in enumerate(parse_dialect("".join(parts))))
    got = Counter((r.path, r.record_no, tuple(r.fields)) for r in load_jobs.csv_dialect_scan(spark, sf).collect())
    assert got == want


def test_load_conserves_records(spark, sf):
    summary = load_jobs.reject_summary_by_file(spark, sf).collect()
    assert all(r.loaded + r.rejected == r.records for r in summary)
    appended = load_jobs.raw_load_incremental(spark, sf)
    assert appended.count() == sum(r.loaded for r in summary)
    assert appended.select("__INGESTED_TIMESTAMP").distinct().count() == 1


def test_restart_equals_uninterrupted_load(spark, sf):
    cols = lambda df: Counter(tuple(r) for r in df.drop("__INGESTED_TIMESTAMP").collect())
    assert cols(load_jobs.raw_load_restart(spark, sf)) == cols(load_jobs.raw_load_incremental(spark, sf))


def test_stopped_load_is_resumed_with_its_time(spark, sf):
    ing = ingest_for(spark, sf, "t-stop")
    with pytest.raises(Stop):
        def hook(p):
            if p == "written:0":
                raise Stop(p)
        ing.run(hook=hook)
    pending_batch = ing.store.open_batch()
    assert pending_batch is not None
    done = ing.run()
    assert done.batch_id == pending_batch.batch_id
    stamps = ing.store.raw_batch(done).select(F.col("__INGESTED_TIMESTAMP")).distinct().collect()
    assert len(stamps) == 1


def _brute_force_rejects(spark, sf):
    """Rejected records of the pending files, worked out record by record in Python."""
    import json
    import re
    from datetime import datetime

    ing = ingest_for(spark, sf, "t-ref")
    pend = ing.pending().select("file_id", "path").collect()
    ids = {r.file_id: r.path for r in pend}
    lines = ing.lines.where(F.col("file_id").isin(list(ids))).dropDuplicates(["file_id", "line_no"]).collect()
    content = {}
    for r in sorted(lines, key=lambda r: (r.file_id, r.line_no)):
        content.setdefault(ids[r.file_id], []).append(r.text + "\n")
    integer = re.compile(r"^[+-]?[0-9]+$")
    number = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    stamp = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")

    def no_duplicate_keys(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(pairs)

    def ok(col, v):
        if col in ("ID", "CONSENT_VERSION"):
            return bool(integer.match(v)) and -2**63 <= int(v) < 2**63
        if col == "GEO_ACCURACY":
            return bool(number.match(v))
        if col == "EVENT_DATE":
            if not stamp.match(v):
                return False
            try:
                datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
                return True
            except ValueError:
                return False
        if col == "EVENT_METADATA":
            try:
                json.loads(v, object_pairs_hook=no_duplicate_keys)
                return True
            except ValueError:
                return False
        return True

    order = ["ID", "NAME", "COUNTRY", "EVENT_TYPE", "EVENT_DATE", "EVENT_METADATA", "SOURCE_PLATFORM",
             "CONSENT_VERSION", "GEO_ACCURACY"]
    out = set()
    for path, parts in content.items():
        recs = parse_dialect("".join(parts))
        header = [h.upper() for h in recs[0]]
        for n, rec in enumerate(recs[1:], start=1):
            for col in order:
                if col not in header:
                    continue
                i = header.index(col)
                v = rec[i] if i < len(rec) else None
                if v is None or v.strip(" \t\r") in ("", "NULL", "null"):
                    continue
                if not ok(col, v):
                    out.add((path, n, col, v))
                    break
    return out


def test_rejects_match_brute_force_checks(spark, sf):
    got = {tuple(r) for r in load_jobs.load_rejects(spark, sf).collect()}
    assert got == _brute_force_rejects(spark, sf)


def test_reject_patterns_cover_every_reject(spark, sf):
    patterns = load_jobs.reject_patterns(spark, sf).collect()
    assert sum(r.records for r in patterns) == len(_brute_force_rejects(spark, sf))
    shape = load_jobs.value_shape(F.lit("#12a é")).alias("s")
    assert spark.range(1).select(shape).first().s == "#99a a"


def _parsed_files(spark, sf, pending_only):
    ing = ingest_for(spark, sf, "t-files")
    src = (ing.pending() if pending_only else ing.sources()).select("file_id", "path").collect()
    ids = {r.file_id: r.path for r in src}
    lines = ing.lines.where(F.col("file_id").isin(list(ids))).dropDuplicates(["file_id", "line_no"]).collect()
    content = {}
    for r in sorted(lines, key=lambda r: (r.file_id, r.line_no)):
        content.setdefault(ids[r.file_id], []).append(r.text + "\n")
    return {p: parse_dialect("".join(parts)) for p, parts in content.items()}, ing


def test_field_level_reports_match_brute_force(spark, sf):
    files, ing = _parsed_files(spark, sf, pending_only=False)
    tokens = ("", "NULL", "null")
    want_nulls = Counter((p, n, tuple(None if f.strip(" \t\r") in tokens else f for f in rec))
                         for p, recs in files.items() for n, rec in enumerate(recs) if n > 0)
    got_nulls = Counter((r.path, r.record_no, tuple(r.fields)) for r in load_jobs.csv_null_tokens(spark, sf).collect())
    assert got_nulls == want_nulls
    want_ragged = {(p, n, len(recs[0]), len(rec), "padded" if len(rec) < len(recs[0]) else "truncated")
                   for p, recs in files.items() for n, rec in enumerate(recs) if n > 0 and len(rec) != len(recs[0])}
    assert {tuple(r) for r in load_jobs.csv_ragged_rows(spark, sf).collect()} == want_ragged
    raw_cols = set(ing.store.raw_schema().fieldNames())
    layouts = {}
    for p, recs in files.items():
        cols = tuple(h.upper() for h in recs[0])
        n, first = layouts.get(cols, (0, p))
        layouts[cols] = (n + 1, min(first, p))
    want_variants = {(c, n, first, tuple(x for x in c if x not in raw_cols)) for c, (n, first) in layouts.items()}
    got_variants = {(tuple(r.columns), r.files, r.first_path, tuple(r.new_columns))
                    for r in load_jobs.header_variants(spark, sf).collect()}
    assert got_variants == want_variants


def test_load_by_name_matches_brute_force(spark, sf):
    files, ing = _parsed_files(spark, sf, pending_only=True)
    raw_cols = set(ing.store.raw_schema().fieldNames())
    want = {(p, i + 1, h, h.upper(), h.upper() in raw_cols) for p, recs in files.items() if recs
            for i, h in enumerate(recs[0])}
    assert {tuple(r) for r in load_jobs.load_by_name(spark, sf).collect()} == want


def test_approx_key_counts_within_five_percent(spark, sf):
    from strata.plans import raw_reports

    raw = spark.read.parquet(os.path.join(sf, "raw_user_events.parquet"))
    exact = {r[0]: (r[1], r[2]) for r in raw.groupBy(F.to_date("__INGESTED_TIMESTAMP").alias("d")).agg(
        F.count(F.lit(1)), F.count_distinct(F.struct("ID", "EVENT_TYPE", "EVENT_DATE"))).collect()}
    for r in raw_reports.approx_key_cardinality(spark, sf).collect():
        rows, keys = exact[r.ingest_day]
        assert r.rows == rows and abs(r.approx_keys - keys) <= 0.05 * keys


def _canon(x):
    """A JSON value in a form where equal values compare equal (120.50 == 120.5, key order ignored)."""
    from decimal import Decimal

    if isinstance(x, bool) or x is None or isinstance(x, str):
        return x
    if isinstance(x, int | float | Decimal):
        d = Decimal(str(x)).normalize()
        return ("num", format(d, "f"))
    if isinstance(x, dict):
        return tuple(sorted((k, _canon(v)) for k, v in x.items()))
    return tuple(_canon(v) for v in x)


def test_lateral_flatten_matches_json_module(spark, sf):
    import json
    from decimal import Decimal

    from strata.plans import raw_reports

    raw = spark.read.parquet(os.path.join(sf, "raw_user_events.parquet")).select(
        "__FILE_NAME", "__FILE_ROW_NUMBER", "EVENT_METADATA").collect()
    want = Counter()
    for r in raw:
        try:
            v = json.loads(r.EVENT_METADATA, parse_float=Decimal) if r.EVENT_METADATA is not None else None
        except ValueError:
            v = None
        if isinstance(v, dict):
            for k, x in v.items():
                want[(r["__FILE_NAME"], r["__FILE_ROW_NUMBER"], k, None, _canon(x))] += 1
        elif isinstance(v, list):
            for i, x in enumerate(v):
                want[(r["__FILE_NAME"], r["__FILE_ROW_NUMBER"], None, i, _canon(x))] += 1
    out = raw_reports.lateral_flatten(spark, sf).select(
        "__FILE_NAME", "__FILE_ROW_NUMBER", "entry_key", "entry_index", F.to_json("entry_value").alias("v")).collect()
    got = Counter((r["__FILE_NAME"], r["__FILE_ROW_NUMBER"], r.entry_key, r.entry_index,
                   _canon(json.loads(r.v, parse_float=Decimal))) for r in out)
    assert got == want


def test_schema_jobs(spark, sf):
    import re

    files, _ = _parsed_files(spark, sf, pending_only=False)
    sample = [p for p in sorted(files) if len(files[p]) > 1][:5]
    names = []
    for p in sample:
        for h in files[p][0]:
            if h.upper() not in names:
                names.append(h.upper())
    patterns = [("bigint", r"^[+-]?[0-9]+$"), ("double", r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"),
                ("boolean", r"(?i)^(true|false)$"), ("timestamp_ntz", r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")]
    want = {}
    for name in names:
        values = []
        for p in sample:
            head = [h.upper() for h in files[p][0]]
            if name in head:
                i = head.index(name)
                values += [rec[i] if i < len(rec) else None for rec in files[p][1:]]
        vals = [v for v in values if v is not None and v.strip(" \t\r") not in ("", "NULL", "null")]
        t = next((t for t, rx in patterns if all(re.match(rx, v) for v in vals)), "string")
        want[name] = "variant" if name == "EVENT_METADATA" else t
    got = {r.column_name: r.data_type for r in load_jobs.infer_raw_schema(spark, sf).collect()}
    assert got == want
    evolved = {r.column_name: (r.data_type, r.added) for r in load_jobs.raw_schema_evolution(spark, sf).collect()}
    assert {k: v for k, v in evolved.items() if v[1]} == {"CONSENT_VERSION": ("bigint", True),
                                                         "GEO_ACCURACY": ("double", True)}
    diff = [(r.position, r.column_name, r.data_type) for r in load_jobs.staging_schema_diff(spark, sf).collect()]
    assert diff == [(1, "CONSENT_VERSION", "bigint"), (2, "GEO_ACCURACY", "double")]
    created = [r.column_name for r in staging_jobs_module().staging_create(spark, sf).orderBy("position").collect()]
    assert created[:6] == ["ID", "NAME", "COUNTRY", "EVENT_TYPE", "EVENT_DATE", "SOURCE_PLATFORM"]
    assert created[-8:] == ["USER_ID", "SESSION_DURATION", "DEVICE", "REFERRER", "AMOUNT", "CURRENCY", "ITEMS",
                            "PAYMENT_METHOD"]


def staging_jobs_module():
    from strata.plans import staging_jobs

    return staging_jobs


def test_results_do_not_depend_on_session_time_zone(spark, sf):
    from strata.plans import raw_reports

    def run():
        return (sorted(tuple(r) for r in raw_reports.late_events(spark, sf).collect()),
                sorted(tuple(r) for r in raw_reports.approx_key_cardinality(spark, sf).select("ingest_day", "rows")
                       .collect()),
                sorted(tuple(r) for r in load_jobs.file_lineage(spark, sf).collect()))

    utc = run()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
