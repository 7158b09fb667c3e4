"""Upsert and dedup semantics on small made-up tables."""

from dataclasses import replace

from pyspark.sql import functions as F

from strata import datasets
from strata.operators.dedup import first_per_key, sort_columns
from strata.operators.merge import upsert, upsert_with_action
from strata.operators.subsets import subset_filter
from strata.plans.fs import FileSystem, spread, stored
from strata.plans.staging_jobs import replay_sources

SCHEMA = "k1 long, k2 string, v string, w long"


def test_upsert_updates_inserts_and_keeps(spark):
    target = spark.createDataFrame(
        [(1, "a", "old", 1), (1, "a", "old", 1), (2, "b", "keep", 2), (None, "n", "nullkey", 3)], SCHEMA)
    source = spark.createDataFrame([(1, "a", None, 9), (3, "c", "new", 3), (None, "n", "nullkey2", 4)], SCHEMA)
    got = sorted(upsert(target, source, ["k1", "k2"]).collect(), key=str)
    want = sorted([(1, "a", None, 9), (1, "a", None, 9), (2, "b", "keep", 2), (3, "c", "new", 3),
                   (None, "n", "nullkey2", 4)], key=str)
    assert [tuple(r) for r in got] == want


def test_upsert_twice_is_a_no_op(spark):
    target = spark.createDataFrame([(1, "a", "x", 1)], SCHEMA)
    source = spark.createDataFrame([(1, "a", "y", 2), (None, None, "z", 3)], SCHEMA)
    once = upsert(target, source, ["k1", "k2"])
    twice = upsert(once, source, ["k1", "k2"])
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_actions(spark):
    target = spark.createDataFrame([(1, "a", "x", 1), (2, "b", "y", 2), (4, "d", None, 4)], SCHEMA)
    source = spark.createDataFrame([(1, "a", "x", 1), (2, "b", "z", 2), (3, "c", "n", 3), (4, "d", None, 4)], SCHEMA)
    acts = {(r.k1, r.action) for r in upsert_with_action(target, source, ["k1", "k2"]).collect()}
    assert acts == {(1, "unchanged"), (2, "updated"), (3, "inserted"), (4, "unchanged")}


def test_first_per_key_orders(spark):
    df = spark.createDataFrame([(1, "a", "late", 2), (1, "a", "early", 1), (None, None, "n1", 5),
                                (None, None, "n0", 3)], SCHEMA)
    first = {r.v for r in first_per_key(df, ["k1", "k2"], sort_columns(["w"], ())).collect()}
    last = {r.v for r in first_per_key(df, ["k1", "k2"], sort_columns(["w DESC"], ())).collect()}
    assert first == {"early", "n0"} and last == {"late", "n1"}


def test_filters_are_parenthesised(spark):
    df = spark.createDataFrame([("DE", "x"), ("AT", "purchase"), ("DE", "purchase"), (None, "purchase")],
                               "c string, e string")
    got = {tuple(r) for r in subset_filter(df, ["c = 'DE' OR c = 'AT'", "e = 'purchase'"]).collect()}
    assert got == {("AT", "purchase"), ("DE", "purchase")}
    assert subset_filter(df, []).count() == 4
    assert df.where(F.lit(True)).count() == 4


def test_delta_upsert_equals_full_upsert(spark):
    from strata.operators.merge import upsert_delta

    target = spark.createDataFrame(
        [(1, "a", "old", 1), (1, "a", "old", 1), (2, "b", "keep", 2), (None, "n", "nullkey", 3)], SCHEMA)
    source = spark.createDataFrame([(1, "a", None, 9), (3, "c", "new", 3), (None, "n", "nullkey2", 4)], SCHEMA)
    full = sorted(map(tuple, upsert(target, source, ["k1", "k2"]).collect()), key=str)
    for limit in ("-1", "10MB"):  # joined by shuffle, then by broadcast
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        delta = sorted(map(tuple, upsert_delta(target, source, ["k1", "k2"]).collect()), key=str)
        assert delta == full
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_sort_key_takes_expressions(spark):
    df = spark.createDataFrame([(1, None, 5), (1, 3, 9), (2, 1, None)], "K int, UPDATED_AT int, CREATED_AT int")
    order = sort_columns(["coalesce(UPDATED_AT, CREATED_AT) DESC NULLS LAST"], ())
    assert sorted(r.CREATED_AT or 0 for r in first_per_key(df, ["K"], order).collect()) == [0, 5]


def test_new_keys_are_found_without_whole_source_rows(spark):
    target = spark.createDataFrame([(1, "a", "old", 1), (2, "b", "keep", 2)], SCHEMA)
    source = stored(spark.createDataFrame([(1, "a", "new", 9), (3, "c", "new", 3)], SCHEMA), "source")
    plan = upsert(target, source, ["k1", "k2"])._jdf.queryExecution().optimizedPlan().toString()
    scans = [line for line in plan.splitlines() if "parquet" in line]
    assert len(scans) == 2
    assert plan.count("LeftAnti") == 1 and "LeftAnti" not in plan.splitlines()[0]
    assert plan.index("LeftOuter") < plan.index("LeftAnti")  # new keys join the target before source rows do


def test_replay_keeps_rows_of_a_key_together(spark):
    rows = spark.createDataFrame([(1, "a", "x", 1), (1, "a", "y", 2), (None, "n", "z", 2)], "ID long, EVENT_TYPE string, V string, DAY long")
    spec = replace(datasets.user_events(), primary_keys=("ID", "EVENT_TYPE"), sort_key=("DAY", "V"), system_columns=(), flatten=(), keep_without_content=True)
    steps = replay_sources(rows, spec, F.col("DAY"))
    last = first_per_key(steps, ["ID", "EVENT_TYPE"], [F.col("__step").desc()])
    assert sorted(map(tuple, last.select("__step", "V").collect())) == [(2, "x"), (2, "z")]
    plan = last._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # by key and step, then by key


def test_shuffle_partitions_follow_the_input(spark, tmp_path):
    path, before = str(tmp_path / "t"), spark.conf.get("spark.sql.shuffle.partitions")
    spark.range(10_000).write.parquet(path)
    size = FileSystem(spark).size(path)
    try:
        spread(spark, path, share=size)
        assert spark.conf.get("spark.sql.shuffle.partitions") == before  # never lowered
        spread(spark, path, path, share=size // 50)
        assert int(spark.conf.get("spark.sql.shuffle.partitions")) >= 100
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
