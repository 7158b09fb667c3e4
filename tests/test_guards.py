"""Cases that once lost, repeated or corrupted data: indexes, JSON text, wide lines, time zones, locks."""

import json
import time

import pytest
from pyspark.sql import functions as F

from strata.functions.csv import ends_inside_quotes, split_fields
from strata.functions.time import utc_wall_clock
from strata.functions.typing import is_json_text
from strata.operators.indexing import dense_index
from strata.plans import catalog


def test_dense_index_has_no_gaps_or_repeats(spark, tmp_path):
    paths = spark.range(200_000).select(F.sha2(F.col("id").cast("string"), 256).alias("path"))
    dense_index(paths, ["path"]).write.parquet(str(tmp_path / "out"))
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.agg(F.count_distinct("index"), F.min("index"), F.max("index")).first() == (200_000, 0, 199_999)


@pytest.mark.parametrize("text", ['{"a":1}', "[]", "1", "null", '"x"', '{"a":1,"a":2}', ' {"a":[1,{"b":"]"}]} ',
                                  '{"a":1} xyz', '{"a":1}}', "1 2", "1,2", "", "{", '{"a":', "[1", "1],[2", "nul"])
def test_json_text_is_one_whole_value(spark, text):
    try:
        json.loads(text)
        want = True
    except ValueError:
        want = False
    assert spark.createDataFrame([(text,)], "t string").select(is_json_text(F.col("t"))).first()[0] is want


def test_wide_lines_are_split(spark):
    line = ",".join(f'"{i}"' if i % 2 else str(i) for i in range(20_000))
    row = spark.createDataFrame([(line,)], "t string").select(ends_inside_quotes(F.col("t"), False), split_fields(F.col("t"))).first()
    assert row[0] is False and row[1] == [str(i) for i in range(20_000)]


def test_utc_wall_clock_ignores_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql("select timestamp'2025-03-09 02:30:00.123456Z' t").select(utc_wall_clock(F.col("t")).cast("string"))
        assert df.first()[0] == "2025-03-09 02:30:00.123456"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_table_is_repointed_without_being_dropped(spark, tmp_path):
    spark.sql("create database if not exists guard")
    spark.range(3).write.parquet(str(tmp_path / "a"))
    spark.range(5).withColumn("extra", F.lit("x")).write.parquet(str(tmp_path / "b"))
    catalog.point_table(spark, "`guard`.`t`", str(tmp_path / "a"))
    assert spark.table("guard.t").count() == 3
    catalog.point_table(spark, "`guard`.`t`", str(tmp_path / "b"))
    assert spark.table("guard.t").filter("extra = 'x'").count() == 5
    spark.sql("drop database guard cascade")
