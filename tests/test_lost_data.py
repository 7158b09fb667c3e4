"""Cases in which files, records or JSON were lost: odd file names, stray quotes, repeated keys, binary content."""

import json
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import json as J
from strata.functions.csv import INVALID_BYTES
from strata.functions.typing import INTEGER_TEXT
from strata.sources.deliveries import text_of
from strata.sources.load import parsed_records, typed, with_headers

NAMES = ["with space.csv", "a%b.csv", "a%20b.csv", "x#y.csv", "p+q.csv", "ö.csv", "q?z.csv", "plain.csv"]


def load(spark, text, chunk_lines=1 << 20):
    """(record number, A, B, rejected value) of the data records of one made-up object."""
    lines = spark.createDataFrame([(1, i + 1, t) for i, t in enumerate(text.split("\n"))], "file_id long, line_no long, text string")
    columns = [T.StructField("A", T.LongType()), T.StructField("B", T.StringType())]
    found = typed(with_headers(parsed_records(lines.select("file_id").distinct(), lines, chunk_lines)), columns, [])
    return sorted((r.record_no, r.A, r.B, r["__bad_value"]) for r in found.collect())


def test_a_quote_that_never_closes_loses_no_record_unreported(spark):
    text = 'a,b\n1,"fine\nover lines"\n2,x\n3,"stray, y\n4,z\n5,w'
    expected = [(1, 1, "fine\nover lines", None), (2, 2, "x", None), (3, None, None, 'unterminated: 3,"stray, y'),
                (4, None, None, "unterminated: 4,z"), (5, None, None, "unterminated: 5,w")]
    for chunk_lines in (1, 2, 100):
        assert load(spark, text, chunk_lines) == expected


def test_a_quote_closed_by_a_later_record_rejects_what_lies_between(spark):
    found = load(spark, 'a,b\n1,"stray, y\n2,"q, r"\n3,x')
    assert found == [(1, None, None, 'unterminated: 1,"stray, y\n2,"q, r"'), (2, 3, "x", None)]


def test_repeated_json_keys_keep_the_last_value(spark):
    texts = ['{"a":1,"a":2}', '{"a":{"b":1,"b":[2]},"c":null,"c":"x"}', '{"a":1}', '[{"k":1,"k":2}]']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", J.has_content(F.col("t")).alias("kept"), F.to_json(J.parse(F.col("t"))).alias("value")).collect()
    assert all(r.kept and json.loads(r.value) == json.loads(r.t) for r in rows)


def test_binary_content_is_marked(spark):
    assert text_of(b"a\xffb\xfe\xfd" + "é".encode()) == f"a{INVALID_BYTES}b{INVALID_BYTES}{INVALID_BYTES}é"
    assert len(text_of(b"\xff" * 100_000)) == 300_000


def test_fields_are_checked_once(spark):
    data = spark.createDataFrame([(1, 1, ["5"], ["A"])], "file_id long, record_no long, fields array<string>, columns array<string>")
    checked = typed(data, [T.StructField("A", T.LongType())], [])
    assert checked._jdf.queryExecution().optimizedPlan().toString().count(INTEGER_TEXT) == 1
