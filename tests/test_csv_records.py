"""The record scan and field splitting on made-up CSV lines, at several chunk sizes."""

import pytest

from strata.functions import csv as C
from strata.sources.records import fields, records, scanned_records

# made up for the test: quoted JSON, doubled quotes, a quoted newline, null tokens,
# padded fields, a carriage return, a three-line record and a copied line
FILES = {
    1: ['id,name,meta', '1,a,"{\\"k\\": 1}"', '2, b ,"x""y"', '3,"multi', 'line, still",z', '4,,NULL',
        '5,"two', 'more', 'lines"', '6,last\r'],
    2: ['h1,h2', '"open', 'close"', 'a,b'],
    3: ['x', '"a\\\\",b', '"c\\"d"', 'plain\\text,"with, comma"'],
}
EXPECTED = {
    (1, 0): ["id", "name", "meta"], (1, 1): ["1", "a", '{"k": 1}'], (1, 2): ["2", "b", 'x"y'],
    (1, 3): ["3", "multi\nline, still", "z"], (1, 4): ["4", "", "NULL"], (1, 5): ["5", "two\nmore\nlines"],
    (1, 6): ["6", "last"], (2, 0): ["h1", "h2"], (2, 1): ["open\nclose"], (2, 2): ["a", "b"],
    (3, 0): ["x"], (3, 1): ["a\\", "b"], (3, 2): ['c"d'], (3, 3): ["plain\\text", "with, comma"],
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(fid, i + 1, t) for fid, ls in FILES.items() for i, t in enumerate(ls)]
    rows.append((1, 2, FILES[1][1]))
    return spark.createDataFrame(rows, "file_id long, line_no long, text string")


@pytest.mark.parametrize("chunk", [1, 2, 3, 1 << 20])
def test_records_do_not_depend_on_chunking(lines, chunk):
    got = {(r.file_id, r.record_no): list(r.fields) for r in fields(records(lines, chunk)).collect()}
    assert got == EXPECTED


def test_null_tokens(spark):
    df = spark.createDataFrame([(["", "NULL", "null", " null ", "Null", "n/a", "x"],)], "f array<string>")
    out = df.select(C.null_tokens(df.f).alias("f")).first().f
    assert out == [None, None, None, None, "Null", "n/a", "x"]


@pytest.mark.parametrize("chunk", [1, 2, 1 << 20])
def test_scan_alone_gives_the_same_records(lines, chunk):
    got = {(r.file_id, r.record_no): list(r.fields) for r in fields(scanned_records(lines, chunk)).collect()}
    assert got == EXPECTED


def test_files_without_open_quotes_skip_the_scan(spark):
    plain = spark.createDataFrame([(1, 1, "a,b"), (1, 2, '1,"x, y"'), (2, 1, "a,b")], "file_id long, line_no long, text string")
    got = records(plain)
    assert "Window" not in got._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, got.collect())) == [(1, 0, "a,b"), (1, 1, '1,"x, y"'), (2, 0, "a,b")]
