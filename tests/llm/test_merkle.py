"""Merkle manifests against trees built in one piece, with small blocks so that every kind of pass takes part."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from strata.llm import merkle


def joined(nodes):
    return sha256("".join(nodes).encode()).hexdigest()


def tree(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([joined(levels[-1][i:i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def way(levels, i):
    found = []
    for nodes in levels[:-1]:
        first = i - i % 16
        found += ["".join(nodes[first:i]), "".join(nodes[i + 1:first + 16])]
        i //= 16
    return found


@pytest.mark.parametrize("sizes", [{None: 1}, {"a": 700}, {None: 1, "": 3, "b": 17, "B": 16, "é": 257, "z": 300} | {f"s{i}": 1 for i in range(30)}])
def test_manifest_equals_whole_trees(spark, monkeypatch, sizes):
    monkeypatch.setattr(merkle, "LEVELS", 1)
    monkeypatch.setattr(merkle, "BLOCK", 16)
    rows = [(i, source, joined([f"{source} {i}"]), "note") for source, n in sizes.items() for i in range(n)]
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf for _, source, leaf, _ in rows if source == s]) for s in order}
    top = tree([trees[s][-1][0] for s in order])
    expected = {(leaf, trees[s][-1][0], top[-1][0], *way(trees[s], i), *way(top, order.index(s))) for i, s, leaf, _ in rows}
    given = spark.createDataFrame(rows, "row_id bigint, source string, leaf string, proof string").repartition(3)
    found = merkle.manifest(given).withColumn("again", merkle.folded(F.col("leaf"), F.col("proof"))).collect()
    assert {(r.leaf, r.subroot, r.root, *r.proof) for r in found} == expected and len(found) == len(rows)
    assert all(r.again == r.root for r in found)


def test_row_digest_tells_values_apart(spark):
    rows = spark.createDataFrame([("a", "bé"), ("ab", "é"), (None, "-"), ("-", None), ("", "")], "a string, b string")
    found = [r[0] for r in rows.select(merkle.row_digest(F.col("a"), F.col("b"))).collect()]
    assert found == [joined([x]) for x in ("1:a3:bé", "2:ab2:é", "-1:-", "1:--", "0:0:")]


def test_changed_documents_fail_and_odd_rows_keep_their_place(spark, tmp_path):
    # ids whose checksum 5 divides are lower-cased after the manifest was made
    rows = [(i, "Some TEXT" if i % 2 else "lower", f"s{i % 2}", None, 9) for i in range(40)] + [(3, "Some TEXT", "s1", None, 9), (None, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    found = merkle.documents_manifest(spark, str(tmp_path)).collect()
    changed = {i for i in range(1, 40, 2) if spark.range(1).select(F.crc32(F.lit(str(i)).cast("binary"))).first()[0] % 5 == 0}
    assert len(found) == len(rows) and {r.doc_id for r in found if not r.verified} == changed and changed
    assert len({r.root for r in found}) == 1


def test_no_rows(spark):
    assert merkle.manifest(spark.createDataFrame([], "row_id bigint, source string, leaf string")).collect() == []
