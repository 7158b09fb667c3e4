"""Checksums of objects given as lines."""

import hashlib

from strata.sources import landing


def test_lines_are_shuffled_once_and_copies_hashed_once(spark):
    lines = spark.createDataFrame([(1, 2, "b"), (1, 1, "a"), (1, 1, "a"), (2, 1, "é"), (1, 2, "b"), (1, 3, "b"), (3, 1, "other")],
                                  "file_id long, line_no long, text string")
    sums = landing.checksums(spark.createDataFrame([(1,), (2,), (4,)], "file_id long"), lines)
    assert "Aggregate" not in sums._jdf.queryExecution().executedPlan().toString()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert dict(map(tuple, sums.collect())) == {1: digest("a\nb\nb\n"), 2: digest("é\n"), 4: digest("")}
