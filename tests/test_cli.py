"""The command line refreshes a dataset from listing and content tables."""

import os
import tempfile


def test_refresh_from_tables(spark, data_dir):
    from strata.__main__ import main

    d = os.path.join(data_dir, "sf0.001")
    lake = tempfile.mkdtemp(prefix="lake-")
    args = ["refresh", "--lake", lake, "--listing", f"{d}/landed_files.parquet",
            "--content", f"{d}/landed_lines.parquet", "--dataset", "USER_ACTIVITY.USER_PROFILES"]
    first = main(args, spark)
    assert first[0]["dataset"] == "USER_ACTIVITY.USER_PROFILES" and first[0]["rows_loaded"] > 0
    again = main(args, spark)
    assert again[0]["rows_loaded"] == 0 and again[0]["staging_rows"] == first[0]["staging_rows"]
    skipped = main(["bootstrap"] + args[1:], spark)
    assert skipped[0]["skipped"] == "RAW exists"
