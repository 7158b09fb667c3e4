"""The load history equals a walk over the log, entry by entry."""

import os

from strata import tables
from strata.plans.raw_reports import load_history


def test_last_entry_of_a_file_counts(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    last = {}
    for r in sorted(tables.read(spark, d, tables.BATCH_LOG).collect(), key=lambda r: r.entry_id):
        last[r.dataset, r.batch_id, r.file_path] = r
    want = {}
    for (dataset, batch, _), r in last.items():
        time, files, failed, loaded, rejected = want.get((dataset, batch), (r.started_at, 0, 0, 0, 0))
        want[dataset, batch] = (min(time, r.started_at), files + 1, failed + (r.status == "LOAD_FAILED"),
                                loaded + r.rows_loaded, rejected + r.rows_parsed - r.rows_loaded)
    got = load_history(spark, d).collect()
    assert len(got) == len(want) and {(r.dataset, r.batch_id): tuple(r)[2:] for r in got} == want
