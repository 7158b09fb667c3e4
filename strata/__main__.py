"""Command line: run the configured datasets through RAW, STAGING and CURATED.

    spark-submit -m strata refresh --config datasets.yaml --lake hdfs:///lake \\
        --bucket-dir s3a://landing
    python -m strata refresh --config datasets.yaml --lake /data/lake \\
        --listing /data/landed_files.parquet --content /data/landed_lines.parquet

``refresh`` loads pending files, evolves and merges STAGING and rebuilds the
subsets of every dataset (in parallel); ``bootstrap`` does the same for
datasets that have no RAW yet. State is kept under ``--lake``; job scratch
(checkpoints) under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import json
import sys
from dataclasses import asdict

from pyspark.sql import SparkSession

from strata import datasets
from strata.plans.config_runs import failures, refresh_configs
from strata.plans.ingest import Ingest, bucket_ingest
from strata.plans.lake import DatasetStore
from strata.spec import load_config


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> list[dict]:
    p = argparse.ArgumentParser(prog="strata")
    p.add_argument("command", choices=["refresh", "bootstrap"])
    p.add_argument("--config", action="append",
                   help="YAML with global settings and pipelines; repeatable (default: packaged user_activity)")
    p.add_argument("--lake", required=True, help="root folder of the RAW, STAGING and CURATED layers")
    p.add_argument("--bucket-dir", help="landing bucket as a folder of files")
    p.add_argument("--listing", help="listing table (file_id, bucket, path, size_bytes, last_modified)")
    p.add_argument("--content", help="content table (file_id, line_no, text)")
    p.add_argument("--dataset", action="append", help="only these datasets (SCHEMA.TABLE); repeatable")
    args = p.parse_args(argv)
    if not args.bucket_dir and not (args.listing and args.content):
        p.error("give --bucket-dir, or --listing and --content")
    spark = spark or SparkSession.builder.appName("strata").getOrCreate()
    configs = {c: load_config(c) for c in args.config} if args.config else {"user_activity.yaml": list(datasets.user_activity())}
    results = []
    for name, specs in configs.items():
        specs = [s for s in specs if not args.dataset or s.dataset in args.dataset]
        if args.command == "bootstrap":
            ready = [s for s in specs if DatasetStore(spark, args.lake, s).raw_schema() is not None]
            results += [{"dataset": s.dataset, "skipped": "RAW exists"} for s in ready]
            specs = [s for s in specs if s not in ready]
        configs[name] = specs

    def ingest_of(spec) -> Ingest:
        store = DatasetStore(spark, args.lake, spec)
        if args.bucket_dir:
            return bucket_ingest(store, args.bucket_dir)
        return Ingest(store, spark.read.parquet(args.listing), spark.read.parquet(args.content))

    outcomes = refresh_configs(configs, ingest_of)
    results += [asdict(o.result) for o in outcomes if o.result]
    for r in results:
        print(json.dumps(r))
    if failures(outcomes):
        raise RuntimeError(f"failed: {failures(outcomes)}; the other datasets are in place")
    return results


if __name__ == "__main__":
    main(sys.argv[1:])
