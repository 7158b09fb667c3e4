"""Publishing layers in the Spark session catalog.

Each layer gets one database per source schema, named ``<LAYER>__<SCHEMA>``
(the session catalog has a single namespace level). STAGING and snapshot
subsets are external Parquet tables re-pointed at their current version;
secure subsets are views over the STAGING table, recreated on every run so they
pick up columns STAGING has gained. Spark has no secure views: a view here gives
the same rows, not an access guarantee.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators.subsets import predicate_sql
from strata.plans.lake import DatasetStore
from strata.spec import DatasetSpec, Subset


def database(spec: DatasetSpec, layer: str) -> str:
    db = {"RAW": spec.raw_database, "STAGING": spec.staging_database, "CURATED": spec.curated_database}[layer]
    return f"{db}__{spec.schema}"


def qualified(spec: DatasetSpec, layer: str, table: str) -> str:
    return f"`{database(spec, layer)}`.`{table}`"


def ensure_namespaces(spark: SparkSession, spec: DatasetSpec, root: str) -> None:
    for layer in ("RAW", "STAGING", "CURATED"):
        db = database(spec, layer)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{root}/catalog/{db}'")


def drop_entry(spark: SparkSession, name: str) -> None:
    """Drop a catalog table or view of that name (external data stays where it is)."""
    if spark.catalog.tableExists(name.replace("`", "")):
        kind = spark.catalog.getTable(name.replace("`", "")).tableType
        spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} IF EXISTS {name}")


def point_table(spark: SparkSession, name: str, path: str, schema=None) -> None:
    """(Re)register an external Parquet table at ``path`` (with ``schema`` when given).

    A table that exists is pointed at the new files, so readers always find it. It is
    created anew only if a column has gone or changed its type.
    """
    plain = name.replace("`", "")
    if spark.catalog.tableExists(plain) and spark.catalog.getTable(plain).tableType != "VIEW":
        have = {f.name: f.dataType for f in spark.table(name).schema}
        want = {f.name: f.dataType for f in schema or spark.read.parquet(path).schema}
        if all(want.get(c) == kind for c, kind in have.items()) and list(want)[:len(have)] == list(have):
            added = ", ".join(f"`{c}` {kind.simpleString()}" for c, kind in want.items() if c not in have)
            if added:
                spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({added})")
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(plain)
            return
    drop_entry(spark, name)
    cols = f"({schema.toDDL()}) " if schema is not None else ""
    # the folders of a partitioned version add no column
    spark.sql(f"CREATE TABLE {name} {cols}USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION '{path}'")


def register_staging(store: DatasetStore) -> str:
    spec = store.spec
    ensure_namespaces(store.spark, spec, store.root)
    name = qualified(spec, "STAGING", spec.namespace)
    path, schema = store.current_version(store.staging_dir, store.staging_seed)
    point_table(store.spark, name, path, schema)
    return name


def register_raw(store: DatasetStore) -> str:
    """RAW spans a seed and many batch folders, so it is published as a session view."""
    spec = store.spec
    ensure_namespaces(store.spark, spec, store.root)
    name = f"{database(spec, 'RAW')}__{spec.namespace}"
    store.raw().createOrReplaceTempView(name)
    return name


def publish_subset(store: DatasetStore, subset: Subset, staging_table: str) -> DataFrame:
    """Replace one curated subset; returns its rows as published."""
    spark, spec = store.spark, store.spec
    name = qualified(spec, "CURATED", subset.name)
    where = predicate_sql(subset.filters)
    if subset.secure:
        if spark.catalog.tableExists(name.replace("`", "")) and \
                spark.catalog.getTable(name.replace("`", "")).tableType != "VIEW":
            drop_entry(spark, name)
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {staging_table} WHERE {where}")
    else:
        rows = spark.table(staging_table).where(f"coalesce({where}, false)")
        path = store.publish(store.subset_dir(subset.name), rows)
        point_table(spark, name, path)
    return spark.table(name)


def rebuild_subsets(store: DatasetStore) -> dict[str, DataFrame]:
    """Publish every subset of the dataset from its current STAGING."""
    staging_table = register_staging(store)
    return {s.name: publish_subset(store, s, staging_table) for s in store.spec.subsets}
