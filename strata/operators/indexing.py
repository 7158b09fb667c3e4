"""Dense 0-based row indexes in a given order, without a single-partition window."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.plans.fs import work_dir


def dense_index(df: DataFrame, order: Sequence[Column | str], name: str = "index") -> DataFrame:
    """Add ``name``: 0, 1, 2, ... in ``order``.

    The frame is range-sorted once and stored, since a second sort could deal rows to other
    partitions. Each partition's offset is the row count of the
    partitions before it (one small row per partition), and a row's index is
    its partition offset plus its position inside the partition.
    """
    ordered = df.orderBy(*order).withColumn("__pid", F.spark_partition_id()) \
        .withColumn("__mid", F.monotonically_increasing_id())
    path = f"{work_dir(df.sparkSession)}/ordered-{uuid.uuid4().hex}"
    ordered.write.parquet(path)
    ordered = df.sparkSession.read.schema(ordered.schema).parquet(path)
    sizes = ordered.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"))
    w = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__pid", "__first", F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__off"))
    return (ordered.join(F.broadcast(offsets), "__pid")
            .withColumn(name, F.col("__off") + F.col("__mid") - F.col("__first"))
            .drop("__pid", "__mid", "__first", "__off"))
