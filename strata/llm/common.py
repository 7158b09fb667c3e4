"""Helpers shared by the text operators: tables between steps, and connected components."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strata.plans.fs import work_dir

#: ASCII white space, which separates words and is stripped from line ends.
SPACE = r"\x20\x09-\x0D"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared work folder and read it back.

    Cuts the lineage and computes the rows once. All executors see the files, so a
    lost executor costs nothing. Files stay in ``spark.checkpoint.dir`` until it is cleared.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of undirected ``edges`` (``a``, ``b``: bigint).

    Returns (``node``, ``root``) for every node with an edge to another node; the root is the
    smallest node of its component. Rows with a null end or equal ends are ignored.

    Each round links every node's larger neighbours to its smallest neighbour, then does the
    same with its smaller neighbours, so paths shrink to stars in a logarithmic number of rounds.
    A node's neighbours are never gathered in one place: the minimum is combined before the
    shuffle and joined back.
    """
    links = stored(_downward(edges.select(F.col("a").cast("bigint"), F.col("b").cast("bigint"))), "links")
    mark = _mark(links)
    while mark[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = _downward(both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        large = stored(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(_downward(small.union(least.select("a", "m"))), "links")
        before, mark = mark, _mark(links)
        if mark == before:
            break
    return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node."""
    return (edges.filter("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _mark(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents that no model may learn from; null ids are held out too."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def training_texts(docs: DataFrame, marks: DataFrame, per_label: int) -> DataFrame:
    """(``text``, ``label``) of at most ``per_label`` documents for each ``label`` of ``marks`` (``doc_id``, ``label``).

    Leaves out null ids, null labels, texts that are null or empty, and held-out documents. Documents
    are chosen in the order of a hash of their id, so the choice is the same in every run and spread over the
    table. Only ids are ranked; the texts are then found by a broadcast of the chosen ids, at most
    ``per_label`` for each label.
    """
    order = W.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = marks.select("doc_id", "label").filter(~held_out() & F.col("label").isNotNull())
    # only hashes low enough to be among the first are ranked: about twice as many as wanted, however common a label
    place = (F.xxhash64("doc_id") / F.lit(2.0 ** 64)) + 0.5
    sizes = known.groupBy("label").agg(F.count("*").alias("of"))
    chosen = (known.join(sizes, "label").filter(place * F.col("of") <= 2 * per_label + 100).select("doc_id", "label").distinct()
              .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= per_label).select("doc_id", "label"))
    return (docs.select("doc_id", "text").filter(F.length("text") > 0)
            .join(F.broadcast(chosen), "doc_id").select("text", "label"))
