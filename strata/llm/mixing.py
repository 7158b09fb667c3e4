"""Mix documents of several sources to target weights, counted in words.

Word quotas are dealt in equal blocks by Sainte-Laguë apportionment, first to the sources and
then to the shards of each source. A seeded run of blocks is then taken from each shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strata.llm.common import SPACE, stored, table

#: Weights of the sources in code point order, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: Words of the mix as a share of all words.
SHARE = 1.5
#: No source gives more than this many times its words.
MAX_REPEATS = 2
BLOCK_WORDS = 64
#: A source has one shard per so many words, so shards stay small however large the source.
SHARD_WORDS = 1 << 20
SEED = 11


def sizes(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``source``, ``mark``: hash of the text, ``size``: its number of words)."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"),
                       F.xxhash64("text").alias("mark"),
                       F.coalesce(F.regexp_count("text", F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("bigint").alias("size"))


def targets(sized: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, repeats: int = MAX_REPEATS) -> DataFrame:
    """(``source``, ``source_size``, ``target``) for each source: words it has and words it should give.

    Sources share ``share`` of all words by weight. A target stops at ``repeats`` times the source's
    size, and the excess is shared anew by weight until none is above. That is the one level L for
    which the targets min(limit, weight * L) add up, found by one pass over the sources in order of
    limit / weight. There is one row per source here, whatever the number of documents.
    """
    by_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    kinds = by_source.select("source", "source_size", (F.col("source_size") * F.lit(float(repeats))).alias("limit"),
                             F.element_at(F.array(*map(F.lit, map(float, weights))), F.pmod(turn, F.lit(len(weights))) + 1).alias("weight"))
    rising = W.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = rising.rowsBetween(W.unboundedPreceding, -1)
    every = W.orderBy(F.lit(1)).rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    level = ((F.sum("source_size").over(every) * share - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
             / F.sum("weight").over(rising.rowsBetween(0, W.unboundedFollowing)))
    return (kinds.withColumn("level", level)
            .select("source", "source_size", F.least("limit", F.col("weight") * F.max("level").over(every)).alias("target")))


def apportion(parties: DataFrame, votes: str, seats: Column, group: list[str], tie: list[str]) -> DataFrame:
    """Add ``seats``: the integer seats of each party by Sainte-Laguë, within each ``group``.

    The highest quotients votes / (2 s + 1) win, s being the seats a party has. ``seats`` is the number of the
    group's seats; ties go by the columns of ``tie``. A party has round(votes / d) quotients of at least d / 2. Over n
    parties that rounding changes the sum by n / 2 at most, so all quotients above one d win, and all winners lie
    above another. Only the few quotients a party has between the two are compared.
    """
    whole = W.partitionBy(*group)

    def rounded(seats: Column) -> Column:
        return F.round(F.coalesce(F.try_divide(F.col(votes) * F.greatest(seats, F.lit(0)), F.sum(votes).over(whole)), F.lit(0.0))).cast("bigint")

    half = F.count(F.lit(1)).over(whole) / 2
    # one seat to either side makes up for inexact division
    sure = (parties.withColumn("__seats", seats).withColumn("__sure", F.greatest(rounded(F.col("__seats") - half) - 1, F.lit(0)))
            .withColumn("__most", rounded(F.col("__seats") + half) + 1).withColumn("__open", F.col("__seats") - F.sum("__sure").over(whole)))
    bids = sure.withColumn("__s", F.explode(F.sequence("__sure", "__most")))
    order = W.partitionBy(*group).orderBy((F.col(votes) / (2 * F.col("__s") + 1)).desc(), *[F.col(c).asc_nulls_last() for c in tie], "__s")
    won = bids.withColumn("__won", (F.row_number().over(order) <= F.col("__open")) & (F.col(votes) > 0))
    return (won.groupBy(*parties.columns, "__sure").agg(F.count_if("__won").alias("__won"))
            .select(*parties.columns, (F.col("__sure") + F.col("__won")).alias("seats")))


def plan(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, repeats: int = MAX_REPEATS,
         block: int = BLOCK_WORDS, shard: int = SHARD_WORDS, seed: int = SEED) -> DataFrame:
    """What the mix takes of each document.

    Returns (``doc_id``, ``mark``, ``source``, ``size``, ``source_size``, ``target``, ``parts``, ``taken``) per
    row of ``docs`` (``doc_id``, ``text``, ``source``). ``parts`` lists the word ranges taken, as structs of
    ``start`` and ``stop``: the whole document once per full pass, and what it has of the seeded run
    of blocks. ``taken`` is the sum of their lengths and never above ``repeats`` times ``size``.

    Documents lie in their shard in seeded order, and the blocks taken lie side by side there, so at
    most two documents of a shard are cut. Null texts have size 0; a null source is a source of
    its own; repeated rows are documents of their own. Reruns give the same parts.
    """
    sized = stored(sizes(docs), "sizes")
    aims = targets(sized, weights, share, repeats)
    every = W.partitionBy(F.lit(1))
    dealt = apportion(aims, "target", F.round(F.sum("target").over(every) / block).cast("bigint"), [], ["source"])
    dealt = stored(dealt.withColumn("shards", F.greatest(F.ceil(F.col("source_size") / shard), F.lit(1))), "sources")
    order = F.xxhash64("doc_id", "mark", F.lit(seed))
    placed = (sized.join(dealt.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source")))
              .select("doc_id", "mark", "source", "size", "source_size", "target", "seats", order.alias("place"),
                      F.pmod(F.xxhash64("doc_id", "mark", F.lit(seed + 1)), F.col("shards")).alias("shard")))
    shards = (placed.groupBy("source", "shard").agg(F.sum("size").alias("words"), F.first("seats").alias("of_source")))
    shards = (apportion(shards, "words", F.col("of_source"), ["source"], ["shard"])
              .select(F.col("source").alias("__source"), F.col("shard").alias("__shard"), "words",
                      F.least(F.col("seats") * block, F.col("words") * repeats).alias("quota")))
    here = W.partitionBy("source", "shard").orderBy("place", "doc_id", "mark").rowsBetween(W.unboundedPreceding, W.currentRow)
    lined = (placed.withColumn("end", F.sum("size").over(here))
             .join(shards, F.col("source").eqNullSafe(F.col("__source")) & (F.col("shard") == F.col("__shard"))))
    first = F.pmod(F.xxhash64("source", "shard", F.lit(seed)), F.greatest(F.ceil(F.col("words") / block), F.lit(1))) * block
    lined = (lined.withColumn("begin", F.col("end") - F.col("size"))
             .withColumn("passes", F.coalesce(F.try_divide("quota", "words").cast("bigint"), F.lit(0).cast("bigint")))
             .withColumn("first", first).withColumn("last", F.col("first") + F.col("quota") - F.col("passes") * F.col("words")))

    def cut(lo: Column, hi: Column) -> Column:
        start, stop = F.greatest(lo, F.col("begin")) - F.col("begin"), F.least(hi, F.col("end")) - F.col("begin")
        return F.struct(start.cast("bigint").alias("start"), stop.cast("bigint").alias("stop"))

    whole = F.struct(F.lit(0).cast("bigint").alias("start"), F.col("size").alias("stop"))
    run = F.array(cut(F.col("first"), F.least("last", "words")), cut(F.lit(0), F.col("last") - F.col("words")))
    parts = F.filter(F.concat(F.array_repeat(whole, F.col("passes").cast("int")), run), lambda p: p["stop"] > p["start"])
    return (lined.withColumn("parts", parts)
            .withColumn("taken", F.aggregate("parts", F.lit(0).cast("bigint"), lambda n, p: n + p["stop"] - p["start"]))
            .select("doc_id", "mark", "source", "size", "source_size", "target", "parts", "taken"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus, in the columns of ``docs``: a row for each part that ``plan`` takes.

    A document taken twice comes out twice; one that is cut keeps whole words and the white space
    between them. Rows equal in id and text take the parts of the first of them. ``n_chars``, where
    there is such a column, is counted anew.
    """
    taken = (plan(docs, **options).filter("taken > 0").groupBy(F.col("doc_id").alias("__id"), F.col("mark").alias("__mark"))
             .agg(F.min(F.struct("parts", "size")).alias("__take"))
             .select("__id", "__mark", F.col("__take.size").alias("__size"), F.explode("__take.parts").alias("__part")))
    rows = docs.join(taken, F.col("doc_id").cast("bigint").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__mark")))
    words = F.split("text", f"(?<=[{SPACE}])(?=[^{SPACE}])")
    leading = F.when(F.col("text").rlike(f"^[{SPACE}]"), 1).otherwise(0)
    start, stop = F.col("__part.start"), F.col("__part.stop")
    piece = F.when((start == 0) & (stop == F.col("__size")), F.col("text")).otherwise(
        F.array_join(F.slice(words, (start + leading + 1).cast("int"), (stop - start).cast("int")), ""))
    rows = rows.withColumn("text", piece)
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(*docs.columns)


def documents_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix with given source weights takes of each document."""
    return plan(table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "parts")
