"""Document fingerprints: weighted SimHash votes, and a search by permuted block tables. DataFrame functions only."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strata.llm.common import SPACE, stored, table

#: Two counters of 32 bits lie in one long: those of bit i and of bit i + 32.
LANES = 1 | 1 << 32
#: Fingerprints are searched within so many differing bits.
RADIUS = 2
#: Documents are dealt to tasks in so many ranges of ids, each cut into equal steps.
RANGES = 64


def terms(text: Column) -> Column:
    """Pairs of adjacent lower-case words, as structs of ``a`` and ``b``; the last word has none beside it."""
    words = F.split(F.lower(text), f"[{SPACE}]+")
    return F.arrays_zip(words.alias("a"), F.slice(words, 2, F.size(words)).alias("b"))


def votes() -> list[Column]:
    """Sums that decide a fingerprint, over rows with the words ``a`` and ``b`` of a term.

    Each term weighs as many votes as it has bytes, since long words say more than common short ones.
    """
    weight = (F.octet_length("a") + F.coalesce(F.octet_length("b"), F.lit(0))).cast("bigint")
    h = F.xxhash64("a", "b")
    return [F.sum(F.shiftrightunsigned(h, i).bitwiseAND(F.lit(LANES)) * weight).alias(f"v{i}") for i in range(32)] + [F.sum(weight).alias("all")]


def decided() -> Column:
    """The fingerprint of summed votes: a bit is set if over half the weight has it set. 0 without terms."""
    low, high = (lambda i: F.col(f"v{i}").bitwiseAND(F.lit(0xFFFFFFFF))), (lambda i: F.shiftrightunsigned(f"v{i}", 32))
    bit = lambda i: low(i) if i < 32 else high(i - 32)
    signed = lambda i: (1 << i) - (1 << 64 if i == 63 else 0)
    return reduce(Column.bitwiseOR, [F.when(bit(i) * 2 > F.col("all"), F.lit(signed(i)).cast("bigint")).otherwise(F.lit(0).cast("bigint")) for i in range(64)])


def likeness(a: str, b: str) -> Column:
    """Share of equal bits."""
    return 1 - F.bit_count(F.col(a).bitwiseXOR(F.col(b))) / 64


def as_hex(fp: str) -> Column:
    return F.lpad(F.lower(F.hex(fp)), 16, "0")


def dealt(docs: DataFrame, tasks: int) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with ``part``, which rises with ``doc_id``, and each part's predecessor.

    A part also gets the last document of the part before it, marked ``guest``; the first part gets the last of all.
    Thus every document's next lower neighbour lies in its own part, and texts are shuffled once. The bounds are
    quantiles of the ids, each range cut evenly, so parts are about equal in any numbering.
    """
    at = [i / RANGES for i in range(RANGES + 1)]
    bounds = docs.agg(F.percentile_approx("doc_id", at, 10000)).first()[0] or [0]
    bounds = sorted(set(bounds)) + [max(bounds) + 1]
    steps = max(1, -(-tasks // (len(bounds) - 1)))
    part = F.lit(0).cast("bigint")
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        inside = F.least(F.floor((F.col("doc_id") - lo) / (hi - lo) * steps), F.lit(steps - 1))
        part = F.when(F.col("doc_id") >= lo, i * steps + inside).otherwise(part) if i else F.greatest(F.coalesce(inside, F.lit(0)), F.lit(0))
    placed = docs.withColumn("part", part.cast("bigint"))
    lasts = placed.groupBy("part").agg(F.max("doc_id").alias("last")).filter("last is not null")
    every = W.orderBy("part").rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    guests = lasts.select("last", F.coalesce(F.lead("part").over(W.orderBy("part")), F.min("part").over(every)).alias("host"))
    hosts = F.when(F.col("host").isNull(), F.array(F.struct("part", F.lit(False).alias("guest")))).otherwise(
        F.array(F.struct("part", F.lit(False).alias("guest")), F.struct(F.col("host").alias("part"), F.lit(True).alias("guest"))))
    # one row for each part, whose number was chosen above
    joined = placed.join(F.broadcast(guests), placed.doc_id == guests.last, "left")
    return joined.select("doc_id", "text", F.inline(hosts)).repartition("part")


def fingerprint_edits(docs: DataFrame, tasks: int | None = None) -> DataFrame:
    """Fingerprints of texts, of edited texts and of the next documents.

    The next document has the next lower ``doc_id``; that of the lowest is the highest. An edited text has its last
    third replaced by as many code points from the start of the next document's text. Returns (``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fp``, ``edited_fp``, ``next_fp``) for each row of ``docs`` (``doc_id``, ``text``).

    A null text is empty and has fingerprint 0, as has any text without words. Rows that share an id are
    neighbours in the order of their text; rows without an id come below all others.
    """
    tasks = tasks or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    own = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    here = W.partitionBy("part").orderBy(F.col("guest").desc(), F.col("doc_id").asc_nulls_first(), "text")
    n, cut = F.length("text"), F.floor(F.length("text") / 3).cast("int")
    paired = (dealt(own, tasks).withColumn("row", F.row_number().over(here)).withColumn("next", F.lag("text", 1, "").over(here))
              .select("part", "row", "guest", "doc_id", "text", n.alias("n_chars"),
                      F.concat(F.expr("substring(text, 1, length(text) - cast(floor(length(text) / 3) as int))"), F.substring("next", F.lit(1), cut)).alias("edited")))
    both = F.array(F.struct(F.lit(False).alias("is_edited"), terms(F.col("text")).alias("terms")),
                   F.struct(F.lit(True).alias("is_edited"), terms(F.col("edited")).alias("terms")))
    keys = ["part", "row", "guest", "doc_id", "n_chars", "edited_sha256"]
    summed = (paired.withColumn("edited_sha256", F.sha2("edited", 256)).select(*keys, F.inline(both))
              .select(*keys, "is_edited", F.inline("terms")).groupBy(*keys, "is_edited").agg(*votes()))
    fps = (summed.select(*keys, "is_edited", decided().alias("f")).groupBy(*keys)
           .agg(F.max(F.when(~F.col("is_edited"), F.col("f"))).alias("fp"), F.max(F.when(F.col("is_edited"), F.col("f"))).alias("edited_fp")))
    return (fps.withColumn("next_fp", F.lag("fp").over(W.partitionBy("part").orderBy("row"))).filter("not guest")
            .select("doc_id", "n_chars", "edited_sha256", "fp", "edited_fp", "next_fp"))


def within(queries: DataFrame, fps: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(``query``, ``fp``, ``bits``): all fingerprints of ``fps`` that differ from a ``query`` in at most ``radius`` bits.

    Both inputs hold distinct fingerprints (``fp``). The 64 bits are cut into 8 blocks. Two fingerprints within the radius
    agree on at least 8 - radius blocks, so there is one table for each choice of that many, keyed by those blocks. A
    match is reported by the first table that has it.
    """
    masks = [sum(0xFF << (8 * i) for i in kept) for kept in combinations(range(8), 8 - radius)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = lambda df: df.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks])).alias("t", "k"))
    # merged, not broadcast: the tables are many times larger than the fingerprints that Spark sizes them by
    met = keyed(queries).withColumnRenamed("fp", "query").join(keyed(fps).hint("merge"), ["t", "k"])
    changed = F.col("query").bitwiseXOR(F.col("fp"))
    first = F.coalesce(*[F.when(changed.bitwiseAND(F.lit(m)) == 0, F.lit(i)) for i, m in enumerate(masks)])
    return met.withColumn("bits", F.bit_count(changed)).filter((F.col("bits") <= radius) & (F.col("t") == first)).select("query", "fp", "bits")


def documents_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document, and show how far an edit or another text moves a fingerprint.

    ``near`` counts the other fingerprints of the corpus within RADIUS bits, for every twentieth id; it is null for others.
    """
    found = stored(fingerprint_edits(table(spark, tables_dir, "documents")), "fingerprints")
    asked = found.filter("doc_id % 20 = 0").select("fp").distinct()
    near = within(asked, found.select("fp").distinct()).groupBy(F.col("query").alias("fp")).agg((F.count("*") - 1).alias("n"))
    return found.join(near, "fp", "left").select(
        "doc_id", "n_chars", "edited_sha256", as_hex("fp").alias("fingerprint"), as_hex("edited_fp").alias("edited_fingerprint"),
        likeness("fp", "edited_fp").alias("near_edited"), likeness("fp", "next_fp").alias("near_next"),
        F.when(F.col("doc_id") % 20 == 0, F.col("n")).alias("near"))
