"""Find documents that contain benchmark items, also with other numbers, names or units.

Both texts are reduced to templates with typed placeholders. Windows of template words are joined by hash, and the
values behind the placeholders are then checked to change consistently in one place of the document. DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import stored, table

WINDOW = 5
#: Share of an item's windows that a document must hold.
LEAST_SHARE = 0.8
#: Share of placeholder positions whose values must follow one mapping.
LEAST_CONSISTENT = 0.8
UNITS = ("mm|cm|km|m|inch|inches|feet|foot|miles?|mg|kg|g|grams?|pounds?|tons?|ml|l|lit(?:er|re)s?|seconds?|minutes?|hours?|days?|weeks?|months?"
         "|years?|percent|dollars?|cents?|euros?|degrees?|mph|kph|watts?|volts?")
NAME = "\x01"


def plain_words(text: Column) -> Column:
    """The words of a text, one space apart, without punctuation. Names begin with a mark.

    A name is a capitalised word inside a sentence: after a lower-case letter, a digit or a comma.
    """
    marked = F.regexp_replace(text, r"(?<=[\p{Ll}\p{N},;] )(?=\p{Lu}\p{Ll})", NAME)
    return F.trim(F.regexp_replace(marked, rf"[^\p{{L}}\p{{N}}{NAME}]+", " "))


def template(words: Column) -> Column:
    """The same number of lower-case words, with placeholders for names, numbers and units after numbers."""
    named = F.regexp_replace(words, rf"{NAME}[^ ]+", "<name>")
    digits = F.regexp_replace(F.regexp_replace(F.lower(named), rf"(?<=\p{{N}} )(?:{UNITS})(?= |$)", "<unit>"), r"[^ ]*\p{N}[^ ]*", "<number>")
    return F.when(named.rlike(r"\p{N}"), digits).otherwise(F.lower(named))


def windows(df: DataFrame, keep: list[str], values: bool = False, size: int = WINDOW) -> DataFrame:
    """``keep`` and ``h``, the hash of each window of template words of ``text``; with ``values``, its place ``at`` and the words behind it too.

    The words of a window come side by side from shifted copies of the array, so hashing is
    compiled code. Texts of fewer than ``size`` words have no window.
    """
    base = df.select(*keep, plain_words(F.col("text")).alias("__plain"))
    base = base.select(*keep, F.split(template(F.col("__plain")), " ").alias("__t"),
                       *([F.split(F.translate("__plain", NAME, ""), " ").alias("__v")] if values else []))
    names = [f"__t{i}" for i in range(size)] + ([f"__v{i}" for i in range(size)] if values else [])
    places = [F.sequence(F.lit(1), F.size("__t")).alias("at")] if values else []
    shifted = base.select(*keep, *[F.slice(n[:3], int(n[3:]) + 1, F.size(n[:3])).alias(n) for n in names], *places)
    rows = shifted.select(*keep, F.inline(F.arrays_zip(*names, *(["at"] if values else [])))).filter(F.col(f"__t{size - 1}").isNotNull())
    slots = [F.array(*[F.struct(F.col(f"__t{i}").alias("kind"), F.col(f"__v{i}").alias("value")) for i in range(size)]).alias("slots"), F.col("at")] if values else []
    return rows.select(*keep, F.xxhash64(*names[:size]).alias("h"), *slots)


def verbatim(own: DataFrame, items: DataFrame, below: int = WINDOW) -> DataFrame:
    """(``doc_id``, ``item_id``) for items of fewer than ``below`` words whose words stand side by side in a document.

    Case and punctuation don't matter. So few words say too little for placeholders: names and numbers must be the same.
    """
    def words(text: str) -> Column:
        return F.split(F.lower(F.translate(plain_words(F.col(text)), NAME, "")), " ")

    short = (items.select("item_id", words("text").alias("w")).filter((F.size("w") < below) & (F.element_at("w", 1) != ""))
             .select("item_id", F.size("w").alias("n"), F.array_join("w", " ").alias("phrase")))
    short = stored(short, "short-items")
    found = short.select(F.lit(None).cast("bigint").alias("doc_id"), "item_id").limit(0)
    for n in sorted(r.n for r in short.select("n").distinct().collect()):  # fewer than ``below``
        texts = own.select("doc_id", words("text").alias("w")).filter(F.size("w") >= n)
        phrases = F.transform(F.sequence(F.lit(1), F.size("w") - (n - 1)), lambda i: F.array_join(F.slice("w", i, n), " "))
        found = found.union(texts.select("doc_id", F.explode(F.array_distinct(phrases)).alias("phrase"))
                            .join(short.filter(F.col("n") == n), "phrase").select("doc_id", "item_id"))
    return found.distinct()


def contaminated(docs: DataFrame, items: DataFrame, share: float = LEAST_SHARE, consistent: float = LEAST_CONSISTENT) -> DataFrame:
    """(``doc_id``, ``item_id``, ``found``, ``share``, ``consistent``) for each document and benchmark item in it.

    A document holds an item if it has at least ``share`` of the item's distinct windows and the values behind
    the placeholders follow one mapping in at least ``consistent`` of their places: a question asked anew
    about 7 apples instead of 5 must say 7 wherever the item says 5. Items without placeholders need no such check.
    A document may hold an item several times with different values, or reuse its phrases elsewhere, so each
    place where the item may begin is judged by itself. There, each window of the item counts where it lies nearest to
    its own place, shifted by no more words than windows may be missing. An item spread more widely over the
    document is judged by all its windows together. ``consistent`` is that of the best place.
    Items shorter than a window are found verbatim (see :func:`verbatim`). Null and empty texts and null ids match nothing. Items that
    share an id count as one; repeated rows and other columns of ``docs`` change nothing.
    """
    own = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").filter("doc_id is not null and text is not null")
    asked = stored(windows(items.select("item_id", "text").filter("item_id is not null"), ["item_id"], values=True), "items")
    wanted = asked.groupBy("item_id", "h").agg(F.max(F.exists("slots", lambda s: s["kind"].startswith("<"))).alias("open"))
    whole = wanted.groupBy("item_id").agg(F.count("*").alias("of"), F.max("open").alias("open"))
    pairs = (windows(own, ["doc_id"]).join(wanted.select("item_id", "h"), "h").distinct()
             .groupBy("doc_id", "item_id").agg(F.count("*").alias("found")).join(whole, "item_id")
             .filter(F.col("found") >= F.col("of") * share))
    pairs = stored(pairs.select("doc_id", "item_id", "found", (F.col("found") / F.col("of")).alias("share"), "open"), "pairs")

    doubtful = pairs.filter("open").select("doc_id", "item_id", F.round(F.col("found") / F.col("share")).alias("of"))
    texts = own.join(doubtful.select("doc_id").distinct(), "doc_id", "left_semi")
    met = (windows(texts, ["doc_id"], values=True).withColumnsRenamed({"slots": "theirs", "at": "there"}).join(doubtful, "doc_id")
           .join(asked, ["item_id", "h"]))
    met = stored(met.withColumn("start", F.col("there") - F.col("at")), "met")
    shift = F.ceil(F.col("of") * (1 - share)).cast("int")
    places = (met.withColumn("begin", F.explode(F.sequence(F.col("start") - shift, F.col("start") + shift)))
              .groupBy("doc_id", "item_id", "of", "begin", "at", "h")
              .agg(F.min(F.struct(F.abs(F.col("start") - F.col("begin")).alias("off"), "there", "slots", "theirs")).alias("m"))
              .select("doc_id", "item_id", "of", "begin", "h", "m.slots", "m.theirs"))
    places = places.union(met.select("doc_id", "item_id", "of", F.lit(None).cast("int"), "h", "slots", "theirs"))
    # one entry for the window itself, to count distinct windows, and one for each placeholder in it
    window = F.array(F.struct(F.lit("window").alias("kind"), F.col("h").cast("string").alias("asks"), F.lit("").alias("has")))
    filled = F.transform(F.filter(F.arrays_zip("slots", "theirs"), lambda s: s["slots"]["kind"].startswith("<")), lambda s: F.struct(
        s["slots"]["kind"].alias("kind"), F.lower(s["slots"]["value"]).alias("asks"), F.lower(s["theirs"]["value"]).alias("has")))
    place = ["doc_id", "item_id", "of", "begin"]
    kept = (places.select(*place, F.inline(F.concat(window, filled))).groupBy(*place, "kind", "asks", "has").count()
            .groupBy(*place, "kind", "asks").agg(F.max("count").alias("most"), F.sum("count").alias("all"))
            .groupBy(*place).agg(F.count_if(F.col("kind") == "window").alias("held"), *[
                F.sum(F.when(F.col("kind") != "window", F.col(n))).alias(n) for n in ("most", "all")])
            .filter(F.col("held") >= F.col("of") * share)
            .groupBy("doc_id", "item_id").agg(F.max(F.coalesce(F.col("most") / F.col("all"), F.lit(1.0))).alias("consistent")))
    held = (pairs.join(kept, ["doc_id", "item_id"], "left").withColumn("consistent", F.coalesce("consistent", F.lit(1.0)))
            .filter(F.col("consistent") >= consistent).select("doc_id", "item_id", "found", "share", "consistent"))
    short = verbatim(own, items.filter("item_id is not null and text is not null"))
    both = held.union(short.select("doc_id", "item_id", F.lit(1).cast("bigint"), F.lit(1.0), F.lit(1.0)))
    # items that share an id may be short and long
    return both.groupBy("doc_id", "item_id").agg(F.max(F.struct("found", "share", "consistent")).alias("m")).select("doc_id", "item_id", "m.*")


def keep_clean(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    return docs.join(contaminated(docs, items).select(F.col("doc_id").alias("__leaked")).distinct(),
                     F.col("doc_id").cast("bigint") == F.col("__leaked"), "left_anti")


def documents_contaminated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that would leak benchmark questions into training, with the items they hold."""
    return contaminated(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
